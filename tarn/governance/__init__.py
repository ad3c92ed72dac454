"""Access policies, lineage and operational monitoring."""
