"""Storage layer: zones, curated tables and work directories."""
