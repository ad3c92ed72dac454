"""Data quality rules, audit trail, alerts and profiling."""
