"""Readers and writers for data sources."""
