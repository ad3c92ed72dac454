"""Batch jobs that load data from the raw zone into curated tables."""
