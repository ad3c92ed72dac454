"""Structured Streaming jobs that incrementally update zones and tables as files arrive."""
