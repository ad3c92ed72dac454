"""Timestamp and UTC date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC unless it includes an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def to_micros(timestamp: datetime) -> int:
    """Convert `timestamp` to microseconds since the Unix epoch."""
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86400).cast("int")
    )


def utc_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp_col), "month")
