"""Deterministic record keys and extraction of the year partition from landing paths."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def record_key(*parts: str | Column) -> Column:
    """Return the MD5 hex digest of `parts` joined by '|', with arrays flattened.

    Nulls are skipped, so keys collide for rows that differ only in the position of a null. Existing
    curated tables use this key format; new tables can use `strict_record_key`.
    """
    return F.md5(F.concat_ws("|", *parts))


def strict_record_key(*parts: str | Column) -> Column:
    """Return a hash key that distinguishes null from an empty string, and 'a|b' from the two parts 'a' and 'b'."""
    columns = (
        (F.col(part) if isinstance(part, str) else part).alias(str(index))
        for index, part in enumerate(parts)
    )
    return F.md5(F.to_json(F.struct(*columns), _TIMESTAMP_OPTIONS))


def extract_year_from_path(path: str) -> str:
    """Return SQL for the four-digit year after the last 'year=' in `path`, or null if there is none."""
    year_text = f"left(substring_index({path}, 'year=', -1), 5)"
    digits = f"regexp_extract({year_text}, '^([0-9][0-9][0-9][0-9])(?![0-9])')"
    return f"IF(contains({path}, 'year='), try_cast({digits} AS INT), NULL)"


def register_sql_functions(spark: SparkSession) -> None:
    """Register `extract_year(path)` as a temporary SQL function in this session."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION extract_year(path STRING) RETURNS INT RETURN {extract_year_from_path('path')}"
    )
