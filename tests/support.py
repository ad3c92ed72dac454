"""Helpers for comparing DataFrames with expected rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarn.operators.columns import create_small_dataframe
from tarn.sources.providers import ID_COLUMNS, MEASURES, TEXT_COLUMNS

API_PAGES_SCHEMA = "dataset_id bigint, year int, fetched_at timestamp, page_no int, page_size int, http_status int, body string"


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples whose values follow the column order of `schema`."""
    empty_df = create_small_dataframe(spark, [], schema)
    return create_small_dataframe(
        spark, [dict(zip(empty_df.columns, row, strict=True)) for row in rows], schema
    )


def day(day_of_month: int) -> datetime:
    """Return midnight UTC on the given day of November 2025."""
    return datetime(2025, 11, day_of_month, tzinfo=timezone.utc)


def providers(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw provider row per dict in `overrides`, starting from defaults that pass all quality rules."""
    defaults = dict(
        zip(
            (*ID_COLUMNS, *MEASURES.values()),
            ("1", "A", "F", "1", "2", "30", "20", "10"),
        )
    )
    schema = ", ".join(
        [
            *(f"{name} string" for name in TEXT_COLUMNS),
            "year int",
            "landed_at timestamp",
        ]
    )
    return create_small_dataframe(
        spark,
        [
            {**defaults, "year": 2020, "landed_at": day(10), **override}
            for override in overrides
        ],
        schema,
    )


def local(uri: str) -> Path:
    """Convert a `file:` URI to a local path."""
    return Path(unquote(urlparse(uri).path))


def write_file(uri: str, content: str | bytes) -> None:
    """Write a file, creating parent directories as needed."""
    local(uri).parent.mkdir(parents=True, exist_ok=True)
    local(uri).write_bytes(content.encode() if isinstance(content, str) else content)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timezone-aware timestamps to UTC."""
    columns = [
        [_normalize_timezone(value) for value in column.to_pylist()]
        for column in _as_arrow(table).columns
    ]
    return list(zip(*columns))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(collect_rows(table), key=_sort_key)


def expected(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual_table: DataFrame | pa.Table, expected_table: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual_table = _as_arrow(actual_table)
    expected_table = _as_arrow(expected_table)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    actual_only = collect_sorted_rows(_unmatched_rows(actual_table, expected_table))
    expected_only = collect_sorted_rows(_unmatched_rows(expected_table, actual_table))
    mismatches = [
        (left, right)
        for left, right in zip(actual_only, expected_only)
        if left != right and not all(map(_is_close, left, right))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _unmatched_rows(table: pa.Table, other: pa.Table) -> pa.Table:
    """Return the rows of `table` that have no exact match in `other` (EXCEPT ALL)."""
    with duckdb.connect() as connection:
        connection.register("these", table)
        connection.register("those", other)
        return connection.sql("FROM these EXCEPT ALL FROM those").to_arrow_table()


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _normalize_timezone(value):
    return (
        value.astimezone(timezone.utc)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> list:
    return [
        (False, 0) if value is None else (True, _to_comparable(value)) for value in row
    ]


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return repr(value) if isinstance(value, (list, dict)) else value


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right
