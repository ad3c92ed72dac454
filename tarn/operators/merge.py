"""Deduplication, keyed upserts and snapshot diffs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tarn.functions.sql_text import quoted
from tarn.operators.sizes import fits_broadcast


def row_number_sql(rows: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a `row_number()` expression partitioned by `key` and sorted by `order_by` descending, nulls last.

    Sort columns missing from `rows` are ignored. The remaining columns break ties, so the order doesn't
    depend on partitioning.
    """
    sortable = [
        field.name for field in rows.schema if not isinstance(field.dataType, MapType)
    ]
    sort_cols = [
        name
        for name in dict.fromkeys([*order_by, *sortable])
        if name in sortable and name not in key
    ]
    order_clause = ", ".join(f"{quoted(name)} DESC" for name in sort_cols or key)
    return f"row_number() OVER (PARTITION BY {', '.join(map(quoted, key))} ORDER BY {order_clause})"


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row that `row_number_sql` ranks first. Null keys compare equal.

    Spark plans this as a window group limit, which keeps one row per key in every map task before the
    shuffle: a hot key reaches its reducer once per task, not once per row.
    """
    if set(rows.columns) <= set(key):
        return rows.distinct()
    return (
        rows.selectExpr("*", f"{row_number_sql(rows, key, order_by)} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def semi_join_on_key(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in `other`, using null-safe equality."""
    keys = other.selectExpr(
        *(f"{quoted(name)} AS _key_{i}" for i, name in enumerate(key))
    )
    condition = " AND ".join(
        f"{quoted(name)} <=> _key_{i}" for i, name in enumerate(key)
    )
    return rows.join(
        F.broadcast(keys) if fits_broadcast(other) else keys.distinct(),
        F.expr(condition),
        "left_semi",
    )


def upsert_sql(
    target_sql: str,
    changes_sql: str,
    key: Sequence[str],
    reduce_fn: Callable[[str], str],
) -> str:
    """Build SQL that upserts `changes_sql` into `target_sql`, which must have one row per key.

    `reduce_fn` merges only the rows for changed keys. As long as the changes are small enough for Spark to
    broadcast, the other rows aren't shuffled, and filters on them are pushed down to the scan.
    """
    key_cols = [quoted(name) for name in key]
    condition = " AND ".join(f"stored.{name} <=> changed.{name}" for name in key_cols)
    join_clause = f"JOIN (SELECT DISTINCT {', '.join(key_cols)} FROM ({changes_sql})) changed ON {condition}"
    candidates_sql = f"SELECT * FROM ({target_sql}) stored SEMI {join_clause} UNION ALL {changes_sql}"
    return f"SELECT * FROM ({target_sql}) stored ANTI {join_clause} UNION ALL {reduce_fn(candidates_sql)}"


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose `compare_cols` differ between two snapshots, with `old` and `new` as structs.

    `change_type` is 'inserted', 'updated' or 'deleted'.
    """
    before = old_df.select(key, F.struct(*old_df.drop(key).columns).alias("old"))
    after = new_df.select(key, F.struct(*new_df.drop(key).columns).alias("new"))
    return classify_changes(before.join(after, key, "full"), compare_cols)


def classify_changes(pairs_df: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose `old` and `new` structs differ in `compare_cols`, with their `change_type`."""
    is_unchanged = " AND ".join(
        f"old.{quoted(name)} <=> new.{quoted(name)}" for name in compare_cols
    )
    change_type = f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                      WHEN NOT ({is_unchanged}) THEN 'updated' END"""
    return pairs_df.withColumn("change_type", F.expr(change_type)).filter(
        "change_type IS NOT NULL"
    )
