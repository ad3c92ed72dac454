"""Lag and streak calculations over ordered groups that may be too large for one task.

A window partitioned by group sorts each group in a single task. Here rows are instead range-partitioned
into blocks of similar size and windows run within each block. State from preceding blocks is carried
over through a summary with one row per group and block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.storage.work import materialize

_BLOCK_KEY = ["_group", "_block"]


def _partition_into_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the block ids before two plans depend on them.
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    return materialize(partitioned_df, "blocks").withColumn(
        "_group", F.struct(*group_by)
    )


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the group's preceding row, or null for its first row."""
    blocks = _partition_into_blocks(df, group_by, order_by)
    value = F.struct(*columns)
    last_rows = blocks.groupBy(_BLOCK_KEY).agg(
        F.max_by(value, F.struct(*order_by)).alias("last")
    )
    carryover = last_rows.select(
        *_BLOCK_KEY,
        F.lag("last")
        .over(Window.partitionBy("_group").orderBy("_block"))
        .alias("_carried"),
    )
    lagged = blocks.withColumn(
        "previous", F.lag(value).over(Window.partitionBy(_BLOCK_KEY).orderBy(*order_by))
    )
    previous = F.coalesce("previous", "_carried")
    return (
        lagged.join(carryover, _BLOCK_KEY)
        .withColumn("previous", previous)
        .drop(*_BLOCK_KEY, "_carried")
    )


def with_streak(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], condition: str
) -> DataFrame:
    """Add `streak`, the number of consecutive rows in the group that satisfy `condition`, ending at the current row."""
    running_window = (
        Window.partitionBy(_BLOCK_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = (
        _partition_into_blocks(df, group_by, order_by)
        .withColumn("_place", F.count("*").over(running_window))
        .withColumn(
            "_broken_at",
            F.max(F.expr(f"IF({condition}, NULL, _place)")).over(running_window),
        )
    )
    preceding_blocks = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        numbered.groupBy(_BLOCK_KEY)
        .agg(F.count("*").alias("size"), F.max("_broken_at").alias("broken_at"))
        .withColumn(
            "offset", F.coalesce(F.sum("size").over(preceding_blocks), F.lit(0))
        )
        .withColumn(
            "last_break", F.max(F.expr("offset + broken_at")).over(preceding_blocks)
        )
        .selectExpr(*_BLOCK_KEY, "offset - coalesce(last_break, 0) AS _carried")
    )
    streak = F.expr("coalesce(_place - _broken_at, _place + _carried)")
    return (
        numbered.join(carryover, _BLOCK_KEY)
        .withColumn("streak", streak)
        .drop(*_BLOCK_KEY, "_place", "_broken_at", "_carried")
    )
