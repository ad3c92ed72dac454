"""Broadcast and partitioning decisions based on Spark's size estimates, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarn.operators.columns import rebind_to_session
from tarn.session import clone_session

# On-disk bytes per task. Below the minimum, task overhead dominates; above the maximum, the scan has enough splits.
MIN_TASK_BYTES = 32 << 10
MAX_TASK_BYTES = 16 << 20

# Spark estimates exabytes for an input of unknown size.
_UNKNOWN_BYTES = 1 << 50


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes, so materialize heavily reduced data first."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Sum the known input sizes of `df`. Unlike `estimated_bytes`, the result isn't inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_sized_shuffles(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Prepare `df` for writing with a shuffle partition count that scales with the input size.

    AQE coalesces small partitions but doesn't split those of a window or aggregation, and `repartition` would
    prevent map-side reduction of hot keys. So if the session has too few shuffle partitions for the inputs of `df`
    (or of `sized_like`, if given), the result is bound to a cloned session that has enough.
    """
    spark = df.sparkSession
    task_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_TASK_BYTES,
    )
    num_partitions = input_bytes(df if sized_like is None else sized_like) // task_bytes
    if num_partitions <= get_shuffle_partitions(df):
        return df
    return rebind_to_session(
        clone_session(spark, {"spark.sql.shuffle.partitions": num_partitions}), df
    )


def repartition_small_input(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small, expensive-to-parse input across the available cores. Large inputs are unchanged.

    Thousands of whole files or pages compress into one Parquet row group, which only one task can read.
    Pass `sized_like` to estimate the size from the stored data that `df` was derived from.
    """
    size_bytes = estimated_bytes(df if sized_like is None else sized_like)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * MAX_TASK_BYTES
        else df
    )
