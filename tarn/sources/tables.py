"""Readers for input tables stored as Parquet in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.sizes import repartition_small_input


def table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of table `name`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows cost far more to process than to shuffle.

    A small table is repartitioned if its files would leave most cores idle. Other tables keep their partitioning.
    """
    df = read_table(spark, data_dir, name)
    repartitioned_df = repartition_small_input(df)
    return (
        df
        if repartitioned_df is df
        or 2 * len(df.inputFiles()) > spark.sparkContext.defaultParallelism
        else repartitioned_df
    )
