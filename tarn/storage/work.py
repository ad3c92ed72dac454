"""Temporary work directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarn.storage.files import Files

_application_folders: dict[str, str] = {}


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tarn-", ignore_cleanup_errors=True)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A new path under `spark.checkpoint.dir`, in a folder that this application makes and removes when it ends.

    Only a single-machine session may leave that unset. It then gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = f"file:{_local_temp_dir().name}"
    if root not in _application_folders:
        _application_folders[root] = Files(spark).make_temporary_folder(root, "tarn")
    return f"{_application_folders[root]}/{purpose}-{uuid.uuid4().hex}"


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if set, otherwise zstd, which compresses text better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    metrics: Sequence[Column] = (),
    compression: str | None = None,
) -> dict:
    """Overwrite `path` with `rows` and return the `metrics`, plus the row count under 'rows'.

    Metrics are collected by the write tasks, so no second scan is needed and a retried task is
    counted only once.
    """
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"), *metrics)
    if sort_by:
        observed_df = observed_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = observed_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, "overwrite", list(partition_by), compression)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, purpose: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the `metrics`, plus the row count under 'rows'."""
    path = new_work_path(rows.sparkSession, purpose)
    metric_values = write_parquet(rows, path, metrics=metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a work directory and read them back, so that they are computed only once.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return materialize_with_metrics(rows, purpose)[0]


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit, so that long-running streams don't accumulate batches."""
    spark = rows.sparkSession
    with Files(spark).short_lived_folder(new_work_path(spark, purpose)) as path:
        write_parquet(rows, path, compression=get_compression_codec(spark))
        yield spark.read.schema(rows.schema).parquet(path)
