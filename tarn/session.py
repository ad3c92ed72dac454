"""Spark sessions configured for the library's jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has the statistics needed for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuned for single-machine throughput. Without its native library, Hadoop spawns a process per local file it writes.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    LOCAL_JVM_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
    )


def build_session(
    app_name: str = "tarn", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster set by `spark-submit`; `settings` override the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings={**local_settings, **(settings or {})})


def clone_session(
    spark: SparkSession, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Clone `spark` into a session that shares its executors but has its own settings and current database."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in (settings or {}).items():
        session.conf.set(name, value)
    return session


def side_by_side(
    spark: SparkSession, actions: Iterable[Callable[[], T]], width: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently on up to `width` threads and return their results in order.

    The actions inherit the caller's job group and tags. All of them finish before the first error
    is raised, so none is still writing when the caller handles it.
    """
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
