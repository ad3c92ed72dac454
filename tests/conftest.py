"""Shared fixtures: a Spark session, the test tables, and an isolated lake for each test."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import hypothesis
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tarn.session import LOCAL_JVM_OPTIONS, build_local_session
from tarn.sources.tables import read_table
from tarn.storage.lake import Lake
from tests.odd_tables import write_empty_tables, write_edge_case_tables

hypothesis.settings.register_profile(
    "repeatable", derandomize=True, database=None, deadline=None, max_examples=300
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        # Retry failed tasks once, to mimic a cluster.
        "spark.master": "local[8, 2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("work").as_uri(),
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse").as_uri(),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> dict[str, str]:
    """Return input directories by dataset name: generated tables at two scale factors, edge-case and empty tables."""
    root = os.environ["TEST_DATA_DIR"]
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(f"{root}/sf0.001", edge_case_dir)
    write_empty_tables(f"{root}/sf0.001", empty_dir)
    return {
        "tiny": f"{root}/sf0.001",
        "small": f"{root}/sf0.01",
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def odd(spark, tables) -> Callable[[str], DataFrame]:
    """Return a function that reads an edge-case table by name."""
    return partial(read_table, spark, tables["odd"])


@pytest.fixture
def embedded_database(spark) -> str:
    """Return the JDBC URL of a new in-memory Derby database in Spark's JVM."""
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def no_broadcast(settings) -> None:
    """Disable automatic broadcast joins."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def results(
    request, spark, tables
) -> Iterator[dict[tuple[Callable, str], Future[pa.Table]]]:
    """Yield result futures for the module's selected (query, dataset) cases.

    Small queries are dominated by single-threaded planning, so several are run concurrently.
    """
    params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)

    def run_query(query: Callable, dataset: str) -> pa.Table:
        return query(spark, tables[dataset]).toArrow()

    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys((p["query"], p["dataset"]) for p in params)
    }
    pool.shutdown(cancel_futures=True)
