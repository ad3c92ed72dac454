"""Tests for tables and zones: atomic commits, time travel, restarts and concurrent writers."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tarn.session import side_by_side
from tarn.storage.lake import Source
from tarn.storage.table import TableSpec
from tarn.storage.work import new_work_path
from tarn.storage.zone import Run
from tests.support import (
    assert_tables_equal,
    day,
    get_executed_plan,
    make_df,
    local,
    collect_sorted_rows,
)

SPEC = TableSpec("things", key=("id",), order_by=("at",), partition_by="kind")


@pytest.fixture
def things(spark):
    """Return a factory that builds a DataFrame from (id, kind, day) tuples."""
    return lambda *rows: make_df(
        spark,
        "id int, kind string, at timestamp",
        [(*row[:2], day(row[2])) for row in rows],
    )


def collect_ids_and_kinds(df) -> list[tuple]:
    return collect_sorted_rows(df.select("id", "kind"))


def now() -> datetime:
    return datetime.now(timezone.utc)


def read_and_check_sql_parity(lake, table) -> list[tuple]:
    """Assert that Python and SQL reads of the table match, then return its sorted (id, kind) pairs."""
    assert_tables_equal(lake.spark.table(lake.name(table.spec.name)), table.read())
    return collect_ids_and_kinds(table.read())


def stored_bytes(table) -> int:
    return sum(path.stat().st_size for path in local(table.path).rglob("*.parquet"))


@pytest.mark.parametrize("partition_by", ["kind", None])
def test_merge_results_match_before_and_after_compaction(lake, things, partition_by):
    table = lake.table(
        replace(SPEC, partition_by=partition_by, visible="NOT kind <=> 'deleted'")
    )
    table.merge(
        things((1, "a", 2), (2, "a", 2), (3, "b", 2), (4, None, 2), (None, "b", 2))
    )
    table.merge(things((1, "late", 1), (2, "deleted", 3), (3, "x/y=%", 3)))
    expected = [(None, "b"), (1, "a"), (3, "x/y=%"), (4, None)]
    assert read_and_check_sql_parity(lake, table) == expected

    table.fold()
    assert read_and_check_sql_parity(lake, table) == expected
    assert "Exchange" not in get_executed_plan(table.read()) + get_executed_plan(
        lake.spark.table(lake.name("things"))
    )
    table.merge(things((2, "late", 2), (4, "a", 3), (None, "c", 3), (5, None, 1)))
    assert read_and_check_sql_parity(lake, table) == [
        (None, "c"),
        (1, "a"),
        (3, "x/y=%"),
        (4, "a"),
        (5, None),
    ]
    assert re.search(
        "BroadcastHashJoin.*LeftAnti",
        get_executed_plan(lake.spark.table(lake.name("things"))),
    )
    assert table.count() == 5


def test_small_merge_has_low_write_amplification(lake, things):
    table = lake.table(SPEC)
    table.merge(things(*((row_id, "a", 2) for row_id in range(50_000))))
    initial_bytes = stored_bytes(table)
    table.merge(things((7, "a", 3)))
    assert stored_bytes(table) - initial_bytes < initial_bytes / 50


def test_sql_and_python_aggregate_batches_identically(lake, things):
    table = lake.table(replace(SPEC, combine={"runs": "sum"}))
    for count, (kind, day_number) in enumerate(
        [("a", 2), ("b", 3), ("late", 1), ("c", 4)], 1
    ):
        table.merge(things((1, kind, day_number)).selectExpr("*", "1L AS runs"))
        assert read_and_check_sql_parity(lake, table) == [
            (1, "b" if kind == "late" else kind)
        ]
        assert collect_sorted_rows(
            lake.spark.table(lake.name("things")).select("runs")
        ) == [(count,)]
        if count == 2:
            table.fold()


def test_merge_is_atomic_and_idempotent(lake, things):
    table = lake.table(SPEC)
    assert table.merge(things((1, "a", 1)), once=("job", "run")) == 1
    table.fold()
    epoch_before = table.newest_epoch()
    with pytest.raises(Exception, match="broken"):
        table.merge(
            things((1, "b", 2), (2, "b", 2)).filter(
                "IF(id = 2, raise_error('broken'), TRUE)"
            )
        )
    assert table.merge(things((1, "c", 2)), once=("job", "run")) is None
    assert (table.newest_epoch(), read_and_check_sql_parity(lake, table)) == (
        epoch_before,
        [(1, "a")],
    )


def test_time_travel_uses_load_time_even_after_later_merges(lake, things):
    table = lake.table(SPEC)
    table.merge_loads(things((1, "a", 2), (1, "b", 4), (2, "a", 4), (1, "c", 6)), "at")
    table.fold()
    before_last_merge = now()
    table.merge(things((2, "d", 8)))
    snapshots = {
        day(1): [],
        day(4) - timedelta(microseconds=1): [(1, "a")],
        day(4): [(1, "b"), (2, "a")],
        before_last_merge: [(1, "c"), (2, "a")],
        now(): [(1, "c"), (2, "d")],
    }
    session = lake.sql_session()
    for timestamp, expected in snapshots.items():
        assert collect_ids_and_kinds(table.as_of(timestamp)) == expected
        assert (
            collect_ids_and_kinds(
                session.sql(
                    f"SELECT * FROM things_as_of(TIMESTAMP '{timestamp.isoformat()}')"
                )
            )
            == expected
        )


def test_late_arriving_load_is_visible_from_its_load_time(lake, things):
    table = lake.table(SPEC)
    table.merge_loads(things((1, "a", 10), (2, "a", 14)), "at")
    table.merge_loads(things((3, "late", 12)), "at")
    assert [table.as_of(day(day_number)).count() for day_number in (11, 13, 15)] == [
        1,
        2,
        3,
    ]


def test_sql_session_resolves_unqualified_names_without_affecting_caller_session(lake):
    query = "SELECT current_catalog(), current_database(), extract_year('raw/year=2021/a.csv')"
    assert collect_sorted_rows(lake.sql_session().sql(query)) == [
        ("spark_catalog", lake.database, 2021)
    ]
    assert lake.spark.catalog.currentDatabase() == "default"


def test_thousands_of_loads_are_written_to_one_file(lake):
    table = lake.table(SPEC)
    df = lake.spark.range(5000, numPartitions=2).selectExpr(
        "id", "'a' AS kind", "timestamp_seconds(id) AS at"
    )
    table.merge_loads(df, "at")
    assert len(list(local(table.path).rglob("*.parquet"))) == 1
    assert table.as_of(datetime.fromtimestamp(99, timezone.utc)).count() == 100


def test_reverted_loads_stay_reverted_and_can_be_reloaded(lake, things):
    table = lake.table(SPEC)
    table.merge_loads(
        things((1, "a", 1), (1, "bad", 2), (2, "bad", 2), (3, "worse", 3), (4, "a", 4)),
        "at",
    )
    table.fold()
    table.undo(day(2), day(3))
    assert read_and_check_sql_parity(lake, table) == [(1, "a"), (3, "worse"), (4, "a")]
    epoch_after_revert = table.newest_epoch()
    table.undo(day(2), day(3))
    assert table.newest_epoch() == epoch_after_revert

    table.merge_loads(things((2, "fixed", 2)), "at")
    table.undo(day(3), day(4))
    assert read_and_check_sql_parity(lake, table) == [(1, "a"), (2, "fixed"), (4, "a")]
    assert collect_ids_and_kinds(table.as_of(day(2))) == [(1, "bad"), (2, "bad")]


def test_merge_can_be_reverted_by_commit_time_unless_table_was_rewritten(lake, things):
    table = lake.table(SPEC)
    table.merge(things((1, "a", 1)))
    start = now()
    table.merge(things((1, "bad", 2), (2, "bad", 2)))
    end = now()
    table.merge(things((3, "a", 3)))
    table.undo(start, end)
    assert collect_ids_and_kinds(table.read()) == [(1, "a"), (3, "a")]

    table.delete_where(F.col("id") == 1)
    assert collect_ids_and_kinds(table.read()) == [(3, "a")]
    with pytest.raises(ValueError, match="rewritten"):
        table.undo(end, now())
    after_rewrite = now()
    table.merge(things((3, "bad", 4), (4, "bad", 4)))
    table.undo(after_rewrite, now())
    assert read_and_check_sql_parity(lake, table) == [(3, "a")]


def test_schema_evolution_adds_columns_but_type_changes_require_rewrite(lake, things):
    table = lake.table(SPEC)
    table.merge(things((1, "a", 1)))
    table.merge(things((2, "a", 1)).withColumn("size", F.lit(7)))
    assert len(read_and_check_sql_parity(lake, table)) == 2
    widened_df = things((3, "a", 1)).withColumn("size", F.lit(0.5))
    with pytest.raises(ValueError, match="rewrite"):
        table.merge(widened_df)
    table.rewrite(lambda df: df.withColumn("size", F.col("size").cast("double")))
    table.merge(widened_df)
    assert collect_sorted_rows(
        lake.spark.table(lake.name("things")).select("id", "size")
    ) == [(1, None), (2, 7.0), (3, 0.5)]


def test_rewrite_raises_on_concurrent_merge(lake, things):
    def merge_during_rewrite(df):
        lake.table(SPEC).merge(things((2, "a", 1)), once=("job", "meanwhile"))
        return df

    lake.table(SPEC).merge(things((1, "a", 1)))
    with pytest.raises(RuntimeError, match="job-meanwhile"):
        lake.table(SPEC).rewrite(merge_during_rewrite)


def test_new_catalog_discovers_existing_tables(lake, things):
    spec = replace(SPEC, combine={"at": "max"}, order_by=("kind",))
    lake.table(spec).merge(things((1, "a", 1), (1, "b", 1)))
    new_lake = replace(lake, database=f"{lake.database}_new")
    (table,) = new_lake.tables()
    table.publish()
    assert (table.spec, read_and_check_sql_parity(new_lake, table)) == (
        spec,
        [(1, "b")],
    )


def test_readers_see_only_complete_batches_during_concurrent_merges(lake):
    def merge_batch(writer_id: int) -> None:
        df = lake.spark.range(100).selectExpr(
            "id", "string(id % 2) AS kind", f"{writer_id} AS at"
        )
        lake.table(SPEC).merge(
            df.union(df.withColumn("id", F.col("id") + 100 * writer_id))
        )

    def is_consistent(df) -> bool:
        # Each writer has 100 unique keys, and the highest writer ID committed so far also owns the 100 shared keys.
        row_counts = [
            count for _, count in collect_sorted_rows(df.groupBy("at").count())
        ]
        return row_counts == [100] * (len(row_counts) - 1) + [200]

    merge_batch(1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            side_by_side,
            lake.spark,
            [partial(merge_batch, writer_id) for writer_id in (2, 3, 4)],
        )
        while not future.done():
            assert is_consistent(lake.table(SPEC).read()) and is_consistent(
                lake.spark.table(lake.name("things"))
            )
        future.result()
    assert is_consistent(lake.table(SPEC).read())
    assert lake.spark.table(lake.name("things")).count() == 500


def test_zone_contains_each_committed_run_exactly_once(lake, things):
    zone = lake.staged(Source("things", ("kind",)))
    first_run = Run()
    second_run = Run()
    zone.append(things((1, "a", 1)), first_run)
    things((9, "unfinished", 1)).write.partitionBy("kind").parquet(
        f"{zone.path}/run_id={second_run.id}"
    )
    assert collect_ids_and_kinds(zone.read()) == [(1, "a")]
    with pytest.raises(FileNotFoundError):
        zone.read(second_run)

    for _ in range(2):
        assert zone.append(
            things((2, "b", 1)).withColumn("size", F.lit(7)), second_run
        ) == {"rows": 1}
    assert collect_sorted_rows(zone.read().select("id", "size")) == [(1, None), (2, 7)]
    zone.overwrite(things(), Run())
    assert collect_ids_and_kinds(zone.read()) == []


def test_task_retries_do_not_lose_or_duplicate_rows(lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = lake.spark.range(1000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    zone = lake.staged(Source("things"))
    assert zone.append(df, Run()) == {"rows": 1000}
    assert collect_sorted_rows(zone.read().select("id")) == [
        (row_id,) for row_id in range(1000)
    ]


def test_restarted_run_keeps_original_timestamps(lake):
    assert (
        lake.begin(Run("nightly", day(1), day(2)))
        == lake.begin(Run("nightly"))
        == Run("nightly", day(1), day(2))
    )


@pytest.mark.parametrize("run_id", ["", "..", "a/b"])
def test_rejects_invalid_run_id(run_id):
    with pytest.raises(ValueError):
        Run(run_id)


def test_work_path_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert new_work_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(cluster_session, "test")
