"""Tests for loading replicated files in each format and rebuilding tables by primary key. All data is synthetic."""

from __future__ import annotations

import pytest

from tarn.plans import change_feed, db_chain
from tarn.plans.keyed_tables import KeyedTable, apply_staged
from tarn.plans.onboarding import table_source
from tarn.plans.table_files import TableFiles, curate_table_files
from tarn.storage.zone import Run
from tests.support import (
    assert_tables_equal,
    day,
    make_df,
    write_file,
    collect_sorted_rows,
)


def apply_replica_files(
    lake, table: KeyedTable, *files: tuple[str, int, list[str]]
) -> None:
    """Stage and apply files in a single run. Each file is a (name, landing day, records) tuple."""
    schema = "file_path string, record_no bigint, source_table string, landed_at timestamp, record_text string"
    records = [
        (
            f"raw/{name}.csv",
            record_no,
            table.source_table,
            day(landing_day),
            record_text,
        )
        for name, landing_day, record_texts in files
        for record_no, record_text in enumerate(record_texts, 1)
    ]
    db_chain.stage(lake, run := Run(), make_df(lake.spark, schema, records))
    apply_staged(lake, run, [table])


def test_mixed_format_table_is_typed_and_deduplicated(lake):
    raw_dir = f"{lake.root}/raw/people"
    schema = "id int, at timestamp"
    rows = [(1, day(1)), (1, day(1).replace(microsecond=1)), (None, None)]
    make_df(lake.spark, schema, rows).write.parquet(raw_dir)
    write_file(f"{raw_dir}/more.csv", "1,2025-11-01 00:00:00\r\n2,\nx,\n3\n")
    write_file(f"{raw_dir}/notes.txt", "4,")
    report_df = curate_table_files(
        lake, {"people": TableFiles(raw_dir, make_df(lake.spark, schema, []).schema)}
    )
    assert collect_sorted_rows(report_df) == [("people", 5, 5, 0, 3, 4)]
    assert_tables_equal(
        lake.spark.table(lake.name("people")).select("id", "at"),
        make_df(lake.spark, schema, [*rows, (2, None)]),
    )
    assert collect_sorted_rows(
        lake.rejected(table_source("people")).read().select("record_text")
    ) == [(None,), ("3",), ("x,",)]


def test_no_op_change_does_not_start_validity_period(spark):
    operations = [
        ("U", "a"),
        ("U", None),
        ("U", None),
        ("D", None),
        ("D", None),
        ("I", None),
        ("U", "a"),
    ]
    changes = [
        (1, name, seq, day(seq), op) for seq, (op, name) in enumerate(operations, 1)
    ]
    changes_df = make_df(
        spark,
        "id int, name string, change_seq bigint, committed_at timestamp, op string",
        changes * 2,
    )
    history_df = change_feed.build_row_history(
        make_df(spark, "id int, name string", [(1, "a")]), changes_df, "id"
    )
    assert collect_sorted_rows(history_df.select("valid_from", "valid_to", "name")) == [
        (None, day(2), "a"),
        (day(2), day(4), None),
        (day(6), day(7), None),
        (day(7), None, "a"),
    ]


def test_point_in_time_replica_read_uses_landing_time(lake):
    schema = "change_seq bigint, op string, landed_at timestamp, id int, name string"
    rows = [
        (2, "U", day(12), 1, "c"),
        (1, "U", day(13), 1, "b"),
        (3, "D", day(15), 1, None),
    ]
    changes_df = make_df(lake.spark, schema, rows)
    replica = change_feed.replica_table(lake, "people", "id")
    change_feed.backfill(
        replica,
        make_df(lake.spark, "id int, name string", [(1, "a")]),
        changes_df,
        day(10),
    )
    snapshots = [
        collect_sorted_rows(change_feed.read_live_rows(replica, day(as_of_day)))
        for as_of_day in (9, 11, 14, 15)
    ]
    assert snapshots == [[], [(1, "a", None)], [(1, "c", 2)], []]
