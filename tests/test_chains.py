"""Tests for batch job outputs, failure handling, restarts and reruns. All input files are synthetic."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import date

import pytest

from tarn.plans import api_chain, change_feed, db_chain, extracts, flows, history
from tarn.plans.onboarding import TableConfig, onboard_tables
from tarn.quality.audit import AUDIT_TRAIL
from tarn.sources.providers import API, API_FIELDS, PROVIDERS, to_staging_schema
from tarn.storage.lake import Source
from tarn.storage.zone import Run
from tests.support import (
    API_PAGES_SCHEMA,
    day,
    make_df,
    local,
    providers,
    write_file,
    collect_sorted_rows,
)

HEADER = ",".join(API_FIELDS)
GOOD, BAD = "A,F,1,2,30,20,10", "A,F,9,2,30,20,10"
FILES_SCHEMA = "file_path string, sender string, landed_at timestamp, content string"


def read_audit_trail(lake, *columns) -> list[tuple]:
    return collect_sorted_rows(lake.table(AUDIT_TRAIL).read().select(*columns))


def test_failed_quality_gate_stops_chain_after_all_other_writes(lake):
    write_file(f"{lake.raw(API)}/year=2020/data.csv", f"{HEADER}\n1,{GOOD}\n2,{BAD}\n")
    with pytest.raises(api_chain.QualityGateError):
        api_chain.run_api_chain(lake)
    assert collect_sorted_rows(api_chain.zone_counts_by_year(lake)) == [
        (2020, 2, 1, 1, 0)
    ]
    assert read_audit_trail(lake, "status", "beneficiary_violations") == [("FAILED", 1)]

    write_file(f"{lake.raw(API)}/year=2020/data.csv", f"{HEADER}\n1,{GOOD}\n2,{GOOD}\n")
    assert api_chain.run_api_chain(lake) == 2
    assert collect_sorted_rows(api_chain.zone_counts_by_year(lake)) == [
        (2020, 4, 2, 0, 2)
    ]
    assert read_audit_trail(lake, "status") == [("FAILED",), ("PASSED",)]


@pytest.mark.parametrize(
    "step",
    ["plans.api_chain.check", "quality.audit.record", "storage.table.latest_per_key"],
)
def test_interrupted_run_completes_on_retry(lake, monkeypatch, step):
    def run_chain(run_id, *overrides):
        staged_df = to_staging_schema(providers(lake.spark, *overrides))
        return api_chain.run_api_chain(
            lake, Run(run_id), staged_df, gate=False, keep_earlier=True
        )

    def raise_interrupted(*_):
        raise InterruptedError

    run_chain("first", {})
    second_batch = ({"rndrng_npi": "2"}, {"rndrng_npi": "2"}, {"tot_benes": None})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"tarn.{step}", raise_interrupted)
        run_chain("second", *second_batch)
    assert lake.spark.table(lake.name(PROVIDERS.name)).count() == 1
    assert run_chain("second", *second_batch) == 2
    assert collect_sorted_rows(api_chain.zone_counts_by_year(lake)) == [
        (2020, 4, 3, 1, 2)
    ]
    assert read_audit_trail(lake, "job_run_id", "records_processed") == [
        ("first", 1),
        ("second", 3),
    ]


def test_incremental_run_stages_only_new_files(lake):
    write_file(
        old_file := f"{lake.raw(API)}/year=2019/data.csv", f"{HEADER}\n1,{GOOD}\n"
    )
    write_file(f"{lake.raw(API)}/undated.csv", f"{HEADER}\n2,{GOOD}\n")
    os.utime(local(old_file), (0, day(10).timestamp() - 60))
    api_chain.stage(lake, Run(since=day(10)))
    assert collect_sorted_rows(
        lake.staged(API).read().select("rndrng_npi", "year")
    ) == [("2", None)]


def test_malformed_api_records_are_rejected(lake):
    write_file(
        f"{lake.raw(API)}/year=2020/data.csv",
        f"{HEADER}\r\n1,{GOOD}\n2,{GOOD},surplus\n3,{GOOD}\n",
    )
    assert api_chain.stage(lake, Run()) == 2
    assert collect_sorted_rows(
        lake.rejected(API).read().select("year", "record_text")
    ) == [(2020, f"2,{GOOD},surplus")]


def test_similar_source_tables_get_unique_view_names():
    tables = ["a/b_c", "a_b/c", "A/b_c", "a/b c", "a_b_c"]
    view_names = list(map(db_chain.view_name, tables))
    assert view_names[0] == "rds_a_b_c" and len(set(view_names)) == len(tables)


def test_wide_dataset_preserves_values_without_blocking_other_datasets(lake):
    base_record = dict(zip(API_FIELDS, f"1,{GOOD}".split(",")))
    records_by_year = {
        2020: base_record,
        2021: base_record | {f"Key{i}": str(i) for i in range(10_001)},
    }
    pages = [
        (1, year, day(1), 0, 2, 200, json.dumps([record]))
        for year, record in records_by_year.items()
    ]
    assert (
        flows.run_daily(lake, make_df(lake.spark, API_PAGES_SCHEMA, pages))[0].error
        is None
    )
    curated_df = lake.spark.table(lake.name(PROVIDERS.name))
    other_fields_df = curated_df.selectExpr(
        "year", "size(other_fields)", "other_fields['key10000']"
    )
    assert collect_sorted_rows(other_fields_df) == [
        (2020, 0, None),
        (2021, 10_001, "10000"),
    ]


def test_audit_and_quarantine_run_for_each_load_regardless_of_score(lake):
    failing_load = [{"landed_at": day(11), "rndrng_npi": npi} for npi in ("2", None)]
    loads_df = to_staging_schema(
        providers(
            lake.spark, {}, *failing_load, {"landed_at": day(12), "rndrng_npi": "3"}
        )
    )
    report_df = history.gate_each_load(lake, Run(), loads_df).select(
        "landed_at", "curated_rows"
    )
    assert collect_sorted_rows(report_df) == [(day(10), 1), (day(11), 1), (day(12), 2)]
    assert read_audit_trail(lake, "status") == [("FAILED",), ("PASSED",), ("PASSED",)]
    assert lake.quarantine(API).read().count() == 1


def test_load_overwrites_only_matching_year_partitions(lake):
    history.replace_years(
        lake, providers(lake.spark, {"year": 2019}, {}, {}, {"year": None})
    )
    second_load_df = providers(
        lake.spark, {"landed_at": day(11)}, {"landed_at": day(11), "year": None}
    )
    zone_df = history.replace_years(lake, second_load_df).select("year", "landed_at")
    assert collect_sorted_rows(zone_df) == [
        (None, day(11)),
        (2019, day(10)),
        (2020, day(11)),
    ]


def test_out_of_order_change_does_not_restore_deleted_row(lake):
    def make_changes(*rows):
        return make_df(
            lake.spark, "change_seq bigint, op string, id int, name string", rows
        )

    replica = change_feed.replica_table(lake, "people", "id")
    change_feed.replicate(
        replica,
        make_df(lake.spark, "id int, name string", [(1, "a"), (2, "b")]),
        None,
        "full-load",
    )
    change_feed.replicate(
        replica, None, make_changes((5, "D", 1, None), (6, "D", 9, None)), "cdc"
    )
    change_feed.replicate(
        replica, None, make_changes((4, "U", 1, "late"), (7, "I", 9, "back")), "cdc"
    )
    assert collect_sorted_rows(change_feed.read_live_rows(replica)) == [
        (2, "b", None),
        (9, "back", 7),
    ]
    with pytest.raises(ValueError):
        change_feed.replicate(replica, None, None, "sometimes")


def test_watermark_persists_across_restarts_and_missed_updates_are_reported(lake):
    schema = "invoice_id int, updated_at timestamp, extracted_at timestamp"
    first_df = make_df(lake.spark, schema, [(1, day(5), day(10)), (2, None, day(10))])
    second_df = make_df(
        lake.spark,
        schema,
        [(2, day(4), day(11)), (3, day(5), day(11)), (4, day(6), day(11))],
    )
    for extract_df in (first_df, second_df, second_df):
        extracts.load_increments(lake.table(extracts.INVOICES), extract_df)
    table = lake.table(extracts.INVOICES)
    assert collect_sorted_rows(table.read()) == [
        (1, day(5), day(10)),
        (2, None, day(10)),
        (4, day(6), day(11)),
    ]
    missed_df = extracts.find_missed_updates(table, first_df.union(second_df)).select(
        "invoice_id", "problem"
    )
    assert collect_sorted_rows(missed_df) == [(2, "stale"), (3, "missing")]


def test_event_date_range_read_prunes_partitions(lake):
    table = lake.table(extracts.INVOICES_BY_DATE)
    schema = "invoice_id int, issued_on date, extracted_at timestamp"
    initial_rows = [
        (1, date(2025, 1, 5), day(1)),
        (2, date(2025, 3, 1), day(1)),
        (3, None, day(1)),
    ]
    for rows in (initial_rows, [(1, date(2025, 3, 9), day(2))]):
        table.merge(extracts.with_event_date(make_df(lake.spark, schema, rows)))
    table.fold()
    # Corrupt the November partition so that the read fails unless it is pruned.
    for path in local(table.path).rglob("event_month=2025-11-01/*.parquet"):
        path.write_text("not parquet")
    result_df = extracts.read_event_dates(
        table, date(2025, 1, 2), date(2025, 3, 31)
    ).select("invoice_id", "event_date")
    assert collect_sorted_rows(result_df) == [
        (1, date(2025, 3, 9)),
        (2, date(2025, 3, 1)),
    ]


def test_onboarded_table_is_upserted_by_later_runs(lake):
    config = [TableConfig("people", key=["id"], required=["name"])]
    for rows in ([(1, "a"), (2, None)], [(1, "b"), (3, "")]):
        report_df = onboard_tables(
            lake,
            config,
            {"people": make_df(lake.spark, "id int, name string", rows)}.get,
        )
    assert collect_sorted_rows(report_df) == [("people", 2, 2, 0, 0, 2)]
    assert collect_sorted_rows(
        lake.spark.table(lake.name("people")).select("id", "name")
    ) == [(1, "b"), (3, "")]
    assert collect_sorted_rows(
        lake.quarantine(Source("tables/people")).read().select("id")
    ) == [(2,)]
    assert read_audit_trail(lake, "subject", "records_passed") == [
        ("people", 1),
        ("people", 2),
    ]
