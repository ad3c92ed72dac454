"""Test that streaming results match batch results despite out-of-order rows and micro-batch replay after a crash."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tarn.plans import api_chain, change_feed, history
from tarn.plans import expected_sql as batch_sql
from tarn.quality.alerts import IS_ALERT, score_runs
from tarn.quality.audit import AUDIT_TRAIL
from tarn.sources.api_pages import land_pages
from tarn.sources.providers import (
    API,
    API_FIELDS,
    PROVIDERS,
    RECORD_COLUMNS,
    to_staging_schema,
    sum_as_double,
    with_measures,
)
from tarn.streaming import batches, monitor, providers, raw_zone, replication
from tests.support import (
    API_PAGES_SCHEMA,
    assert_tables_equal,
    day,
    expected,
    make_df,
    write_file,
    collect_sorted_rows,
)


@pytest.fixture
def deliver(lake, monkeypatch):
    """Stream rows in two micro-batches. The second fails after writing but before Spark commits it, and is replayed."""

    def run_with_replay(module, df, start_query) -> None:
        def failing_for_each_batch(lake, job, stream, handle, every):
            def process_then_fail(batch_df, run):
                handle(batch_df, run)
                raise InterruptedError("died")

            return batches.for_each_batch(lake, job, stream, process_then_fail, every)

        def process_available() -> None:
            start_query(
                batches.read_file_stream(lake.spark, input_path, df.schema)
            ).awaitTermination()

        input_path = f"{lake.root}/inbox"
        in_first_batch = F.xxhash64("_metadata.row_index") < 0
        df.filter(in_first_batch).write.parquet(input_path)
        process_available()
        df.filter(~in_first_batch).write.parquet(input_path, "append")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died"
        ):
            patch.setattr(module, "for_each_batch", failing_for_each_batch)
            process_available()
        process_available()

    return run_with_replay


def test_rows_are_staged_exactly_once(lake, odd, deliver):
    deliver(
        providers, df := odd("provider_services"), partial(providers.stage_rows, lake)
    )
    assert_tables_equal(lake.staged(API).read().drop("run_id"), to_staging_schema(df))


def test_rows_are_split_and_each_batch_is_audited_once(lake, odd, tables, deliver):
    deliver(
        providers, odd("provider_services"), partial(providers.split_by_quality, lake)
    )
    expected_table = expected(batch_sql.API_DATA_QUALITY, tables["odd"])
    assert_tables_equal(
        api_chain.checked_rows(lake).select(expected_table.column_names), expected_table
    )
    audit_df = lake.table(AUDIT_TRAIL).read()
    assert collect_sorted_rows(
        audit_df.agg(F.count("*"), F.sum("records_processed"))
    ) == [(2, expected_table.num_rows)]


def test_provider_upserts_match_batch_result(lake, odd, tables, deliver):
    deliver(
        providers, odd("provider_services"), partial(providers.upsert_providers, lake)
    )
    providers_df = lake.table(PROVIDERS).read().select(*RECORD_COLUMNS)
    assert_tables_equal(
        providers_df, expected(batch_sql.API_STAGED_TO_CURATED, tables["odd"])
    )


def test_running_totals_match_full_recompute(lake, odd, deliver):
    deliver(
        providers,
        df := odd("provider_services"),
        partial(providers.refresh_totals, lake),
    )
    expected_df = (
        with_measures(history.get_current_records(to_staging_schema(df)))
        .groupBy("hcpcs_cd", "year")
        .agg(
            F.count("*"),
            F.count_distinct("rndrng_npi"),
            sum_as_double("services"),
            sum_as_double("paid_amount"),
        )
    )
    assert collect_sorted_rows(providers.procedure_totals(lake)) == collect_sorted_rows(
        expected_df
    )


def test_cdc_replica_matches_batch_result(lake, odd, tables, deliver):
    replica = change_feed.replica_table(lake, "accounts", "account_id")
    change_feed.replicate(replica, odd("accounts"), None, "full-load")
    deliver(
        replication,
        odd("account_changes"),
        partial(replication.apply_changes, lake, replica),
    )
    assert_tables_equal(
        change_feed.read_live_rows(replica),
        expected(batch_sql.DB_APPLY_CHANGES, tables["odd"]),
    )


def test_new_api_files_are_curated_once_and_invalid_batch_does_not_block_others(lake):
    # Synthetic data: a valid file, an invalid file, and a valid file with its columns reversed.
    files = {
        "year=2020/a b [1].csv": (API_FIELDS, "1,A,F,1,2,30,20,10"),
        "year=2020/bad.csv": (API_FIELDS, "2,A,F,9,2,30,20,10"),
        "year=2021/50%25.csv": (API_FIELDS[::-1], "10,20,30,2,1,F,A,3"),
    }
    for name, (header, record) in files.items():
        write_file(f"{lake.raw(API)}/{name}", f"{','.join(header)}\n{record}\n")
        raw_zone.follow_api_files(lake).awaitTermination()
    raw_zone.follow_api_files(lake).awaitTermination()
    assert collect_sorted_rows(api_chain.zone_counts_by_year(lake)) == [
        (2020, 2, 1, 1, 1),
        (2021, 1, 1, 0, 1),
    ]
    assert collect_sorted_rows(lake.table(PROVIDERS).read().select("rndrng_npi")) == [
        ("1",),
        ("3",),
    ]


def test_landing_new_dataset_does_not_restage_earlier_dataset(lake):
    for dataset_id in (1, 2):
        # Synthetic API page.
        page = (
            dataset_id,
            2020,
            day(dataset_id),
            0,
            2,
            200,
            f'[{{"Rndrng_NPI": "{dataset_id}"}}]',
        )
        land_pages(make_df(lake.spark, API_PAGES_SCHEMA, [page]), lake.raw(API))
        raw_zone.follow_api_files(lake).awaitTermination()
    assert collect_sorted_rows(lake.staged(API).read().select("rndrng_npi")) == [
        ("1",),
        ("2",),
    ]


def test_each_audit_row_is_counted_and_alerted_once(lake, odd, deliver):
    deliver(
        monitor,
        audit_df := odd("quality_audit"),
        partial(monitor.follow_audit_trail, lake),
    )
    runs_df = score_runs(audit_df)
    status_df = lake.table(monitor.JOB_STATUS).read()
    expected_df = runs_df.groupBy("job").agg(F.count("*"), F.max("audited_at"))
    assert collect_sorted_rows(
        status_df.select("job", "run_count", "last_audited_at")
    ) == collect_sorted_rows(expected_df)
    assert_tables_equal(
        lake.staged(monitor.ALERT_FEED).read().drop("run_id"), runs_df.filter(IS_ALERT)
    )
