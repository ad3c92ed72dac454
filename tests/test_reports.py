"""Tests for views, materialized reports and their query plans."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tarn.analytics import dashboard, kpi
from tarn.cli import QUERIES
from tarn.governance import lineage, monitoring
from tarn.plans import history
from tarn.quality import alerts, audit, expectations
from tarn.sources.providers import PROVIDERS, to_staging_schema
from tarn.storage.lake import Source
from tarn.storage.zone import Run
from tarn.streaming.providers import compute_totals_delta
from tests.support import (
    assert_tables_equal,
    day,
    get_executed_plan,
    make_df,
    local,
    providers,
    collect_sorted_rows,
    collect_rows,
)

VIEW_ORDERS = {
    "provider_service_volume": "-total_services_rendered",
    "provider_revenue_performance": "-total_paid",
    "provider_service_analysis": "-total_services",
    "top_procedures_by_volume": "-total_services_nationwide",
    "procedure_cost_efficiency": "+procedure_code",
    "provider_charge_accuracy": "-payment_accuracy_ratio_pct",
    "beneficiary_concentration_analysis": "-services_per_beneficiary",
    "yoy_provider_trends": "+provider_id -year",
    "yoy_procedure_trends": "+procedure_code -year",
    "provider_revenue_percentiles": "-provider_total_paid",
    "procedure_volume_percentiles": "-procedure_volume",
    "data_quality_overview": "-year",
}


@pytest.mark.parametrize(("view", "order"), VIEW_ORDERS.items())
def test_view_is_sorted_scans_once_and_stays_under_jit_limit(odd, view, order):
    view_df = kpi.compute_kpi(view, odd("provider_services"))
    sort_keys = [
        (key[1:], "ascending" if key[0] == "+" else "descending")
        for key in order.split()
    ]
    result = view_df.toArrow()
    assert collect_rows(result) == collect_rows(result.sort_by(sort_keys))
    assert get_executed_plan(view_df).count("FileScan") == 1
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    codegen_output = view_df.sparkSession._jvm.PythonSQLUtils.explainString(
        view_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000


def test_view_prunes_unused_columns(odd):
    plan = get_executed_plan(
        kpi.compute_kpi("beneficiary_concentration_analysis", odd("provider_services"))
    )
    assert (
        "ReadSchema: struct<rndrng_npi:string,tot_benes:string,tot_srvcs:string,year:int>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(rndrng_npi)]" in plan


def test_deployed_views_reflect_table_updates_and_prune_partitions(lake, settings):
    settings({"spark.sql.maxMetadataStringLength": "500"})
    spark, table = lake.spark, lake.table(PROVIDERS)
    table.merge(to_staging_schema(providers(spark, {})))
    with pytest.raises(LookupError):
        kpi.verify_views(spark, lake.database)
    for _ in range(2):
        kpi.deploy_views(spark, lake.database, lake.name(PROVIDERS.name))
    table.merge(
        to_staging_schema(
            providers(
                spark, {"year": 2021, "tot_srvcs": "2.5", "avg_mdcr_pymt_amt": "1.07"}
            )
        )
    )
    trend_df = spark.table(lake.name("yoy_provider_trends")).filter("year = 2021")
    assert collect_sorted_rows(
        trend_df.select("annual_services", "annual_revenue")
    ) == [(3, 2.68)]
    table.fold()
    compacted_df = spark.table(lake.name("yoy_provider_trends")).filter("year = 2021")
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2021", get_executed_plan(compacted_df)
    )


def test_provider_lookup_pushes_down_filters(lake, odd, settings):
    settings({"spark.sql.maxMetadataStringLength": "500"})
    table = history.backfill(lake, to_staging_schema(odd("provider_services")))
    plan = get_executed_plan(history.provider_as_of(table, "91", day(15)))
    assert (
        "StringStartsWith(rndrng_npi,91)" in plan
        and "LessThanOrEqual(history_time" in plan
    )


def test_date_lookup_pushes_down_filters(odd, settings):
    settings({"spark.sql.maxMetadataStringLength": "500"})
    plan = get_executed_plan(
        audit.by_date(odd("quality_audit"), "2025-11-10", "2025-11-16")
    )
    assert re.search(
        r"PushedFilters: \[Or\(.*GreaterThanOrEqual\(execution_date.*LessThan\(audited_at",
        plan,
    )


def test_running_totals_read_only_affected_year_partitions(lake):
    table = lake.table(PROVIDERS)
    table.merge(
        to_staging_schema(
            providers(
                lake.spark, {"year": 2019}, {}, {"place_of_srvc": None, "year": 2021}
            )
        )
    )
    # Corrupt the 2019 partition so that any attempt to read it fails.
    for path in local(table.path).rglob("year=2019/*.parquet"):
        path.write_text("not parquet")
    # With a null year, the second row's concatenated key collides with that of the stored 2021 row.
    updates = [{"tot_srvcs": "5"}, {"place_of_srvc": "2021", "year": None}]
    batch_df = to_staging_schema(
        providers(lake.spark, *({**row, "landed_at": day(11)} for row in updates))
    )
    delta_df = compute_totals_delta(table, batch_df).select(
        "year", "record_count", "services"
    )
    assert collect_sorted_rows(delta_df) == [(None, 1, 2), (2020, 0, 3), (2021, -1, -2)]


@pytest.mark.parametrize(
    "name",
    [
        "api_land_pages",
        "federated_account_overview",
        "federated_benchmark_by_category",
        "invoice_expectations",
        "invoices_masked_by_region",
        "staged_replace_years",
    ],
)
def test_results_do_not_depend_on_broadcasting(spark, tables, settings, name):
    broadcast_result = QUERIES[name](spark, tables["odd"]).toArrow()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_result = QUERIES[name](spark, tables["odd"])
    assert_tables_equal(shuffle_result, broadcast_result)
    assert not re.search("Broadcast|Cartesian", get_executed_plan(shuffle_result))


def test_refresh_overwrites_materialized_dataset_and_matches_live_query(lake, odd):
    dashboard.refresh_dataset(lake, providers(lake.spark, {"year": 1}))
    dashboard.refresh_dataset(lake, odd("provider_services"))
    live_df = dashboard.refresh_dataset(lake, odd("provider_services"), "live")
    assert_tables_equal(lake.spark.table(lake.name(dashboard.DATASET.name)), live_df)
    with pytest.raises(ValueError):
        dashboard.refresh_dataset(lake, odd("provider_services"), "cached")


@pytest.mark.parametrize(
    ("texts", "counts"),
    [
        (["0", "0.1", "0.19999999", "0.2", "0.3", "x"], [1, 2, 2]),
        (["7", "7"], [2, 0, 0]),
        (["x", None], []),
    ],
)
def test_histogram_bins_include_lower_bound(spark, texts, counts):
    bins_df = dashboard.histogram(
        providers(spark, *({"tot_benes": text} for text in texts)), "beneficiaries", 3
    )
    assert [row[-1] for row in collect_sorted_rows(bins_df)] == counts


def test_failing_rows_are_quarantined_with_violated_rules(lake):
    suite = [
        expectations.ConditionExpectation("positive", "size > 0"),
        expectations.ForeignKeyExpectation("known", "owner", parent="owners", key="id"),
        expectations.UniqueExpectation("single", ["id"]),
    ]
    df = make_df(
        lake.spark,
        "id int, owner bigint, size int",
        [(1, 0, 1), (2, None, None), (3, 7, 0), (3, 0, 1)],
    )
    report_df = expectations.run_suite(
        lake, Run(), "things", df, suite, {"owners": lake.spark.range(1)}
    )
    assert collect_sorted_rows(report_df) == [
        ("known", 4, 1, False),
        ("positive", 4, 1, False),
        ("single", 4, 2, False),
    ]
    quarantined_df = (
        lake.quarantine(Source("things")).read().select("owner", "broken_rules")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (0, ["single"]),
        (7, ["positive", "known", "single"]),
    ]


def test_rerun_does_not_duplicate_alerts(lake, odd):
    first_run_df = alerts.raise_alerts(lake, Run(), odd("quality_audit")).drop(
        "raised_at"
    )
    assert_tables_equal(
        alerts.raise_alerts(lake, Run(), odd("quality_audit")).drop("raised_at"),
        first_run_df,
    )


def test_purge_expired_is_idempotent(lake, odd):
    audit_table = lake.table(audit.AUDIT_TRAIL)
    audit_table.merge(audit.to_audit_rows(odd("quality_audit")))
    audit.purge_expired(audit_table, day(25))
    epoch_after_purge = audit_table.newest_epoch()
    audit.purge_expired(audit_table, day(25))
    assert (
        epoch_after_purge.has_snapshot
        and audit_table.newest_epoch() == epoch_after_purge
    )
    assert (
        audit_table.read().agg(F.min("ttl_timestamp")).first()[0] >= day(25).timestamp()
    )


def test_lineage_links_avoid_cross_join_of_inputs_and_outputs(spark):
    dataset_names = [[f"{zone}/{i}" for i in range(300)] for zone in ("raw", "mart")]
    runs_df = make_df(
        spark,
        "run_state string, inputs array<string>, outputs array<string>",
        [("SUCCEEDED", *dataset_names)],
    )
    assert lineage.links(runs_df).count() == 600


def test_daily_trend_aggregates_runs_by_date(spark):
    count_columns_ddl = ", ".join(
        f"{name} bigint" for name in (*audit.RECORD_COUNTS, *audit.VIOLATION_COUNTS)
    )
    runs = [
        (None, day(10), 100, 95, 5, 0, 0, 1),
        ("2025-11-10", day(11), 300, 240, None, None, None, None),
        (None, day(11), 0, 0, None, None, None, None),
    ]
    trend_df = audit.daily_trend(
        make_df(
            spark,
            f"execution_date string, audited_at timestamp, {count_columns_ddl}",
            runs,
        )
    )
    assert collect_sorted_rows(trend_df) == [
        ("2025-11-10", 1, 1, 0, 400, 335, 5, 0, 0, 1, 83.75),
        ("2025-11-11", 0, 0, 1, 0, 0, 0, 0, 0, 0, 0.0),
    ]


def test_alarm_pages_only_on_second_consecutive_failure(spark):
    states = ["FAILED", "SUCCEEDED", "TIMEOUT", "RUNNING", "FAILED"]
    runs = [
        (run_id, "load", day(run_id), state, 1, None)
        for run_id, state in enumerate(states, 1)
    ]
    schema = "run_id int, job_name string, started_at timestamp, run_state string, attempt int, error_message string"
    alarms_df = monitoring.failure_alarms(make_df(spark, schema, [*runs, runs[0]]))
    assert collect_sorted_rows(alarms_df.select("run_id", "severity")) == [
        (1, "notice"),
        (3, "notice"),
        (5, "page"),
    ]


def test_replication_lag_uses_first_delivery_of_each_change(spark):
    deliveries = [
        (seq, day(10), day(10) + timedelta(minutes=lag))
        for seq, lag in ((1, 1), (1, 500), (2, 61))
    ]
    changes_df = make_df(
        spark, "change_seq int, committed_at timestamp, landed_at timestamp", deliveries
    )
    assert collect_sorted_rows(monitoring.replication_lag(changes_df)) == [
        (date(2025, 11, 10), 2, 1, 1, 1860.0, 3660.0)
    ]
