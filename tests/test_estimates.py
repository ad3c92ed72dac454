"""Tests for the error bounds of approximate aggregates and the cost model's accuracy on unseen runs."""

from __future__ import annotations

import math
from datetime import timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from tarn.analytics import estimates
from tarn.analytics.queries import (
    approx_distinct_providers,
    approx_revenue_tier_cutoffs,
)
from tarn.governance.monitoring import detect_cost_anomalies, get_runs_with_cost
from tarn.governance.queries import job_cost_anomalies
from tarn.sources.expected_sql import SCALE_FACTOR, with_measures_sql, real
from tarn.sources.tables import read_table
from tests.support import day, expected, make_df, collect_sorted_rows

every_dataset = pytest.mark.parametrize("dataset", ["small", "odd", "empty"])


def is_near_quantile(
    estimate: float, sorted_values: list[float], quantile: float, rank_tolerance: float
) -> bool:
    low = sorted_values[
        max(math.floor((quantile - rank_tolerance) * len(sorted_values)), 1) - 1
    ]
    high = sorted_values[
        min(
            math.ceil((quantile + rank_tolerance) * len(sorted_values) + 1),
            len(sorted_values),
        )
        - 1
    ]
    return low - 1e-9 * abs(low) <= estimate <= high + 1e-9 * abs(high)


@every_dataset
def test_approx_distinct_providers_is_within_tolerance(spark, tables, dataset):
    exact_sql = """SELECT hcpcs_cd, year, count(*), count(DISTINCT rndrng_npi) FROM provider_services
               WHERE hcpcs_cd IS NOT NULL AND rndrng_npi IS NOT NULL AND year IS NOT NULL
               GROUP BY hcpcs_cd, ROLLUP (year)"""
    actual_rows = collect_sorted_rows(approx_distinct_providers(spark, tables[dataset]))
    expected_rows = collect_sorted_rows(expected(exact_sql, tables[dataset]))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert (
            group == expected_group
            and estimate >= 1
            and abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
        )


def test_sketches_merge_across_loads(lake):
    table = lake.table(estimates.PROVIDER_SKETCHES)
    for start_id in (0, 100_000):
        ids_df = lake.spark.range(start_id, start_id + 200_000)
        load_df = ids_df.selectExpr(
            "string(id) AS rndrng_npi", "'A' AS hcpcs_cd", "2020 AS year"
        )
        table.merge(estimates.provider_sketches(load_df))
    expected_count = pytest.approx(300_000, rel=0.03)
    actual_rows = collect_sorted_rows(
        estimates.estimate_distinct_providers(table.read())
    )
    assert actual_rows == [
        ("A", None, 400_000, expected_count),
        ("A", 2020, 400_000, expected_count),
    ]


@every_dataset
def test_revenue_cutoffs_are_within_rank_tolerance(spark, tables, dataset):
    exact_sql = f"""SELECT year, unnest([50, 75, 90]), list(revenue ORDER BY revenue)
                FROM (SELECT year, sum(paid * srvcs) / {SCALE_FACTOR**2} AS revenue FROM {with_measures_sql()}
                      WHERE provider_id IS NOT NULL GROUP BY year, provider_id)
                WHERE revenue IS NOT NULL GROUP BY year"""
    actual_rows = collect_sorted_rows(
        approx_revenue_tier_cutoffs(spark, tables[dataset])
    )
    expected_rows = collect_sorted_rows(expected(exact_sql, tables[dataset]))
    for (*group, cutoff), (year, percentile, revenues) in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert group == [year, percentile, len(revenues)] and is_near_quantile(
            cutoff, revenues, percentile / 100, 0.01
        )


def test_cost_model_outperforms_mean_baseline_on_holdout_runs(spark, tables):
    training_df = get_runs_with_cost(
        read_table(spark, tables["small"], "job_runs").filter(
            F.col("started_at") < day(1)
        )
    )
    mean_costs = dict(
        collect_sorted_rows(training_df.rollup("job_name").avg("worker_seconds"))
    )
    predictions = collect_sorted_rows(job_cost_anomalies(spark, tables["small"]))
    model_error = median(
        abs(predicted - actual) / actual for _, _, actual, predicted, _ in predictions
    )
    baseline_error = median(
        abs(mean_costs.get(job, mean_costs[None]) - actual) / actual
        for _, job, actual, _, _ in predictions
    )
    assert len(predictions) >= 100 and model_error <= max(0.1, 0.75 * baseline_error)


@every_dataset
def test_predicted_costs_are_positive_and_anomalies_exceed_twice_the_prediction(
    spark, tables, dataset
):
    for _, _, actual, predicted, is_anomaly in collect_sorted_rows(
        job_cost_anomalies(spark, tables[dataset])
    ):
        assert predicted > 0 and is_anomaly == (actual > 2 * predicted)


def test_cost_model_trains_only_on_runs_before_cutoff(spark):
    def make_run(run_id, job, start_day, seconds, rows_read):
        return (
            run_id,
            job,
            "SUCCEEDED",
            day(start_day),
            day(start_day) + timedelta(seconds=seconds),
            2,
            rows_read,
        )

    training_runs = [
        make_run(size, "load", 1, 60 + size, 1000 * size) for size in range(1, 200, 10)
    ] + [make_run(0, "load", 1, 9e4, 0)]
    holdout_runs = [
        make_run(-3, "new", 9, 160, 100_000),
        make_run(-2, "load", 9, 160, 100_000),
        make_run(-1, "load", 9, 900, 100_000),
    ]
    schema = "run_id int, job_name string, run_state string, started_at timestamp, ended_at timestamp, "
    runs_df = make_df(
        spark,
        schema + "workers int, rows_read bigint",
        training_runs + holdout_runs + holdout_runs,
    )
    result_df = detect_cost_anomalies(runs_df, day(5)).select(
        "run_id", "expected_seconds", "is_anomaly"
    )
    expected_seconds = pytest.approx(320, rel=0.03)
    assert collect_sorted_rows(result_df) == [
        (-3, expected_seconds, False),
        (-2, expected_seconds, False),
        (-1, expected_seconds, True),
    ]
    assert set(
        collect_sorted_rows(
            detect_cost_anomalies(runs_df, day(1)).select(
                "expected_seconds", "is_anomaly"
            )
        )
    ) == {(None, None)}
