"""Test that values exceeding decimal precision or scale are aggregated like any others. All values are synthetic."""

from __future__ import annotations

import pytest

from tarn.analytics import dashboard
from tarn.analytics.kpi import compute_kpi
from tarn.sources.providers import MEASURES, PROVIDERS, to_staging_schema
from tarn.streaming.providers import (
    PROCEDURE_TOTALS,
    compute_totals_delta,
    procedure_totals,
)
from tests.support import day, providers, collect_sorted_rows


@pytest.fixture
def billed(spark):
    """Return a factory that builds a provider DataFrame, accepting the measure names used in reports."""
    return lambda *rows: providers(
        spark, *({MEASURES.get(name, name): row[name] for name in row} for row in rows)
    )


@pytest.mark.parametrize(
    ("texts", "total"),
    [
        (["1e21", "2"], 1e21),
        (["1e21", "2", "-1e21"], 2.0),
        (["1e-9", "N/A"], 1e-9),
        (["1e-300", "1e400"], 1e-300),
    ],
)
def test_sum_includes_extreme_values(billed, texts, total):
    df = billed(*({"services": text} for text in texts))
    assert collect_sorted_rows(dashboard.summarize(df, [], ["total_services"])) == [
        (total,)
    ]


def test_histogram_counts_every_value(billed):
    df = billed(*({"beneficiaries": text} for text in ("1e-12", "2", "5e20", "1e21")))
    assert [
        row[-1]
        for row in collect_sorted_rows(dashboard.histogram(df, "beneficiaries", 3))
    ] == [2, 1, 1]


@pytest.mark.parametrize(
    ("view", "row", "wanted"),
    [
        (
            "procedure_cost_efficiency",
            {"submitted": "1e-9"},
            {"payment_to_submitted_ratio_pct": 1e12},
        ),
        (
            "procedure_cost_efficiency",
            {"paid": "1e30"},
            {"min_payment": 1e30, "max_payment": 1e30},
        ),
        (
            "provider_service_analysis",
            {"paid": "0.004999999996"},
            {"avg_paid_amount": 0.0},
        ),
        (
            "provider_service_analysis",
            {"paid": "-267.5e-2"},
            {"avg_paid_amount": -2.68},
        ),
        ("provider_service_analysis", {"paid": "1e16"}, {"avg_paid_amount": 1e16}),
        (
            "provider_service_analysis",
            {"services": "1234567890123456789.5"},
            {"total_services": 1234567890123456790},
        ),
        (
            "provider_service_analysis",
            {"services": "1e21"},
            {"total_services": 2**63 - 1},
        ),
        (
            "provider_revenue_performance",
            {"paid": "1e12", "services": "1e11"},
            {"total_paid": 1e23},
        ),
        (
            "provider_revenue_performance",
            {"paid": "1e-10", "services": "1e12"},
            {"total_paid": 100.0},
        ),
        (
            "provider_charge_accuracy",
            {"paid": "1000000", "submitted": "0.00000001"},
            {"payment_accuracy_ratio_pct": 1e16, "accuracy_rating": "Excellent"},
        ),
    ],
)
def test_kpi_view_avoids_intermediate_rounding_and_overflow(billed, view, row, wanted):
    assert collect_sorted_rows(compute_kpi(view, billed(row)).select(*wanted)) == [
        tuple(wanted.values())
    ]


def test_percentiles_rank_decimal_and_out_of_range_totals_together(billed):
    paid_by_npi = {"a": "-1e25", "b": "1e-12", "c": "3", "d": "1e25", "e": "1e25"}
    ranked_df = compute_kpi(
        "provider_revenue_percentiles",
        billed(*({"rndrng_npi": npi, "paid": paid_by_npi[npi]} for npi in paid_by_npi)),
    )
    assert collect_sorted_rows(
        ranked_df.select("provider_id", "revenue_percentile", "pct_of_total_paid")
    ) == [
        ("a", 0.0, -100.0),
        ("b", 0.25, 0.0),
        ("c", 0.5, 0.0),
        ("d", 0.75, 100.0),
        ("e", 0.75, 100.0),
    ]


def test_running_total_adds_and_retracts_large_value_without_precision_loss(
    lake, billed
):
    for day_number, text in enumerate(["1e21", "2.5"], 1):
        batch_df = to_staging_schema(
            billed({"services": text, "landed_at": day(day_number)})
        )
        lake.table(PROCEDURE_TOTALS).merge(
            compute_totals_delta(lake.table(PROVIDERS), batch_df)
        )
        lake.table(PROVIDERS).merge(batch_df)
        assert collect_sorted_rows(procedure_totals(lake).select("total_services")) == [
            (float(text),)
        ]
