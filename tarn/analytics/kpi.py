"""The thirteen KPI views over a provider table.

Each view is defined in Spark SQL, so it can run as a query on a DataFrame or be deployed as a catalog view
over the live table. All views share one set of exact aggregates and round only in the final step. Each view
selects only the aggregates it uses, so it scans and parses only the columns it needs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import (
    Number,
    round_to_cents,
    double,
    quotient,
    rounded_percent,
    assign_tier,
    round_double,
    whole,
)
from tarn.functions.sql_text import quoted
from tarn.operators.columns import run_sql_on, union_by_name
from tarn.operators.ranking import percent_rank_sql
from tarn.session import side_by_side
from tarn.sources.providers import AMOUNTS, MEASURES, TYPED_MEASURES, WEIGHTED_AMOUNTS
from tarn.storage.catalog import define_view

PROVIDER = "provider_id"
PROCEDURE = "procedure_code"

# Map each tier's lower bound to its label.
ACCURACY_RATINGS = {95: "Excellent", 85: "Good", 75: "Fair"}
CONCENTRATION_LEVELS = {
    20: "Very High Concentration",
    10: "High Concentration",
    5: "Medium Concentration",
}
REVENUE_TIERS = {0.9: "Top 10%", 0.75: "Top 25%", 0.5: "Top 50%"}
VOLUME_TIERS = {
    0.9: "Top 10% (High Volume)",
    0.75: "Top 25% (Medium-High Volume)",
    0.5: "Top 50% (Medium Volume)",
}

_AGGREGATES = {
    "records": "count(*)",
    "providers": f"count(DISTINCT {PROVIDER})",
    "procedures": f"count(DISTINCT {PROCEDURE})",
    "last_year": "max(year)",
    "least_paid": "least(double(round(min(IF(paid_rest IS NULL, paid, NULL)), 2)), round(min(paid_rest), 2))",
    "greatest_paid": "greatest(double(round(max(IF(paid_rest IS NULL, paid, NULL)), 2)), round(max(paid_rest), 2))",
    **{f"{name}_count": f"count({name})" for name in MEASURES},
    **{
        f"{name}_present": f"count({name})"
        for name in (PROVIDER, PROCEDURE, *MEASURES.values())
    },
}
_SUM_COLUMNS = (*MEASURES, *(f"{name}_amount" for name in AMOUNTS))
_SUMS = [
    item
    for name in _SUM_COLUMNS
    for item in Number.named(name).sum.select_as(f"{name}_sum")
]

# Placeholder for the provider table in view SQL.
_SOURCE = "<source>"


def _prune_select_items(items: Sequence[str], sql: str) -> list[str]:
    """Return the SELECT items whose aliases `sql` references, plus any earlier items they depend on."""
    tokens = set(re.findall(r"\w+", sql))
    required_items = []
    for item in reversed(items):
        if item.split()[-1] in tokens:
            tokens.update(re.findall(r"\w+", item))
            required_items.insert(0, item)
    return required_items


def _build_totals_sql(*keys: str, used_in: str, where: str = "TRUE") -> str:
    """Build SQL for the aggregates that `used_in` references, grouped by `keys`. Drop null keys except for `year`."""
    predicate = " AND ".join(
        [where, *(f"{name} IS NOT NULL" for name in keys if name != "year")]
    )
    totals = ", ".join(
        [
            *keys,
            *_prune_select_items(
                [*_SUMS, *(f"{expr} AS {name}" for name, expr in _AGGREGATES.items())],
                used_in,
            ),
        ]
    )
    weighted = ", ".join(["*", *_prune_select_items(WEIGHTED_AMOUNTS, totals)])
    measures = ", ".join(
        [
            *MEASURES.values(),
            *_prune_select_items(TYPED_MEASURES, f"{totals} {weighted}"),
        ]
    )
    typed_sql = f"SELECT rndrng_npi AS {PROVIDER}, hcpcs_cd AS {PROCEDURE}, year, {measures} FROM {_SOURCE}"
    group_by_clause = f"GROUP BY {', '.join(keys)}" if keys else ""
    return f"SELECT {totals} FROM (SELECT {weighted} FROM ({typed_sql}) WHERE {predicate}) {group_by_clause}"


def _view(rows: str, keys: tuple[str, ...], order: str | None, **columns: str) -> str:
    select_list = ", ".join(
        [*keys, *(f"{value} AS {name}" for name, value in columns.items())]
    )
    return f"SELECT {select_list} FROM ({rows}) {f'ORDER BY {order}' if order else ''}"


def _build_grouped_view(
    *keys: str, where: str = "TRUE", order: str | None = None, **columns: str
) -> str:
    return _view(
        _build_totals_sql(*keys, used_in=" ".join(columns.values()), where=where),
        keys,
        order,
        **columns,
    )


def _build_ranked_view(
    key: str, value: Number, beside: str, order: str, **columns: str
) -> str:
    select_list = f"{key}, {', '.join(value)}, {beside} AS beside"
    totals_sql = (
        f"SELECT {select_list} FROM ({_build_totals_sql(key, used_in=select_list)})"
    )
    return _view(
        percent_rank_sql(totals_sql, value, key, "beside"), (key,), order, **columns
    )


def _sum(measure: str) -> Number:
    return Number.named(f"{measure}_sum")


def _mean(measure: str) -> str:
    return round_double(quotient(_sum(measure), Number(f"{measure}_count")))


def _percent_of_submitted(measure: str) -> str:
    return quotient(
        _sum(measure), _sum("submitted"), 100, (f"{measure}_count", "submitted_count")
    )


_SERVICES = whole(_sum("services"))
_BENEFICIARIES = whole(_sum("beneficiaries"))
_CONCENTRATION = quotient(_sum("services"), _sum("beneficiaries"))
_SERVICES_PER_BENEFICIARY = round_double(_CONCENTRATION)

VIEWS = {
    "provider_service_volume": _build_grouped_view(
        PROVIDER,
        where="tot_srvcs IS NOT NULL",
        order="total_services_rendered DESC",
        record_count="records",
        unique_procedures="procedures",
        total_services_rendered=_SERVICES,
        total_unique_beneficiaries=_BENEFICIARIES,
        avg_beneficiaries_per_procedure=_mean("beneficiaries"),
        services_per_beneficiary=_SERVICES_PER_BENEFICIARY,
        most_recent_year="last_year",
    ),
    "provider_revenue_performance": _build_grouped_view(
        PROVIDER,
        where="avg_mdcr_pymt_amt IS NOT NULL",
        order="total_paid DESC",
        unique_procedures="procedures",
        total_services=_SERVICES,
        total_beneficiaries=_BENEFICIARIES,
        total_submitted_charges=round_to_cents(_sum("submitted_amount")),
        total_allowed_amount=round_to_cents(_sum("allowed_amount")),
        total_paid=round_to_cents(_sum("paid_amount")),
        avg_payment_per_service=_mean("paid"),
        most_recent_year="last_year",
    ),
    "provider_service_analysis": _build_grouped_view(
        PROVIDER,
        PROCEDURE,
        order="total_services DESC",
        data_points="records",
        total_services=_SERVICES,
        total_patients=_BENEFICIARIES,
        avg_services_per_year=_mean("services"),
        avg_submitted_charge=_mean("submitted"),
        avg_allowed_amount=_mean("allowed"),
        avg_paid_amount=_mean("paid"),
        most_recent_year="last_year",
    ),
    "top_procedures_by_volume": _build_grouped_view(
        PROCEDURE,
        order="total_services_nationwide DESC",
        provider_count="providers",
        total_services_nationwide=_SERVICES,
        total_patients_nationwide=_BENEFICIARIES,
        avg_services_per_provider=round_double(
            quotient(_sum("services"), Number("providers"))
        ),
        avg_payment_per_service=_mean("paid"),
        total_paid_nationwide=round_to_cents(_sum("paid_amount")),
        most_recent_year="last_year",
    ),
    "procedure_cost_efficiency": _build_grouped_view(
        PROCEDURE,
        where=f"{double(MEASURES['submitted'])} > 0",
        order=PROCEDURE,
        providers_offering_service="providers",
        avg_submitted_charge_nationwide=_mean("submitted"),
        avg_allowed_amount_nationwide=_mean("allowed"),
        avg_paid_amount_nationwide=_mean("paid"),
        payment_to_submitted_ratio_pct=round_double(_percent_of_submitted("paid")),
        allowed_to_submitted_ratio_pct=round_double(_percent_of_submitted("allowed")),
        min_payment="least_paid",
        max_payment="greatest_paid",
    ),
    "provider_charge_accuracy": _build_grouped_view(
        PROVIDER,
        order="payment_accuracy_ratio_pct DESC",
        record_count="records",
        avg_submitted_per_service=_mean("submitted"),
        avg_allowed_per_service=_mean("allowed"),
        avg_paid_per_service=_mean("paid"),
        payment_accuracy_ratio_pct=round_double(_percent_of_submitted("paid")),
        accuracy_rating=assign_tier(
            _percent_of_submitted("paid"), ACCURACY_RATINGS, "Poor"
        ),
        most_recent_year="last_year",
    ),
    "beneficiary_concentration_analysis": _build_grouped_view(
        PROVIDER,
        order="services_per_beneficiary DESC",
        total_services=_SERVICES,
        total_beneficiaries=_BENEFICIARIES,
        services_per_beneficiary=_SERVICES_PER_BENEFICIARY,
        concentration_level=assign_tier(
            _CONCENTRATION, CONCENTRATION_LEVELS, "Low Concentration"
        ),
        most_recent_year="last_year",
    ),
    "yoy_provider_trends": _build_grouped_view(
        PROVIDER,
        "year",
        order=f"{PROVIDER}, year DESC",
        unique_procedures="procedures",
        annual_services=_SERVICES,
        annual_beneficiaries=_BENEFICIARIES,
        annual_revenue=round_to_cents(_sum("paid_amount")),
        avg_payment_per_service=_mean("paid"),
    ),
    "yoy_procedure_trends": _build_grouped_view(
        PROCEDURE,
        "year",
        order=f"{PROCEDURE}, year DESC",
        providers_offering="providers",
        annual_services_nationwide=_SERVICES,
        annual_patients_nationwide=_BENEFICIARIES,
        avg_payment_per_service=_mean("paid"),
        total_paid_nationwide=round_to_cents(_sum("paid_amount")),
    ),
    "executive_kpi_summary_public_api": _build_grouped_view(
        data_year="last_year",
        total_providers="providers",
        unique_procedures="procedures",
        total_services_rendered=_SERVICES,
        total_beneficiaries_served=_BENEFICIARIES,
        total_submitted_charges=round_to_cents(_sum("submitted_amount")),
        total_allowed_charges=round_to_cents(_sum("allowed_amount")),
        total_paid=round_to_cents(_sum("paid_amount")),
        overall_payment_ratio_pct=rounded_percent(
            _sum("paid_amount"), _sum("submitted_amount")
        ),
        avg_services_per_beneficiary=_SERVICES_PER_BENEFICIARY,
    ),
    "provider_revenue_percentiles": _build_ranked_view(
        PROVIDER,
        value=_sum("paid_amount"),
        beside=_SERVICES,
        order="provider_total_paid DESC",
        provider_total_paid=round_to_cents(_sum("paid_amount")),
        pct_of_total_paid=rounded_percent(
            _sum("paid_amount"), Number.named("grand_total")
        ),
        provider_service_count="beside",
        revenue_percentile="percentile",
        performance_tier=assign_tier("percentile", REVENUE_TIERS, "Bottom 50%"),
    ),
    "procedure_volume_percentiles": _build_ranked_view(
        PROCEDURE,
        value=_sum("services"),
        beside="providers",
        order="procedure_volume DESC",
        procedure_volume=_SERVICES,
        pct_of_total_volume=rounded_percent(
            _sum("services"), Number.named("grand_total")
        ),
        provider_count="beside",
        volume_percentile="percentile",
        volume_tier=assign_tier("percentile", VOLUME_TIERS, "Bottom 50% (Low Volume)"),
    ),
    "data_quality_overview": _build_grouped_view(
        "year",
        order="year DESC",
        total_records="records",
        unique_providers="providers",
        unique_procedures="procedures",
        records_with_provider=f"{PROVIDER}_present",
        records_with_procedure=f"{PROCEDURE}_present",
        records_with_services="tot_srvcs_present",
        records_with_beneficiaries="tot_benes_present",
        records_with_payment="avg_mdcr_pymt_amt_present",
        provider_completeness_pct=rounded_percent(
            Number(f"{PROVIDER}_present"), Number("records")
        ),
        payment_completeness_pct=rounded_percent(
            Number("avg_mdcr_pymt_amt_present"), Number("records")
        ),
    ),
}


def compute_kpi(name: str, providers: DataFrame) -> DataFrame:
    """Run the KPI view `name` on any DataFrame with the provider table's schema."""
    return run_sql_on(providers, partial(VIEWS[name].replace, _SOURCE))


def deploy_views(spark: SparkSession, database: str, table: str) -> None:
    """Create or replace all views in `database` over `table`, a fully qualified table name."""
    side_by_side(
        spark,
        [
            partial(
                define_view,
                spark,
                f"{quoted(database)}.{name}",
                sql.replace(_SOURCE, table),
            )
            for name, sql in VIEWS.items()
        ],
    )


def verify_views(spark: SparkSession, database: str) -> DataFrame:
    """Check that all views exist in `database` and return the row count of each."""
    views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN {quoted(database)}").collect()
        if not row.isTemporary
    }
    if missing := sorted(set(VIEWS) - views):
        raise LookupError(f"{database} lacks the views {missing}.")
    return union_by_name(
        spark.table(f"{quoted(database)}.{name}").agg(
            F.lit(name).alias("view_name"), F.count("*").alias("row_count")
        )
        for name in VIEWS
    )
