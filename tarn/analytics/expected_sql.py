"""Independent DuckDB reference queries that compute the expected results for the analytics tests."""

from tarn.sources.expected_sql import (
    LATEST_INVOICES,
    MEASURES,
    SCALE_FACTOR,
    curated,
    with_measures_sql,
    round_div_sql,
    real,
    utc_date_sql,
)


def _ratio(dividend: str, divisor: str) -> str:
    return f"{round_div_sql(f'100 * {dividend}', divisor)} / 100"


def _rounded_sum(measure: str) -> str:
    return f"{round_div_sql(f'sum({measure})', str(SCALE_FACTOR))}::BIGINT"


def _mean(measure: str) -> str:
    return _ratio(f"sum({measure})", f"count({measure})::HUGEINT * {SCALE_FACTOR}")


def _weighted_sum(amount: str) -> str:
    return _ratio(f"sum({amount} * srvcs)", str(SCALE_FACTOR**2))


def _percent_of_submitted(amount: str) -> str:
    return _ratio(
        f"100 * sum({amount}) * count(submitted)", f"sum(submitted) * count({amount})"
    )


def _tier_case(
    dividend: str, divisor: str, labels: dict[int, str], default_label: str
) -> str:
    comparison = (
        f"({divisor}) <> 0 AND ({dividend}) * sign({divisor}) >= abs({divisor})"
    )
    cases = " ".join(
        f"WHEN {comparison} * {threshold} THEN {label!r}"
        for threshold, label in labels.items()
    )
    return f"CASE {cases} ELSE '{default_label}' END"


def _from_grouped_by(keys: str, where: str = "TRUE") -> str:
    not_null_filter = " AND ".join(
        f"{key} IS NOT NULL" for key in keys.split(", ") if key != "year"
    )
    return f"FROM {with_measures_sql()} WHERE {not_null_filter} AND {where} GROUP BY {keys}"


_PER_BENEFICIARY = _ratio("sum(srvcs)", "sum(benes)")

KPI_PROVIDER_SERVICE_VOLUME = f"""
    SELECT provider_id, count(*) AS record_count, count(DISTINCT procedure_code) AS unique_procedures,
           {_rounded_sum('srvcs')} AS total_services_rendered, {_rounded_sum('benes')} AS total_unique_beneficiaries,
           {_mean('benes')} AS avg_beneficiaries_per_procedure, {_PER_BENEFICIARY} AS services_per_beneficiary,
           max(year) AS most_recent_year
    {_from_grouped_by('provider_id', 'tot_srvcs IS NOT NULL')}"""

KPI_PROVIDER_REVENUE_PERFORMANCE = f"""
    SELECT provider_id, count(DISTINCT procedure_code) AS unique_procedures, {_rounded_sum('srvcs')} AS total_services,
           {_rounded_sum('benes')} AS total_beneficiaries, {_weighted_sum('submitted')} AS total_submitted_charges,
           {_weighted_sum('allowed')} AS total_allowed_amount, {_weighted_sum('paid')} AS total_paid,
           {_mean('paid')} AS avg_payment_per_service, max(year) AS most_recent_year
    {_from_grouped_by('provider_id', 'avg_mdcr_pymt_amt IS NOT NULL')}"""

KPI_PROVIDER_SERVICE_ANALYSIS = f"""
    SELECT provider_id, procedure_code, count(*) AS data_points, {_rounded_sum('srvcs')} AS total_services,
           {_rounded_sum('benes')} AS total_patients, {_mean('srvcs')} AS avg_services_per_year,
           {_mean('submitted')} AS avg_submitted_charge, {_mean('allowed')} AS avg_allowed_amount,
           {_mean('paid')} AS avg_paid_amount, max(year) AS most_recent_year
    {_from_grouped_by('provider_id, procedure_code')}"""

KPI_TOP_PROCEDURES_BY_VOLUME = f"""
    SELECT procedure_code, count(DISTINCT provider_id) AS provider_count,
           {_rounded_sum('srvcs')} AS total_services_nationwide,
           {_rounded_sum('benes')} AS total_patients_nationwide,
           {_ratio('sum(srvcs)', f'count(DISTINCT provider_id) * {SCALE_FACTOR}')} AS avg_services_per_provider,
           {_mean('paid')} AS avg_payment_per_service, {_weighted_sum('paid')} AS total_paid_nationwide,
           max(year) AS most_recent_year
    {_from_grouped_by('procedure_code')}"""

KPI_PROCEDURE_COST_EFFICIENCY = f"""
    SELECT procedure_code, count(DISTINCT provider_id) AS providers_offering_service,
           {_mean('submitted')} AS avg_submitted_charge_nationwide, {_mean('allowed')} AS avg_allowed_amount_nationwide,
           {_mean('paid')} AS avg_paid_amount_nationwide,
           {_percent_of_submitted('paid')} AS payment_to_submitted_ratio_pct,
           {_percent_of_submitted('allowed')} AS allowed_to_submitted_ratio_pct,
           {_ratio('min(paid)', str(SCALE_FACTOR))} AS min_payment, {_ratio('max(paid)', str(SCALE_FACTOR))} AS max_payment
    {_from_grouped_by('procedure_code', 'submitted > 0')}"""

_RATING = _tier_case(
    "100 * sum(paid) * count(submitted)",
    "sum(submitted) * count(paid)",
    {95: "Excellent", 85: "Good", 75: "Fair"},
    "Poor",
)

KPI_PROVIDER_CHARGE_ACCURACY = f"""
    SELECT provider_id, count(*) AS record_count, {_mean('submitted')} AS avg_submitted_per_service,
           {_mean('allowed')} AS avg_allowed_per_service, {_mean('paid')} AS avg_paid_per_service,
           {_percent_of_submitted('paid')} AS payment_accuracy_ratio_pct, {_RATING} AS accuracy_rating,
           max(year) AS most_recent_year
    {_from_grouped_by('provider_id')}"""

_CONCENTRATION = _tier_case(
    "sum(srvcs)", "sum(benes)", {20: "Very High", 10: "High", 5: "Medium"}, "Low"
)

KPI_BENEFICIARY_CONCENTRATION_ANALYSIS = f"""
    SELECT provider_id, {_rounded_sum('srvcs')} AS total_services, {_rounded_sum('benes')} AS total_beneficiaries,
           {_PER_BENEFICIARY} AS services_per_beneficiary, {_CONCENTRATION} || ' Concentration' AS concentration_level,
           max(year) AS most_recent_year
    {_from_grouped_by('provider_id')}"""

KPI_YOY_PROVIDER_TRENDS = f"""
    SELECT provider_id, year, count(DISTINCT procedure_code) AS unique_procedures, {_rounded_sum('srvcs')} AS annual_services,
           {_rounded_sum('benes')} AS annual_beneficiaries, {_weighted_sum('paid')} AS annual_revenue,
           {_mean('paid')} AS avg_payment_per_service
    {_from_grouped_by('provider_id, year')}"""

KPI_YOY_PROCEDURE_TRENDS = f"""
    SELECT procedure_code, year, count(DISTINCT provider_id) AS providers_offering,
           {_rounded_sum('srvcs')} AS annual_services_nationwide,
           {_rounded_sum('benes')} AS annual_patients_nationwide, {_mean('paid')} AS avg_payment_per_service,
           {_weighted_sum('paid')} AS total_paid_nationwide
    {_from_grouped_by('procedure_code, year')}"""

KPI_EXECUTIVE_KPI_SUMMARY_PUBLIC_API = f"""
    SELECT max(year) AS data_year, count(DISTINCT provider_id) AS total_providers,
           count(DISTINCT procedure_code) AS unique_procedures,
           {_rounded_sum('srvcs')} AS total_services_rendered, {_rounded_sum('benes')} AS total_beneficiaries_served,
           {_weighted_sum('submitted')} AS total_submitted_charges, {_weighted_sum('allowed')} AS total_allowed_charges,
           {_weighted_sum('paid')} AS total_paid,
           {_ratio('100 * sum(paid * srvcs)', 'sum(submitted * srvcs)')} AS overall_payment_ratio_pct,
           {_PER_BENEFICIARY} AS avg_services_per_beneficiary
    FROM {with_measures_sql()}"""

_PERCENTILE_TIER = "CASE WHEN place >= 0.9 THEN 1 WHEN place >= 0.75 THEN 2 WHEN place >= 0.5 THEN 3 ELSE 4 END"
_RANKED_COLUMNS = "*, percent_rank() OVER (ORDER BY amount NULLS LAST) AS place, sum(amount) OVER () AS overall"

KPI_PROVIDER_REVENUE_PERCENTILES = f"""
    SELECT provider_id, {_ratio('amount', str(SCALE_FACTOR**2))} AS provider_total_paid,
           {_ratio('100 * amount', 'overall')} AS pct_of_total_paid,
           provider_service_count, place AS revenue_percentile,
           ['Top 10%', 'Top 25%', 'Top 50%', 'Bottom 50%'][{_PERCENTILE_TIER}] AS performance_tier
    FROM (SELECT {_RANKED_COLUMNS} FROM (
        SELECT provider_id, sum(paid * srvcs) AS amount,
               {_rounded_sum('srvcs')} AS provider_service_count {_from_grouped_by('provider_id')}))"""

KPI_PROCEDURE_VOLUME_PERCENTILES = f"""
    SELECT procedure_code, {round_div_sql('amount', str(SCALE_FACTOR))}::BIGINT AS procedure_volume,
           {_ratio('100 * amount', 'overall')} AS pct_of_total_volume, provider_count, place AS volume_percentile,
           ['Top 10% (High Volume)', 'Top 25% (Medium-High Volume)', 'Top 50% (Medium Volume)',
            'Bottom 50% (Low Volume)'][{_PERCENTILE_TIER}] AS volume_tier
    FROM (SELECT {_RANKED_COLUMNS} FROM (
        SELECT procedure_code, sum(srvcs) AS amount,
               count(DISTINCT provider_id) AS provider_count {_from_grouped_by('procedure_code')}))"""

KPI_DATA_QUALITY_OVERVIEW = f"""
    SELECT year, count(*) AS total_records, count(DISTINCT rndrng_npi) AS unique_providers,
           count(DISTINCT hcpcs_cd) AS unique_procedures,
           count(rndrng_npi) AS records_with_provider, count(hcpcs_cd) AS records_with_procedure,
           count(tot_srvcs) AS records_with_services, count(tot_benes) AS records_with_beneficiaries,
           count(avg_mdcr_pymt_amt) AS records_with_payment,
           {_ratio('100 * records_with_provider', 'total_records')} AS provider_completeness_pct,
           {_ratio('100 * records_with_payment', 'total_records')} AS payment_completeness_pct
    FROM provider_services GROUP BY year"""

KPI_VIEWS_DEPLOY = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({view})"
    for name, view in {
        "provider_service_volume": KPI_PROVIDER_SERVICE_VOLUME,
        "provider_revenue_performance": KPI_PROVIDER_REVENUE_PERFORMANCE,
        "provider_service_analysis": KPI_PROVIDER_SERVICE_ANALYSIS,
        "top_procedures_by_volume": KPI_TOP_PROCEDURES_BY_VOLUME,
        "procedure_cost_efficiency": KPI_PROCEDURE_COST_EFFICIENCY,
        "provider_charge_accuracy": KPI_PROVIDER_CHARGE_ACCURACY,
        "beneficiary_concentration_analysis": KPI_BENEFICIARY_CONCENTRATION_ANALYSIS,
        "yoy_provider_trends": KPI_YOY_PROVIDER_TRENDS,
        "yoy_procedure_trends": KPI_YOY_PROCEDURE_TRENDS,
        "executive_kpi_summary_public_api": KPI_EXECUTIVE_KPI_SUMMARY_PUBLIC_API,
        "provider_revenue_percentiles": KPI_PROVIDER_REVENUE_PERCENTILES,
        "procedure_volume_percentiles": KPI_PROCEDURE_VOLUME_PERCENTILES,
        "data_quality_overview": KPI_DATA_QUALITY_OVERVIEW,
    }.items()
)

DASHBOARD_DATASET_REFRESH = f"""
    SELECT rndrng_npi, hcpcs_cd, year, {', '.join(f'{real(name)} AS {name}' for name in MEASURES.split(', '))}
    FROM provider_services"""

DASHBOARD_KPI_TILES = f"""
    SELECT sum(srvcs) / {SCALE_FACTOR} AS total_services, sum(benes) / {SCALE_FACTOR} AS total_beneficiaries,
           count(DISTINCT provider_id) AS unique_providers, count(DISTINCT procedure_code) AS unique_procedures,
           avg(paid) / {SCALE_FACTOR} AS avg_payment, sum(paid) / {SCALE_FACTOR} AS total_payments,
           sum(submitted) / {SCALE_FACTOR} AS total_submitted
    FROM {with_measures_sql()}"""


def _top_twenty(key: str, metric: str, alias: str) -> str:
    return f"""SELECT (row_number() OVER (ORDER BY {metric} DESC NULLS LAST, {key}))::INT AS rank_no, {key},
                      {metric} / {SCALE_FACTOR} AS {alias}
               {_from_grouped_by(key)} QUALIFY rank_no <= 20"""


DASHBOARD_TOP_PROVIDERS_BY_SERVICES = _top_twenty(
    "provider_id", "sum(srvcs)", "total_services"
)
DASHBOARD_TOP_PROCEDURES_BY_SERVICES = _top_twenty(
    "procedure_code", "sum(srvcs)", "total_services"
)
DASHBOARD_TOP_PROVIDERS_BY_AVG_PAYMENT = _top_twenty(
    "provider_id", "avg(paid)", "avg_payment"
)
DASHBOARD_TOP_PROVIDERS_BY_PAYMENT_SUM = _top_twenty(
    "provider_id", "sum(paid)", "payment_sum"
)


def _histogram(measure: str) -> str:
    return f"""
        WITH spread AS (
            SELECT {measure} AS n, min(n) OVER () AS low, max(n) OVER () - low AS width
            FROM {with_measures_sql()} WHERE n IS NOT NULL),
        bins AS (SELECT low, width, unnest(range(1, 11))::INT AS bin_no FROM (SELECT DISTINCT low, width FROM spread))
        SELECT bin_no, (10 * low + (bin_no - 1) * width) / {10 * SCALE_FACTOR} AS bin_low,
               (10 * low + bin_no * width) / {10 * SCALE_FACTOR} AS bin_high,
               (SELECT count(*) FROM spread s
                WHERE least(coalesce(10 * (n - s.low) // nullif(s.width, 0), 0) + 1, 10) = bin_no) AS row_count
        FROM bins"""


DASHBOARD_BENEFICIARY_HISTOGRAM = _histogram("benes")
DASHBOARD_PAYMENT_HISTOGRAM = _histogram("paid")

DASHBOARD_PROVIDER_PROCEDURE_TABLE = f"""
    SELECT provider_id, procedure_code, sum(srvcs) / {SCALE_FACTOR} AS total_services,
           sum(benes) / {SCALE_FACTOR} AS total_beneficiaries,
           avg(submitted) / {SCALE_FACTOR} AS avg_submitted, avg(paid) / {SCALE_FACTOR} AS avg_payment
    {_from_grouped_by('provider_id, procedure_code')}"""

DASHBOARD_PROCEDURE_COST_SCATTER = f"""
    SELECT procedure_code, avg(submitted) / {SCALE_FACTOR} AS avg_submitted, avg(paid) / {SCALE_FACTOR} AS avg_payment,
           count(DISTINCT provider_id) AS provider_count
    {_from_grouped_by('procedure_code')}"""

DASHBOARD_PROVIDER_CONCENTRATION_SCATTER = f"""
    SELECT provider_id, sum(benes) / {SCALE_FACTOR} AS total_beneficiaries,
           sum(srvcs) / {SCALE_FACTOR} AS total_services {_from_grouped_by('provider_id')}"""

PAID_TOTAL = f"sum(paid * srvcs) / {SCALE_FACTOR**2}"

CURATED_SUMMARY_BY_YEAR = f"""
    SELECT year, count(*) AS record_count, count(DISTINCT provider_id) AS provider_count,
           count(DISTINCT procedure_code) AS procedure_count,
           sum(srvcs) / {SCALE_FACTOR} AS total_services, sum(submitted * srvcs) / {SCALE_FACTOR**2} AS total_submitted,
           {PAID_TOTAL} AS total_paid,
           (SELECT {PAID_TOTAL} FROM {with_measures_sql()} delivered
            WHERE delivered.year IS NOT DISTINCT FROM kept.year) AS raw_total_paid
    FROM {with_measures_sql(curated())} kept GROUP BY year"""

CURATED_PROVIDER_GROWTH = f"""
    WITH yearly AS (SELECT provider_id, year, {PAID_TOTAL} AS revenue
                    FROM {with_measures_sql(curated())} WHERE year IS NOT NULL GROUP BY ALL)
    SELECT later.*, earlier.revenue AS previous_revenue, later.revenue / nullif(earlier.revenue, 0) AS growth_factor
    FROM yearly later LEFT JOIN yearly earlier ON earlier.provider_id = later.provider_id
        AND earlier.year = later.year - 1"""

FEDERATED_BENCHMARK_BY_CATEGORY = f"""
    SELECT category, year, count(*) AS record_count, count(DISTINCT provider_id) AS provider_count,
           count(*) FILTER (compared) AS compared_rows, sum(paid * srvcs) FILTER (compared) / {SCALE_FACTOR**2} AS total_paid,
           sum((benchmark_fee * 100)::HUGEINT * srvcs) FILTER (compared) / {100 * SCALE_FACTOR} AS total_benchmark,
           total_paid / nullif(total_benchmark, 0) AS paid_to_benchmark
    FROM (SELECT *, srvcs IS NOT NULL AND paid IS NOT NULL AND benchmark_fee IS NOT NULL AS compared
          FROM {with_measures_sql()} LEFT JOIN procedure_mart USING (hcpcs_cd))
    GROUP BY category, year"""

FEDERATED_ACCOUNT_OVERVIEW = f"""
    SELECT account_id, npi, coalesce(invoices, 0) AS invoice_count,
           coalesce(amount, 0)::DECIMAL(28, 2) AS invoiced_amount,
           coalesce(records, 0) AS service_records, latest_year, total_paid
    FROM accounts
    LEFT JOIN (SELECT account_id, count(*) AS invoices, sum(amount) AS amount FROM {LATEST_INVOICES} GROUP BY ALL)
        USING (account_id)
    LEFT JOIN (SELECT provider_id AS npi, count(*) AS records, max(year) AS latest_year, {PAID_TOTAL} AS total_paid
               FROM {with_measures_sql(curated())} GROUP BY ALL) USING (npi)"""

_BOARD_CTES = f"""
    counted AS (
        SELECT *, date_trunc('month', issued_on)::DATE AS month FROM {LATEST_INVOICES}
        WHERE issued_on BETWEEN DATE '2000-01-01' AND {utc_date_sql('extracted_at')}
            AND lower(trim(invoice_status, ' ')) IS DISTINCT FROM 'void'),
    active AS (SELECT DISTINCT account_id, month FROM counted WHERE account_id IS NOT NULL)"""

BOARD_SALES_BY_MONTH = f"""
    WITH {_BOARD_CTES},
    sales AS (
        SELECT month AS sales_month, plan_name, count(*) AS invoice_count, count(DISTINCT account_id) AS account_count,
               coalesce(sum(amount), 0)::DECIMAL(28, 2) AS sales_amount
        FROM counted LEFT JOIN accounts USING (account_id) GROUP BY ALL)
    SELECT later.*, earlier.sales_amount AS previous_amount FROM sales later LEFT JOIN sales earlier
    ON earlier.plan_name IS NOT DISTINCT FROM later.plan_name
        AND earlier.sales_month = later.sales_month - INTERVAL 1 MONTH"""

BOARD_COHORT_RETENTION = f"""
    WITH {_BOARD_CTES}, cohorts AS (SELECT account_id, min(month) AS cohort_month FROM active GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
           count(*) AS active_accounts, count(*) / cohort_size AS retention_rate
    FROM active JOIN cohorts USING (account_id)
    JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size"""

BOARD_MONTHLY_CHURN = f"""
    WITH {_BOARD_CTES}
    SELECT month AS activity_month, count(*) AS active_accounts, count(*) FILTER (churned) AS churned_accounts,
           count(*) FILTER (churned AND seen_later) AS returned_accounts,
           churned_accounts / active_accounts AS churn_rate
    FROM (SELECT month,
                 NOT EXISTS (SELECT 1 FROM active b WHERE b.account_id = a.account_id
                                 AND b.month = a.month + INTERVAL 1 MONTH) AS churned,
                 EXISTS (SELECT 1 FROM active b WHERE b.account_id = a.account_id AND b.month > a.month) AS seen_later
          FROM active a WHERE month < (SELECT max(month) FROM active))
    GROUP BY month"""
