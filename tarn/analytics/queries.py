"""KPI views, dashboard visuals and reports as queries over the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.analytics import board, dashboard, estimates, reports
from tarn.analytics.kpi import deploy_views, compute_kpi, verify_views
from tarn.plans.extracts import INVOICES
from tarn.plans.history import get_current_records
from tarn.sources.providers import PROVIDERS, to_staging_schema
from tarn.sources.tables import read_table
from tarn.storage.lake import Lake


def _read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_services")


def _read_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_records(to_staging_schema(_read_providers(spark, data_dir)))


def _read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.get_valid_invoices(read_table(spark, data_dir, "invoice_extracts"))


def kpi_provider_service_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by service volume."""
    return compute_kpi("provider_service_volume", _read_providers(spark, data_dir))


def kpi_provider_revenue_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by paid amount, weighted by service volume."""
    return compute_kpi("provider_revenue_performance", _read_providers(spark, data_dir))


def kpi_provider_service_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volumes and average amounts by provider and procedure."""
    return compute_kpi("provider_service_analysis", _read_providers(spark, data_dir))


def kpi_top_procedures_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all procedures by service volume."""
    return compute_kpi("top_procedures_by_volume", _read_providers(spark, data_dir))


def kpi_procedure_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare submitted, allowed and paid amounts for each procedure."""
    return compute_kpi("procedure_cost_efficiency", _read_providers(spark, data_dir))


def kpi_provider_charge_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate providers by the ratio of payments to submitted charges."""
    return compute_kpi("provider_charge_accuracy", _read_providers(spark, data_dir))


def kpi_beneficiary_concentration_analysis(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Classify providers by services per beneficiary."""
    return compute_kpi(
        "beneficiary_concentration_analysis", _read_providers(spark, data_dir)
    )


def kpi_yoy_provider_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's volume and revenue by year."""
    return compute_kpi("yoy_provider_trends", _read_providers(spark, data_dir))


def kpi_yoy_procedure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's volume and payments by year."""
    return compute_kpi("yoy_procedure_trends", _read_providers(spark, data_dir))


def kpi_executive_kpi_summary_public_api(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return a single-row summary of the provider table."""
    return compute_kpi(
        "executive_kpi_summary_public_api", _read_providers(spark, data_dir)
    )


def kpi_provider_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's revenue share, percentile and tier."""
    return compute_kpi("provider_revenue_percentiles", _read_providers(spark, data_dir))


def kpi_procedure_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's volume share, percentile and tier."""
    return compute_kpi("procedure_volume_percentiles", _read_providers(spark, data_dir))


def kpi_data_quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness metrics for the provider table by year."""
    return compute_kpi("data_quality_overview", _read_providers(spark, data_dir))


def kpi_views_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the provider table to a database, deploy the KPI views over it, and return their row counts."""
    lake = Lake.scratch(spark)
    table = lake.name(PROVIDERS.name)
    writer = _read_providers(spark, data_dir).write.option(
        "path", f"{lake.root}/curated/{PROVIDERS.name}"
    )
    writer.saveAsTable(table, "parquet", "overwrite", "year")
    deploy_views(spark, lake.database, table)
    return verify_views(spark, lake.database)


def dashboard_dataset_refresh(
    spark: SparkSession, data_dir: str, mode: str = "stored"
) -> DataFrame:
    """Refresh and return the dashboard dataset of typed ids and measures from the provider table."""
    return dashboard.refresh_dataset(
        Lake.scratch(spark), _read_providers(spark, data_dir), mode
    )


def dashboard_kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the dashboard's KPI tiles."""
    metrics = [name for name in dashboard.METRICS if name != "avg_submitted"]
    return dashboard.summarize(_read_providers(spark, data_dir), [], metrics)


def dashboard_top_providers_by_services(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top 20 providers by service volume."""
    return dashboard.get_top_n(
        _read_providers(spark, data_dir), "provider_id", "total_services"
    )


def dashboard_top_procedures_by_services(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top 20 procedures by service volume."""
    return dashboard.get_top_n(
        _read_providers(spark, data_dir), "procedure_code", "total_services"
    )


def dashboard_top_providers_by_avg_payment(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top 20 providers by average payment."""
    return dashboard.get_top_n(
        _read_providers(spark, data_dir), "provider_id", "avg_payment"
    )


def dashboard_top_providers_by_payment_sum(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top 20 providers by the sum of their average payments."""
    top_providers = dashboard.get_top_n(
        _read_providers(spark, data_dir), "provider_id", "total_payments"
    )
    return top_providers.withColumnRenamed("total_payments", "payment_sum")


def dashboard_beneficiary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of row-level beneficiary counts."""
    return dashboard.histogram(_read_providers(spark, data_dir), "beneficiaries")


def dashboard_payment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of row-level average payments."""
    return dashboard.histogram(_read_providers(spark, data_dir), "paid")


def dashboard_provider_procedure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service metrics by provider and procedure, sorted by total services descending."""
    metrics = ["total_services", "total_beneficiaries", "avg_submitted", "avg_payment"]
    summary = dashboard.summarize(
        _read_providers(spark, data_dir), ["provider_id", "procedure_code"], metrics
    )
    return summary.orderBy("total_services", ascending=False)


def dashboard_procedure_cost_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's average submitted amount, average payment and provider count."""
    metrics = ["avg_submitted", "avg_payment", "unique_providers"]
    points = dashboard.summarize(
        _read_providers(spark, data_dir), ["procedure_code"], metrics
    )
    return points.withColumnRenamed("unique_providers", "provider_count")


def dashboard_provider_concentration_scatter(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return total beneficiaries and services for each provider."""
    return dashboard.summarize(
        _read_providers(spark, data_dir),
        ["provider_id"],
        ["total_beneficiaries", "total_services"],
    )


def curated_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validated, deduplicated records by year, with raw totals to show any overstatement."""
    return reports.summary_by_year(
        _read_curated(spark, data_dir), _read_providers(spark, data_dir)
    )


def curated_provider_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's year-over-year revenue growth from curated records."""
    return reports.provider_growth(_read_curated(spark, data_dir))


def federated_benchmark_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payments with the warehouse's benchmark fees by procedure category and year."""
    return reports.benchmark_by_category(
        _read_providers(spark, data_dir), read_table(spark, data_dir, "procedure_mart")
    )


def federated_account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account's invoice totals from the database with its provider's activity from the API."""
    extracts = read_table(spark, data_dir, "invoice_extracts")
    accounts = read_table(spark, data_dir, "accounts")
    invoices = INVOICES.reduce(
        extracts.select("invoice_id", "extracted_at", "account_id", "amount")
    )
    return reports.account_overview(accounts, invoices, _read_curated(spark, data_dir))


def board_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by plan."""
    return board.sales_by_month(
        _read_invoices(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


def board_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly retention rate of each first-invoice cohort."""
    return board.cohort_retention(_read_invoices(spark, data_dir))


def board_monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's active accounts that churn in the following month."""
    return board.monthly_churn(_read_invoices(spark, data_dir))


def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly provider sketches per procedure, and estimate distinct providers from them."""
    sketches = Lake.scratch(spark).table(estimates.PROVIDER_SKETCHES)
    sketches.merge(estimates.provider_sketches(_read_providers(spark, data_dir)))
    return estimates.estimate_distinct_providers(sketches.read())


def approx_revenue_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly revenue threshold for each benchmark tier."""
    return estimates.estimate_revenue_cutoffs(_read_providers(spark, data_dir))
