"""Reports on curated provider records, some joined with data from other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.numbers import Number, product
from tarn.operators.lookup import join_lookup
from tarn.sources.providers import MEASURES, sum_as_double, with_measures


def summary_by_year(curated: DataFrame, raw: DataFrame) -> DataFrame:
    """Summarize `curated` by year, with the total paid across all `raw` rows for comparison."""
    curated_totals = (
        with_measures(curated)
        .groupBy("year")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("rndrng_npi").alias("provider_count"),
            F.count_distinct("hcpcs_cd").alias("procedure_count"),
            sum_as_double("services").alias("total_services"),
            sum_as_double("submitted_amount").alias("total_submitted"),
            sum_as_double("paid_amount").alias("total_paid"),
        )
    )
    raw_totals = (
        with_measures(raw)
        .groupBy(F.col("year").alias("raw_year"))
        .agg(sum_as_double("paid_amount").alias("raw_total_paid"))
    )
    return curated_totals.join(raw_totals, F.expr("year <=> raw_year"), "left").drop(
        "raw_year"
    )


def provider_growth(curated: DataFrame) -> DataFrame:
    """Return each provider's yearly revenue and its ratio to the previous calendar year's revenue."""
    yearly_revenue = (
        with_measures(curated.filter("year IS NOT NULL"))
        .groupBy(F.col("rndrng_npi").alias("provider_id"), "year")
        .agg(sum_as_double("paid_amount").alias("revenue"))
    )
    window = Window.partitionBy("provider_id").orderBy("year")
    previous = F.when(
        F.lag("year").over(window).cast("bigint") + 1 == F.col("year"),
        F.lag("revenue").over(window),
    )
    return yearly_revenue.withColumn("previous_revenue", previous).withColumn(
        "growth_factor", F.try_divide("revenue", "previous_revenue")
    )


def benchmark_by_category(providers: DataFrame, mart: DataFrame) -> DataFrame:
    """Compare total payments with the mart's benchmark fee totals by procedure category and year.

    Only rows with services, a payment and a fee are compared, so both totals cover the same rows.
    """
    benchmarks = mart.select("hcpcs_cd", "category", "benchmark_fee")
    provider_services = providers.select(
        "hcpcs_cd", "rndrng_npi", "year", *MEASURES.values()
    )
    # Null out services on rows without a benchmark fee to exclude them from both totals.
    comparable_services = F.when(
        F.col("benchmark_fee").isNotNull(), F.col(MEASURES["services"])
    )
    joined = join_lookup(provider_services, benchmarks, ["hcpcs_cd"]).withColumn(
        MEASURES["services"], comparable_services
    )
    fee = Number("IF(paid IS NULL, NULL, benchmark_fee)")
    amounts = with_measures(joined).selectExpr(
        "*", *product(fee, Number.named("services")).select_as("benchmark_amount")
    )
    totals = amounts.groupBy("category", "year").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("rndrng_npi").alias("provider_count"),
        F.count("paid_amount").alias("compared_rows"),
        sum_as_double("paid_amount").alias("total_paid"),
        sum_as_double("benchmark_amount").alias("total_benchmark"),
    )
    return totals.withColumn(
        "paid_to_benchmark", F.try_divide("total_paid", "total_benchmark")
    )


def account_overview(
    accounts: DataFrame, invoices: DataFrame, curated: DataFrame
) -> DataFrame:
    """Return each account with its invoice totals and the totals of its provider's curated records."""
    invoice_totals = invoices.groupBy("account_id").agg(
        F.count("*").alias("invoice_count"), F.sum("amount").alias("invoiced_amount")
    )
    activity = (
        with_measures(curated)
        .groupBy(F.col("rndrng_npi").alias("npi"))
        .agg(
            F.count("*").alias("service_records"),
            F.max("year").alias("latest_year"),
            sum_as_double("paid_amount").alias("total_paid"),
        )
    )
    # The npi join key may be null or shared by many accounts; account_id is unique on both sides.
    with_activity = join_lookup(accounts.select("account_id", "npi"), activity, ["npi"])
    return with_activity.join(invoice_totals, "account_id", "left").selectExpr(
        "account_id",
        "npi",
        "coalesce(invoice_count, 0) AS invoice_count",
        "CAST(coalesce(invoiced_amount, 0) AS DECIMAL(28, 2)) AS invoiced_amount",
        "coalesce(service_records, 0) AS service_records",
        "latest_year",
        "total_paid",
    )
