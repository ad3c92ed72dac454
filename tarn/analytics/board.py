"""Executive dashboard metrics: sales, retention and churn, computed from invoice extracts.

Invoices are aggregated to one row per account and month before any join or window, so large
accounts don't cause data skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.times import utc_date
from tarn.plans.extracts import INVOICES

MIN_VALID_DATE = date(2000, 1, 1)


def get_valid_invoices(extracts: DataFrame) -> DataFrame:
    """Return the latest record per invoice with a `month` column, excluding void invoices and invalid issue dates."""
    invoices = extracts.select(
        "invoice_id",
        "extracted_at",
        "account_id",
        "issued_on",
        "invoice_status",
        "amount",
    )
    has_valid_date = F.col("issued_on").between(
        MIN_VALID_DATE, utc_date("extracted_at")
    )
    is_void = F.expr("lower(trim(invoice_status)) <=> 'void'")
    return (
        INVOICES.reduce(invoices)
        .filter(has_valid_date & ~is_void)
        .withColumn("month", F.trunc("issued_on", "month"))
    )


def get_active_months(invoices: DataFrame) -> DataFrame:
    """Return one row per account and month in which it was invoiced."""
    return (
        invoices.filter("account_id IS NOT NULL")
        .select("account_id", "month")
        .distinct()
    )


def sales_by_month(invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate invoice count, account count and sales by month and plan, including the previous month's sales."""
    account_totals = invoices.groupBy("account_id", "month").agg(
        F.expr("count(*) AS invoices"), F.expr("sum(amount) AS amount")
    )
    sales = (
        account_totals.join(
            accounts.select("account_id", "plan_name"), "account_id", "left"
        )
        .groupBy(F.col("month").alias("sales_month"), "plan_name")
        .agg(
            F.expr("sum(invoices) AS invoice_count"),
            F.expr("count(account_id) AS account_count"),
            F.expr("CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS sales_amount"),
        )
    )
    window = Window.partitionBy("plan_name").orderBy("sales_month")
    is_consecutive_month = F.lag("sales_month").over(window) == F.add_months(
        "sales_month", -1
    )
    return sales.withColumn(
        "previous_amount",
        F.when(is_consecutive_month, F.lag("sales_amount").over(window)),
    )


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """Compute active accounts and retention rate by cohort (first invoice month) and months elapsed."""
    cohorts = get_active_months(invoices).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("account_id"))
    )
    counts = cohorts.groupBy(
        "cohort_month",
        F.expr("int(months_between(month, cohort_month)) AS months_since"),
    ).count()
    # Every account is active in its first month, so the maximum count equals the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        F.col("count").alias("active_accounts"),
        (F.col("count") / cohort_size).alias("retention_rate"),
    )


def monthly_churn(invoices: DataFrame) -> DataFrame:
    """Count each month's active accounts, those that churn the next month, and those that later reactivate.

    The latest month is excluded because its churn isn't known yet.
    """
    next_month = F.lead("month").over(Window.partitionBy("account_id").orderBy("month"))
    monthly_counts = (
        get_active_months(invoices)
        .withColumn("next_month", next_month)
        .groupBy(F.col("month").alias("activity_month"))
        .agg(
            F.expr("count(*) AS active_accounts"),
            F.expr(
                "count_if(NOT next_month <=> add_months(month, 1)) AS churned_accounts"
            ),
            F.expr("count_if(next_month > add_months(month, 1)) AS returned_accounts"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    is_latest = F.lead("activity_month").over(Window.orderBy("activity_month")).isNull()
    prior_months = (
        monthly_counts.withColumn("is_latest", is_latest)
        .filter("NOT is_latest")
        .drop("is_latest")
    )
    return prior_months.withColumn(
        "churn_rate", F.expr("churned_accounts / active_accounts")
    )
