"""Data profiling, quality check and audit report queries over the tables in `data_dir`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.times import utc
from tarn.operators.columns import union_by_name
from tarn.quality import alerts, audit, expectations, records
from tarn.quality.rules import PROVIDER_RULES
from tarn.sources.providers import (
    BUSINESS_KEY,
    ID_COLUMNS,
    MEASURES,
    to_staging_schema,
    with_measures,
)
from tarn.sources.tables import read_table
from tarn.storage.lake import Lake
from tarn.storage.zone import Run

CATEGORY_COLUMNS = (*ID_COLUMNS, "rndrng_prvdr_type", "rndrng_prvdr_region")


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider record keys that are duplicated within a load or map to multiple business keys."""
    return records.audit_record_keys(
        to_staging_schema(read_table(spark, data_dir, "provider_services")),
        BUSINESS_KEY,
        list(MEASURES.values()),
    )


def quarantine_open_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined provider records with no passing row in the same or a later load."""
    return records.find_unresolved_records(
        PROVIDER_RULES.flag(
            to_staging_schema(read_table(spark, data_dir, "provider_services"))
        )
    )


def invoice_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted invoices that fail each expectation in the invoice suite."""
    extracts = read_table(spark, data_dir, "invoice_extracts")
    accounts = read_table(spark, data_dir, "accounts")
    return expectations.check_invoices(Lake.scratch(spark), Run(), extracts, accounts)


def audit_lookup(
    spark: SparkSession,
    data_dir: str,
    job_run_id: str = "public_api_quality",
    since: datetime = utc("2025-10-01"),
    first_day: str = "2025-11-10",
    last_day: str = "2025-11-16",
) -> DataFrame:
    """Return the union of two audit lookups: by run ID from `since` onward, and by date range."""
    audit_df = read_table(spark, data_dir, "quality_audit")
    lookup_results = {
        "by_run_id": audit.by_run_id(audit_df, job_run_id, since),
        "by_date": audit.by_date(audit_df, first_day, last_day),
    }
    return union_by_name(
        df.withColumn("lookup", F.lit(name)) for name, df in lookup_results.items()
    ).select(
        "lookup",
        "job_run_id",
        "audited_at",
        audit.run_date().alias("run_date"),
        "records_processed",
        F.expr(f"{audit.SCORE} AS quality_score"),
        F.expr(f"{audit.STATUS} AS status"),
    )


def audit_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit trail into daily status counts, pass rates and violation counts."""
    return audit.daily_trend(read_table(spark, data_dir, "quality_audit"))


def audit_expire(
    spark: SparkSession, data_dir: str, now: datetime = utc("2025-11-20 01:00")
) -> DataFrame:
    """Write the audit trail, purge the rows that have expired as of `now`, and return the remaining rows."""
    audit_table = Lake.scratch(spark).table(audit.AUDIT_TRAIL)
    audit_table.merge(audit.to_audit_rows(read_table(spark, data_dir, "quality_audit")))
    audit.purge_expired(audit_table, now)
    return audit_table.read().selectExpr(
        "job_run_id",
        "audited_at",
        "job_name",
        "records_processed",
        "records_passed",
        "ttl_timestamp AS expires_at",
    )


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert per run below the pass threshold, with its most violated rule and the job's failure streak."""
    alerts_df = alerts.raise_alerts(
        Lake.scratch(spark), Run(), read_table(spark, data_dir, "quality_audit")
    )
    return alerts_df.drop("subject", "raised_at")
