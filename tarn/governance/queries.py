"""Access policy, lineage and monitoring queries over the tables in `data_dir`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.times import utc
from tarn.governance import lineage, masking, monitoring
from tarn.operators.columns import union_by_name
from tarn.sources.tables import read_table, table_path
from tarn.storage.files import Files
from tarn.storage.lake import Lake


def invoices_masked_by_region(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = ("north", "east")
) -> DataFrame:
    """Return the masked invoices visible to an analyst with access to `regions`."""
    extracts = read_table(spark, data_dir, "invoice_extracts")
    accounts = read_table(spark, data_dir, "accounts")
    return masking.get_masked_regional_invoices(extracts, accounts, regions)


def lineage_raw_file_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which replicated raw files are still the source of a curated row."""
    return lineage.raw_file_usage(read_table(spark, data_dir, "replica_records"))


def lineage_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all datasets downstream of each raw source."""
    return lineage.find_downstream_datasets(read_table(spark, data_dir, "job_runs"))


def lineage_stale_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets that are stale because a job's latest run failed."""
    return lineage.find_stale_datasets(read_table(spark, data_dir, "job_runs"))


def monthly_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job failures, compute cost and data quality by month."""
    return monitoring.health_by_month(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "quality_audit"),
    )


def job_failure_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alarm for each failed run, with the job's consecutive failure count."""
    return monitoring.failure_alarms(read_table(spark, data_dir, "job_runs"))


def db_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily replication lag of the accounts change feed."""
    return monitoring.replication_lag(read_table(spark, data_dir, "account_changes"))


def job_cost_anomalies(
    spark: SparkSession, data_dir: str, since: datetime = utc("2025-11-01")
) -> DataFrame:
    """Return recent runs with the cost predicted from job history, flagging those that far exceed it."""
    return monitoring.detect_cost_anomalies(
        read_table(spark, data_dir, "job_runs"), since
    )
