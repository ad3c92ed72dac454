"""Audit trail that records the score, status and expiry of each quality run."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.numbers import Number, rounded_percent, assign_tier
from tarn.functions.times import to_micros, utc, utc_date, utc_month
from tarn.operators.columns import with_missing_columns
from tarn.storage.lake import Lake
from tarn.storage.table import TableSpec, VersionedTable
from tarn.storage.zone import Run

# Minimum scores, in percent, for a run to pass and to be eligible for curation, respectively.
PASS_THRESHOLD = 95
GATE_THRESHOLD = 80

RETENTION_SECONDS = 90 * 86_400

RECORD_COUNTS = ("records_processed", "records_passed")
VIOLATION_COUNTS = (
    "null_violations",
    "financial_violations",
    "beneficiary_violations",
    "negative_violations",
)

# `subject` distinguishes rows within a run: it names a source table, a load or a rule.
AUDIT_TRAIL = TableSpec(
    "quality_audit",
    key=("job_run_id", "audited_at", "job_name", "subject", "audit_month"),
    partition_by="audit_month",
    sort_by=("audited_at",),
)

# SQL expressions over an audit row. An empty run scores 0, and the status is based on the unrounded score.
SCORE = "coalesce(try_divide(100D * records_passed, records_processed), 0D)"
_PASS_RATE = rounded_percent(Number("records_passed"), Number("records_processed"))
ROUNDED_SCORE = f"try_cast(coalesce({_PASS_RATE}, 0) AS DECIMAL(5, 2))"
STATUS = assign_tier(
    "(records_passed * 100) div nullif(records_processed, 0)",
    {PASS_THRESHOLD: "PASSED", GATE_THRESHOLD: "WARNING"},
    "FAILED",
)
JOB = "coalesce(job_name, job_run_id)"


def gate_open(processed_count: int, passed_count: int) -> bool:
    """Return whether a run passes the quality gate for curation, i.e. its status is not 'FAILED'."""
    return (
        processed_count > 0 and 100 * passed_count >= GATE_THRESHOLD * processed_count
    )


def run_date() -> Column:
    """Return an audit row's execution date as a string, falling back to the UTC date of `audited_at`."""
    return F.coalesce("execution_date", utc_date("audited_at").cast("string"))


def expires_at() -> Column:
    """Return an audit row's expiry in epoch seconds: `ttl_timestamp` if set, otherwise 90 days after `audited_at`."""
    return F.coalesce("ttl_timestamp", F.unix_seconds("audited_at") + RETENTION_SECONDS)


def to_audit_rows(entries_df: DataFrame) -> DataFrame:
    """Conform any job's audit entries to the audit trail schema and compute the derived columns."""
    df = with_missing_columns(entries_df, ("job_name", "subject", "execution_date"))
    df = with_missing_columns(
        df, (*VIOLATION_COUNTS, "null_count", "ttl_timestamp"), "bigint"
    )
    return df.select(
        "job_run_id",
        "audited_at",
        "job_name",
        "subject",
        run_date().alias("execution_date"),
        *RECORD_COUNTS,
        F.expr("records_processed - records_passed AS records_failed"),
        F.expr(f"{ROUNDED_SCORE} AS quality_score"),
        F.expr(f"{STATUS} AS status"),
        *VIOLATION_COUNTS,
        "null_count",
        expires_at().alias("ttl_timestamp"),
        utc_month("audited_at").alias("audit_month"),
    )


def record(lake: Lake, counts_df: DataFrame, job_name: str, run: Run) -> None:
    """Write `counts_df` to the audit trail for `run`. Idempotent per job and run."""
    run_metadata = {
        "job_run_id": F.lit(run.id),
        "audited_at": F.lit(run.at),
        "job_name": F.lit(job_name),
    }
    lake.table(AUDIT_TRAIL).merge(
        to_audit_rows(counts_df.withColumns(run_metadata)), once=(job_name, run.id)
    )


def read_run_audit(lake: Lake, job_name: str, run: Run) -> DataFrame:
    """Read the audit rows for the given job and run."""
    run_filter = (F.col("job_run_id") == run.id) & (F.col("job_name") == job_name)
    return lake.table(AUDIT_TRAIL).read(narrow=lambda df: df.filter(run_filter))


def by_run_id(audit_df: DataFrame, job_run_id: str, since: datetime) -> DataFrame:
    """Return the rows for `job_run_id` audited at or after `since`."""
    return audit_df.filter(
        (F.col("job_run_id") == job_run_id) & (F.col("audited_at") >= F.lit(since))
    )


def by_date(audit_df: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Return the audit rows with a run date between `start_date` and `end_date`, inclusive.

    Both predicates use stored columns so they can be pushed down and skip data using Parquet statistics.
    """
    start_ts = F.lit(utc(start_date))
    end_ts = F.lit(utc(end_date) + timedelta(days=1))
    fallback_filter = (
        F.col("execution_date").isNull()
        & (F.col("audited_at") >= start_ts)
        & (F.col("audited_at") < end_ts)
    )
    return audit_df.filter(
        F.col("execution_date").between(start_date, end_date) | fallback_filter
    )


def daily_trend(audit_df: DataFrame) -> DataFrame:
    """Return the run counts by status, record pass rate and rule violation counts for each run date."""
    daily_df = audit_df.groupBy(run_date().alias("run_date")).agg(
        *(
            F.expr(f"count_if({STATUS} = '{status.upper()}') AS {status}_runs")
            for status in ("passed", "warning", "failed")
        ),
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in (*RECORD_COUNTS, *VIOLATION_COUNTS)
        ),
    )
    return daily_df.withColumn("quality_score", F.expr(SCORE))


def purge_expired(audit_table: VersionedTable, now: datetime) -> None:
    """Delete the audit rows that expired before `now`."""
    cutoff_seconds = -(-to_micros(now) // 1_000_000)
    audit_table.delete_where(F.col("ttl_timestamp") < cutoff_seconds)
