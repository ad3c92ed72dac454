"""Alerts for quality runs that scored below the pass threshold. Delivery is left to downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.sequence import with_streak
from tarn.quality import audit
from tarn.storage.lake import Lake
from tarn.storage.table import TableSpec
from tarn.storage.zone import Run

IS_ALERT = "status != 'PASSED'"

# A late-arriving audit row can change subsequent streaks, so keep the latest evaluation of each alert.
ALERTS = TableSpec(
    "quality_alerts",
    key=("job_run_id", "audited_at", "job", "subject"),
    order_by=("raised_at",),
)


def score_runs(audit_df: DataFrame) -> DataFrame:
    """Return the job, quality score, status and most frequently violated rule for each audit row."""
    max_violations_sql = f"greatest({', '.join(audit.VIOLATION_COUNTS)})"
    when_clauses = " ".join(
        f"WHEN {name} THEN '{name.removesuffix('_violations')}'"
        for name in audit.VIOLATION_COUNTS
    )
    return audit_df.selectExpr(
        "job_run_id",
        "audited_at",
        f"{audit.JOB} AS job",
        "subject" if "subject" in audit_df.columns else "string(NULL) AS subject",
        f"{audit.SCORE} AS quality_score",
        f"{audit.STATUS} AS status",
        f"IF({max_violations_sql} > 0, CASE {max_violations_sql} {when_clauses} END, NULL) AS worst_rule",
    )


def raise_alerts(lake: Lake, run: Run, audit_df: DataFrame) -> DataFrame:
    """Upsert an alert for each run below the pass threshold and return the alert table.

    `streak` counts consecutive alerts per job and subject, to distinguish persistent failures from transient ones.
    """
    runs_df = with_streak(
        score_runs(audit_df), ["job", "subject"], ["audited_at", "job_run_id"], IS_ALERT
    )
    table = lake.table(ALERTS)
    table.merge(runs_df.filter(IS_ALERT).withColumn("raised_at", F.lit(run.at)))
    return table.read()
