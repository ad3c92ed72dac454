"""Stream the audit trail to track each job's current status and emit an alert for each unhealthy run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.quality.alerts import IS_ALERT, score_runs
from tarn.session import side_by_side
from tarn.storage.lake import Lake, Source
from tarn.storage.table import TableSpec
from tarn.storage.zone import Run
from tarn.streaming.batches import for_each_batch

JOB_STATUS = TableSpec(
    "job_quality_status",
    key=("job",),
    order_by=("last_audited_at", "last_run_id"),
    combine=dict.fromkeys(("run_count", "warning_runs", "failed_runs"), "sum"),
)
ALERT_FEED = Source("alerts")


def follow_audit_trail(
    lake: Lake, trail: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `JOB_STATUS` and append alerts. Late rows are counted but don't overwrite a job's latest status."""
    job = "quality-monitor"
    table = lake.table(JOB_STATUS)

    def process_batch(runs_df: DataFrame, run: Run) -> None:
        status_df = runs_df.selectExpr(
            "job",
            "1L AS run_count",
            "bigint(status = 'WARNING') AS warning_runs",
            "bigint(status = 'FAILED') AS failed_runs",
            "audited_at AS last_audited_at",
            "job_run_id AS last_run_id",
            "quality_score AS last_score",
            "status AS last_status",
        )
        side_by_side(
            lake.spark,
            [
                lambda: table.merge(status_df, once=(job, run.id)),
                lambda: lake.staged(ALERT_FEED).append(runs_df.filter(IS_ALERT), run),
            ],
        )

    return for_each_batch(lake, job, score_runs(trail), process_batch, every)
