"""Job monitoring: failures, replication lag, cost and data quality over time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.times import utc_date, utc_month
from tarn.operators.columns import union_by_name
from tarn.operators.lookup import join_lookup
from tarn.operators.sequence import with_streak
from tarn.quality import audit
from tarn.storage.work import materialize

ANOMALY_FACTOR = 2

# Weight of the prior that a job's cost is half startup and half processing. Each observed run has weight 1.
PRIOR_WEIGHT = 0.05

_HAS_FAILED = "run_state IN ('FAILED', 'TIMEOUT')"
_WORKER_SECONDS = "workers * ((unix_micros(ended_at) - unix_micros(started_at)) / 1e6)"


def health_by_month(runs: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Aggregate runs, failures, retries, worker hours and data quality audit results by UTC month."""
    distinct_runs = runs.select(
        "run_id", "run_state", "attempt", "started_at", "ended_at", "workers"
    ).distinct()
    events = union_by_name(
        [
            distinct_runs.withColumn("report_month", utc_month("started_at")),
            audit_log.select(
                utc_month("audited_at").alias("report_month"),
                "records_processed",
                "records_passed",
            ),
        ]
    )
    return events.groupBy("report_month").agg(
        F.expr("count(run_id) AS run_count"),
        F.expr(f"count_if({_HAS_FAILED}) AS failed_runs"),
        F.expr("count_if(attempt > 1) AS retry_runs"),
        F.expr(
            f"sum(coalesce(IF(ended_at >= started_at, {_WORKER_SECONDS}, NULL), 0)) / 3600 AS worker_hours"
        ),
        F.expr("count(records_processed) AS audit_count"),
        F.expr(
            f"count_if(records_processed IS NOT NULL AND {audit.STATUS} = 'FAILED') AS failed_audits"
        ),
        F.expr(
            "try_divide(100D * sum(records_passed), sum(records_processed)) AS pass_pct"
        ),
    )


def failure_alarms(runs: DataFrame, page_threshold: int = 2) -> DataFrame:
    """Return each failed or timed-out run, with its job's `failures_in_a_row` among finished runs.

    A retry usually resolves a single failure, so `severity` is 'page' only once the count reaches `page_threshold`.
    """
    columns = (
        "run_id",
        "job_name",
        "started_at",
        "run_state",
        "attempt",
        "error_message",
    )
    finished = runs.filter("run_state != 'RUNNING'").select(*columns).distinct()
    failed = with_streak(
        finished, ["job_name"], ["started_at", "run_id"], _HAS_FAILED
    ).filter(_HAS_FAILED)
    return failed.selectExpr(
        *columns,
        "streak AS failures_in_a_row",
        f"IF(streak >= {page_threshold}, 'page', 'notice') AS severity",
    )


def replication_lag(
    changes: DataFrame, late_threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute replication lag and counts of late and redelivered changes per UTC commit date."""
    lag_micros = F.unix_micros("landed_at") - F.unix_micros("committed_at")
    per_change = changes.groupBy(
        "change_seq", utc_date("committed_at").alias("commit_date")
    ).agg(F.count("*").alias("deliveries"), (F.min(lag_micros) / 1e6).alias("lag"))
    return per_change.groupBy("commit_date").agg(
        F.count("*").alias("change_count"),
        F.count_if(F.col("deliveries") > 1).alias("repeated_changes"),
        F.count_if(F.col("lag") > late_threshold.total_seconds()).alias("late_changes"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def get_runs_with_cost(runs: DataFrame) -> DataFrame:
    """Return deduplicated successful runs with a known cost, measured in `worker_seconds`."""
    valid = runs.filter(
        "run_state = 'SUCCEEDED' AND workers > 0 AND rows_read IS NOT NULL AND ended_at > started_at"
    )
    return valid.selectExpr(
        "run_id",
        "job_name",
        "workers",
        "greatest(rows_read, 0) AS rows_read",
        f"{_WORKER_SECONDS} AS worker_seconds",
    ).distinct()


def fit_cost_models(history: DataFrame) -> DataFrame:
    """Fit worker_seconds = `per_worker` * workers + `per_row` * rows_read for each job.

    The fit minimizes relative error, which caps the residual of a very slow run at 100 percent and makes
    the model robust to past anomalies. It needs only five sums per job, which Spark partially aggregates
    before the shuffle. The unknowns are the startup and processing shares of a typical run. Both are
    constrained to be non-negative, and a weak prior keeps them identifiable for a job with a single run.
    """
    features = history.selectExpr(
        "job_name", "workers / worker_seconds AS u", "rows_read / worker_seconds AS v"
    )
    stats = features.groupBy("job_name").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(u) AS u"),
        F.expr("avg(v) AS v"),
        F.expr("sum(u * u) AS uu"),
        F.expr("sum(u * v) AS uv"),
        F.expr("sum(v * v) AS vv"),
    )
    equations = stats.selectExpr(
        "job_name",
        "u",
        "v",
        f"n + {PRIOR_WEIGHT} / 2 AS target",
        f"uu / (u * u) + {PRIOR_WEIGHT} AS startup",
        f"coalesce(try_divide(vv, v * v), 0) + {PRIOR_WEIGHT} AS work",
        "coalesce(try_divide(uv, u * v), 0) AS both",
    )
    unconstrained = "target * (work - both) / (startup * work - both * both)"
    shares = equations.selectExpr(
        "*",
        f"least(greatest({unconstrained}, 0.01), target / startup) AS startup_share",
    )
    return shares.selectExpr(
        "job_name",
        "startup_share / u AS per_worker",
        "greatest(coalesce(try_divide((target - both * startup_share) / work, v), 0), 0) AS per_row",
    )


def detect_cost_anomalies(runs: DataFrame, since: datetime) -> DataFrame:
    """Predict the cost of runs from `since` onward using earlier runs, and flag those that far exceed it.

    Jobs with no history fall back to the median coefficients across jobs.
    """
    is_recent = F.col("started_at") >= F.lit(since)
    models = materialize(
        fit_cost_models(get_runs_with_cost(runs.filter(~is_recent))), "cost-models"
    )
    per_worker, per_row = (
        F.coalesce(name, models.agg(F.percentile_approx(name, 0.5)).scalar())
        for name in ("per_worker", "per_row")
    )
    expected = per_worker * F.col("workers") + per_row * F.col("rows_read")
    recent = join_lookup(
        get_runs_with_cost(runs.filter(is_recent)),
        models,
        ["job_name"],
        skewed_like=runs,
    )
    predicted = recent.select(
        "run_id", "job_name", "worker_seconds", expected.alias("expected_seconds")
    )
    return predicted.withColumn(
        "is_anomaly", F.expr(f"worker_seconds > {ANOMALY_FACTOR} * expected_seconds")
    )
