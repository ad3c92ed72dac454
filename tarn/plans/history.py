"""Provider table history: per-load commits and time travel queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.numbers import Number
from tarn.functions.sql_text import literal
from tarn.operators.lookup import join_lookup
from tarn.operators.merge import classify_changes
from tarn.plans.api_chain import QUALITY_JOB, select_quarantine_rows
from tarn.quality import audit
from tarn.quality.rules import PROVIDER_RULES
from tarn.session import side_by_side
from tarn.sources.providers import (
    API,
    MEASURES,
    PROVIDERS,
    TYPED_MEASURES,
    WEIGHTED_AMOUNTS,
)
from tarn.storage.lake import Lake
from tarn.storage.table import COMMIT_TIME, VersionedTable
from tarn.storage.work import materialize
from tarn.storage.zone import Run

LOAD_TIME_COLUMN = "ingestion_timestamp"

# A window for running totals over one row per load.
_CUMULATIVE_WINDOW = "OVER (ORDER BY committed_at ROWS UNBOUNDED PRECEDING)"


def get_current_records(staged_df: DataFrame) -> DataFrame:
    """Return the latest passing row per key, matching the provider table after all of `staged_df` is loaded."""
    return PROVIDERS.reduce(PROVIDER_RULES.passing(staged_df))


def backfill(lake: Lake, staged_df: DataFrame) -> VersionedTable:
    """Commit the passing rows of each load at its load time, and return the provider table."""
    table = lake.table(PROVIDERS)
    table.merge_loads(PROVIDER_RULES.passing(staged_df), LOAD_TIME_COLUMN)
    return table


def provider_as_of(table: VersionedTable, npi: str, timestamp: datetime) -> DataFrame:
    """Return one provider's rows as of `timestamp`.

    The key's hash input starts with the provider id, so any row that could share a key with this provider's
    rows has the same id prefix. The prefix filter is pushed down to the files, which are sorted by id.
    """
    prefix_filter = F.col("rndrng_npi").startswith(npi.split("|")[0])
    return table.as_of(timestamp, lambda df: df.filter(prefix_filter)).filter(
        F.col("rndrng_npi") == npi
    )


def changes_since(table: VersionedTable, since: datetime) -> DataFrame:
    """Return the records that were inserted or whose measures changed after `since`, as `old` and `new` structs.

    A later load always supersedes an earlier one, so a single aggregation over the history finds each key's
    latest record before and after `since`. This avoids building and joining two snapshots.
    """
    record = F.struct(*PROVIDERS.order_by)
    is_old = F.col(COMMIT_TIME) <= F.lit(since)
    latest_df = (
        table.commits()
        .groupBy("record_id")
        .agg(
            F.max(F.when(is_old, record)).alias("old"),
            F.max(F.when(~is_old, record)).alias("new"),
        )
    )
    return classify_changes(
        latest_df.filter("new IS NOT NULL"), list(MEASURES.values())
    )


def build_commit_log(table: VersionedTable) -> DataFrame:
    """Return inserted, updated and total row counts for each commit since the table was last rewritten."""
    key_columns = list(table.spec.key)
    key_counts_df = (
        table.commits()
        .groupBy(*key_columns, F.col(COMMIT_TIME).alias("committed_at"))
        .count()
    )
    # Pre-aggregating limits each window partition to one row per commit, however many duplicates a key has.
    is_new = F.col("committed_at") == F.min("committed_at").over(
        Window.partitionBy(key_columns)
    )
    commit_counts_df = (
        key_counts_df.withColumn("is_new", is_new)
        .groupBy("committed_at")
        .agg(
            F.expr("sum(count) AS source_rows"),
            F.expr("count_if(is_new) AS inserted_rows"),
            F.expr("count_if(NOT is_new) AS updated_rows"),
        )
    )
    return commit_counts_df.selectExpr(
        "committed_at",
        f"int(count(*) {_CUMULATIVE_WINDOW}) AS version_no",
        "source_rows",
        "inserted_rows",
        "updated_rows",
        f"sum(inserted_rows) {_CUMULATIVE_WINDOW} AS table_rows",
    )


def yearly_metrics_sql(timestamps: Sequence[datetime]) -> str:
    """Build SQL for the provider table's yearly metrics as of each timestamp, to run in a lake's SQL session."""

    def build_snapshot_sql(timestamp: datetime) -> str:
        timestamp_sql = f"TIMESTAMP {literal(timestamp.isoformat())}"
        typed_sql = f"SELECT *, {', '.join(TYPED_MEASURES)} FROM {PROVIDERS.name}_as_of({timestamp_sql})"
        return f"""SELECT {timestamp_sql} AS as_of, year, count(*) AS record_count,
                          count(DISTINCT rndrng_npi) AS provider_count,
                          {Number.named("services").sum.real} AS total_services,
                          {Number.named("paid_amount").sum.real} AS total_paid
                   FROM (SELECT *, {", ".join(WEIGHTED_AMOUNTS)} FROM ({typed_sql})) GROUP BY year"""

    return " UNION ALL ".join(map(build_snapshot_sql, timestamps))


def gate_each_load(lake: Lake, run: Run, staged_df: DataFrame) -> DataFrame:
    """Score each load separately and commit the passing rows of loads that pass the quality gate.

    Every load is audited and has its failing rows quarantined. The number of Spark jobs doesn't depend
    on the number of loads. Returns each load's score and the table's row count after that load.
    """
    scores_df = materialize(
        PROVIDER_RULES.score(staged_df, LOAD_TIME_COLUMN), "load-scores"
    )
    passed_loads_df = scores_df.filter(f"{audit.STATUS} != 'FAILED'").select(
        LOAD_TIME_COLUMN
    )
    audit_df = scores_df.withColumn(
        "subject", F.to_json(F.struct(LOAD_TIME_COLUMN), {"timeZone": "UTC"})
    )
    _, _, table = side_by_side(
        lake.spark,
        [
            lambda: lake.quarantine(API).append(select_quarantine_rows(staged_df), run),
            lambda: audit.record(lake, audit_df, QUALITY_JOB, run),
            lambda: backfill(
                lake,
                join_lookup(
                    staged_df, passed_loads_df, [LOAD_TIME_COLUMN], "inner"
                ).select(staged_df.columns),
            ),
        ],
    )

    first_seen_df = (
        table.commits()
        .groupBy("record_id")
        .agg(F.min(COMMIT_TIME).alias("committed_at"))
    )
    insert_counts_df = first_seen_df.groupBy("committed_at").count()
    timeline_df = scores_df.withColumnRenamed(LOAD_TIME_COLUMN, "committed_at").join(
        insert_counts_df, "committed_at", "full"
    )
    return (
        timeline_df.withColumn(
            "curated_rows", F.expr(f"coalesce(sum(count) {_CUMULATIVE_WINDOW}, 0)")
        )
        .filter("records_processed IS NOT NULL")
        .selectExpr(
            "committed_at AS landed_at",
            "records_processed",
            "records_passed",
            f"{audit.ROUNDED_SCORE} AS quality_score",
            f"{audit.STATUS} AS status",
            "curated_rows",
        )
    )


def replace_years(lake: Lake, loads_df: DataFrame) -> DataFrame:
    """Overwrite the yearly zone's partitions for the years in `loads_df`, and return the zone's rows.

    Only the latest load per year is written, as it would overwrite earlier ones. Other partitions are unchanged.
    """
    path = f"{lake.root}/staged/{API.name}-by-year"
    reader = lake.spark.read.schema(loads_df.schema)
    # Wrap the year in a struct to make the join key null-safe.
    keyed_df = loads_df.withColumn("_year", F.struct("year"))
    latest_loads_df = materialize(
        keyed_df.groupBy("_year").agg(F.max("landed_at").alias("landed_at")),
        "last-loads",
    )
    latest_rows_df = join_lookup(
        keyed_df, latest_loads_df, ["_year", "landed_at"], "inner"
    ).select(loads_df.columns)
    latest_rows_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "year"
    )
    return reader.parquet(path)
