"""Config-driven pipeline that stages, validates and curates any typed source table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.keys import strict_record_key
from tarn.functions.sql_text import sanitize_table_name, column, quoted
from tarn.operators.columns import make_unique_names, create_small_dataframe
from tarn.quality import audit
from tarn.quality.rules import RuleSet, required
from tarn.session import side_by_side
from tarn.storage.lake import Lake, Source
from tarn.storage.table import TableSpec
from tarn.storage.zone import Run

JOB = "onboarded_tables"
COUNT_COLUMNS = (
    "staged_rows",
    "passed_rows",
    "failed_rows",
    "null_count",
    "curated_rows",
)


@dataclass(frozen=True)
class TableConfig:
    """A source table's name, primary key (default: a `record_id` derived from all columns) and non-null columns."""

    name: str
    key: Sequence[str] = ()
    required: Sequence[str] = ()


def table_source(name: str) -> Source:
    """Return the `Source` that identifies a configured table's zones."""
    return Source(f"tables/{name}")


def onboard_tables(
    lake: Lake,
    configs: Sequence[TableConfig],
    read: Callable[[str], DataFrame],
    run: Run | None = None,
) -> DataFrame:
    """Load each configured table with `read`, then stage, validate and curate it. Return row counts per table."""
    run = lake.begin(run)
    counts = side_by_side(
        lake.spark,
        [partial(_onboard_table, lake, run, config, read) for config in configs],
    )
    report_df = create_small_dataframe(
        lake.spark,
        counts,
        ", ".join(["table_name string", *(f"{name} bigint" for name in COUNT_COLUMNS)]),
    )
    audit_df = report_df.selectExpr(
        "table_name AS subject",
        "staged_rows AS records_processed",
        "passed_rows AS records_passed",
        "failed_rows AS null_violations",
        "null_count",
    )
    audit.record(lake, audit_df, JOB, run)
    return report_df


def _onboard_table(
    lake: Lake, run: Run, config: TableConfig, read: Callable[[str], DataFrame]
) -> dict:
    df = read(config.name)
    source = table_source(config.name)
    null_count_sql = " + ".join(
        f"count_if({quoted(name)} IS NULL)" for name in df.columns
    )
    key_columns = tuple(config.key or make_unique_names(["record_id"], df.columns))
    keyed_df = (
        df
        if config.key
        else df.withColumn(*key_columns, strict_record_key(*map(column, df.columns)))
    )
    timestamped_df = keyed_df.withColumn("ingestion_timestamp", F.lit(run.at))
    staged_counts = lake.staged(source).append(
        timestamped_df, run, F.expr(f"{null_count_sql} AS null_count")
    )

    rules = RuleSet((required("required_null_violation", *config.required),))
    staged_df = lake.staged(source).read(run)
    passed_count, failed_count = side_by_side(
        lake.spark,
        [
            lambda: lake.passed(source).append(rules.passing(staged_df), run)["rows"],
            lambda: lake.quarantine(source).append(rules.failing(staged_df), run)[
                "rows"
            ],
        ],
    )

    table = lake.table(
        TableSpec(
            sanitize_table_name(config.name),
            key_columns,
            order_by=("ingestion_timestamp",),
        )
    )
    table.merge(lake.passed(source).read(run), once=(JOB, run.id))
    return {
        "table_name": config.name,
        "staged_rows": staged_counts["rows"],
        "passed_rows": passed_count,
        "failed_rows": failed_count,
        "null_count": staged_counts["null_count"],
        "curated_rows": table.count(),
    }
