"""The database pipeline: stage replicated records, audit nulls, and upsert into curated tables.

Each stage processes all source tables in one Spark job, partitioned by source table. Record fields
are stored as an array, because replication sends no header and tables gain columns without notice.
"""

from __future__ import annotations

import logging
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.keys import record_key
from tarn.functions.sql_text import sanitize_table_name, literal
from tarn.operators.columns import count_frames_by_key
from tarn.quality import audit
from tarn.session import side_by_side
from tarn.sources.replica import DATABASE, invalid_records, read_records, valid_records
from tarn.storage.catalog import define_view
from tarn.storage.lake import Lake
from tarn.storage.table import TableSpec
from tarn.storage.zone import Run

log = logging.getLogger(__name__)

QUALITY_JOB = "rds_quality"
CURATE_JOB = "rds_staged_to_curated"

REPLICATED = TableSpec(
    "replicated_rows",
    key=("source_table", "record_id"),
    order_by=("ingestion_timestamp", "file_path", "record_no"),
    partition_by="source_table",
)


@dataclass(frozen=True)
class CurateResult:
    duplicates_removed: int | None
    table_rows: dict[str, int]


def stage(lake: Lake, run: Run, records: DataFrame | None = None) -> int:
    """Write valid records to the staged zone and invalid records to the rejected zone.

    Reads from the raw zone unless `records` is given. Returns the number of records read.
    """
    if records is None:
        records = read_records(lake.spark, lake.raw_paths(DATABASE), run.since)
    valid_count, invalid_count = side_by_side(
        lake.spark,
        [
            lambda: lake.staged(DATABASE).append(valid_records(records), run)["rows"],
            lambda: lake.rejected(DATABASE).append(invalid_records(records), run)[
                "rows"
            ],
        ],
    )
    log.info(
        "Run %s read %d replicated records, of which %d were invalid.",
        run.id,
        valid_count + invalid_count,
        invalid_count,
    )
    return valid_count + invalid_count


def profile_nulls(staged_df: DataFrame) -> DataFrame:
    """Count rows and nulls per source table (`subject`), using its maximum field count as the column count."""
    return staged_df.groupBy(F.col("source_table").alias("subject")).agg(
        F.expr("count(*) AS records_processed"),
        F.expr("count(*) AS records_passed"),
        F.expr(
            "count(*) * max(field_count) - sum(size(array_compact(fields))) AS null_count"
        ),
    )


def check(lake: Lake, run: Run) -> None:
    """Audit the run's staged rows and write them all to the passed zone. Nulls are reported, not rejected."""
    staged_df = lake.staged(DATABASE).read(run)
    side_by_side(
        lake.spark,
        [
            lambda: lake.passed(DATABASE).append(staged_df, run),
            lambda: audit.record(lake, profile_nulls(staged_df), QUALITY_JOB, run),
        ],
    )


def curate(lake: Lake, run: Run) -> CurateResult:
    """Upsert the run's passed rows by record key, and publish a view for each source table.

    `duplicates_removed` is None (unknown) when a restart finds the run already merged.
    """
    passed_zone = lake.passed(DATABASE)
    table = lake.table(REPLICATED)
    passed_df = passed_zone.read(run)
    if "record_id" not in passed_df.columns:
        passed_df = passed_df.withColumn("record_id", record_key("fields"))
    key_count = table.merge(passed_df, once=(CURATE_JOB, run.id))
    duplicate_count = (
        None if key_count is None else passed_zone.counts(run)["rows"] - key_count
    )
    row_counts_df = (
        table.history().groupBy("source_table").agg(F.count_distinct("record_id"))
    )
    row_counts, _ = side_by_side(
        lake.spark, [row_counts_df.collect, lambda: publish_tables(lake, passed_df)]
    )
    result = CurateResult(duplicate_count, dict(row_counts))
    log.info(
        "Run %s removed %s duplicates; the tables hold %s.",
        run.id,
        result.duplicates_removed,
        result.table_rows,
    )
    return result


def run_db_chain(
    lake: Lake, run: Run | None = None, records: DataFrame | None = None
) -> CurateResult:
    """Stage, audit and curate one run's records. If a stage raises, downstream stages don't run."""
    run = lake.begin(run)
    stage(lake, run, records)
    check(lake, run)
    return curate(lake, run)


def zone_counts_by_table(lake: Lake) -> DataFrame:
    """Return row counts per source table for each zone and the curated table."""
    zone_dfs = {
        "invalid_records": lake.rejected(DATABASE).read(),
        "staged_rows": lake.staged(DATABASE).read(),
        "passed_rows": lake.passed(DATABASE).read(),
        "curated_rows": lake.table(REPLICATED).read(),
    }
    return count_frames_by_key("source_table", zone_dfs).selectExpr(
        "source_table",
        "invalid_records + staged_rows AS raw_records",
        *zone_dfs,
        "passed_rows - curated_rows AS duplicates_removed",
    )


def view_name(source_table: str) -> str:
    """Return `rds_<schema>_<table>`, with a short hash suffix if it could collide with another table's name."""
    name = f"{DATABASE.name}_{sanitize_table_name(source_table)}"
    is_unambiguous = re.fullmatch("[a-z0-9]+/[a-z0-9]+(_[a-z0-9]+)*", source_table)
    return (
        name if is_unambiguous else f"{name}__{zlib.crc32(source_table.encode()):08x}"
    )


def publish_tables(lake: Lake, df: DataFrame) -> None:
    """Create a view over the curated partition of each source table in `df`, with one column per field.

    Collects one row per table to the driver, because each view needs its own statement.
    """
    for source_table, field_count in (
        df.groupBy("source_table").agg(F.max("field_count")).collect()
    ):
        view = lake.name(view_name(source_table))
        if (
            lake.spark.catalog.tableExists(view)
            and f"field_{field_count}" in lake.spark.table(view).columns
        ):
            continue
        fields_sql = ", ".join(
            f"get(fields, {index}) AS field_{index + 1}" for index in range(field_count)
        )
        define_view(
            lake.spark,
            view,
            f"""SELECT record_id, {fields_sql}, file_path, record_no, ingestion_timestamp
                FROM {lake.name(REPLICATED.name)} WHERE source_table = {literal(source_table)}""",
        )
