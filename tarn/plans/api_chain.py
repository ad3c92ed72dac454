"""The API pipeline: stage raw CSV files, run data quality checks, and upsert into the curated provider table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarn.functions.keys import extract_year_from_path
from tarn.operators.columns import (
    count_frames_by_key,
    rebind_to_session,
    create_small_dataframe,
)
from tarn.operators.sizes import with_sized_shuffles
from tarn.quality import audit
from tarn.quality.rules import PROVIDER_RULES
from tarn.session import side_by_side
from tarn.sources.csv_files import read_with_headers
from tarn.sources.providers import (
    API,
    PROVIDERS,
    RAW_COLUMNS,
    RECORD_COLUMNS,
    with_record_id,
)
from tarn.storage.lake import Lake
from tarn.storage.work import materialize
from tarn.storage.zone import Run

log = logging.getLogger(__name__)

QUALITY_JOB = "public_api_quality"
CURATE_JOB = "public_api_staged_to_curated"


class QualityGateError(RuntimeError):
    """Raised when too few rows pass the quality rules. The zones and the audit row have already been written."""


@dataclass(frozen=True)
class CheckResult:
    processed: int
    passed: int

    def enforce_gate(self) -> None:
        """Raise `QualityGateError` if the run's pass rate is below the quality gate threshold."""
        if not audit.gate_open(self.processed, self.passed):
            raise QualityGateError(
                f"{self.passed} of {self.processed} rows passed; {audit.GATE_THRESHOLD}% are needed."
            )


def stage(
    lake: Lake,
    run: Run,
    df: DataFrame | None = None,
    paths: Sequence[str] | None = None,
) -> int:
    """Stage the raw zone, the files in `paths`, or a `df` with the staged schema. Return the appended row count."""
    count = (
        _stage_files(lake, run, paths)
        if df is None
        else lake.staged(API).append(df, run)
    )["rows"]
    log.info("Run %s staged %d API records.", run.id, count)
    return count


def _stage_files(lake: Lake, run: Run, paths: Sequence[str] | None) -> dict:
    """Stage all raw values with the path's year, a record id and an ingestion timestamp. Reject malformed records."""
    raw_df = read_with_headers(
        lake.spark,
        lake.raw_paths(API) if paths is None else paths,
        RAW_COLUMNS,
        run.since,
    )
    raw_df = raw_df.withColumn("year", F.expr(extract_year_from_path("source_path")))
    metrics = Observation()
    is_restart = lake.staged(API).counts(run) is not None
    valid_df = (
        raw_df.observe(metrics, F.count("malformed").alias("malformed"))
        .filter("malformed IS NULL")
        .drop("malformed")
    )
    counts = lake.staged(API).append(
        with_record_id(valid_df).withColumn("ingestion_timestamp", F.lit(run.at)), run
    )
    # Rescan the files only if they may contain malformed records.
    is_malformed = F.col("malformed").isNotNull() & F.lit(
        is_restart or metrics.get["malformed"] > 0
    )
    rejected_df = raw_df.filter(is_malformed).selectExpr(
        "source_path", "malformed AS record_text", "year"
    )
    if rejected_count := lake.rejected(API).append(rejected_df, run)["rows"]:
        log.warning(
            "Run %s set %d malformed API records aside.", run.id, rejected_count
        )
    return counts


def select_quarantine_rows(staged_df: DataFrame) -> DataFrame:
    """Select the ids, measures and violation flags of the rows that fail the quality rules."""
    return PROVIDER_RULES.failing(staged_df.select(*RECORD_COLUMNS))


def check(
    lake: Lake, run: Run, staged_df: DataFrame, keep_earlier: bool = False
) -> CheckResult:
    """Split `staged_df` into the passed and quarantine zones, and write the run's audit record.

    Both zones are overwritten to clear stale failures from earlier runs, unless `keep_earlier` is set, which
    appends instead. Audit metrics are collected during the two writes, without an extra scan.
    """
    passed_zone = lake.passed(API)
    quarantine = lake.quarantine(API)
    write_passed = passed_zone.append if keep_earlier else passed_zone.overwrite
    write_failed = quarantine.append if keep_earlier else quarantine.overwrite
    passed_metrics, failed_metrics = side_by_side(
        lake.spark,
        [
            lambda: write_passed(PROVIDER_RULES.passing(staged_df), run),
            lambda: write_failed(
                select_quarantine_rows(staged_df),
                run,
                *PROVIDER_RULES.violation_counts(),
            ),
        ],
    )
    result = CheckResult(
        passed_metrics["rows"] + failed_metrics["rows"], passed_metrics["rows"]
    )
    counts = {"records_processed": result.processed, "records_passed": result.passed}
    counts |= {name: failed_metrics[name] for name in audit.VIOLATION_COUNTS}
    audit_df = create_small_dataframe(
        lake.spark, [counts], ", ".join(f"{name} bigint" for name in counts)
    )
    audit.record(lake, audit_df, QUALITY_JOB, run)
    log.info(
        "Run %s: %d of %d API records passed.", run.id, result.passed, result.processed
    )
    return result


def curate(lake: Lake, run: Run) -> int:
    """Upsert the run's passed rows into the provider table, creating it if needed. Return the table's row count."""
    table = lake.table(PROVIDERS)
    table.merge(with_record_id(lake.passed(API).read(run)), once=(CURATE_JOB, run.id))
    count = table.count()
    log.info("Run %s left %d rows in %s.", run.id, count, PROVIDERS.name)
    return count


def run_api_chain(
    lake: Lake,
    run: Run | None = None,
    df: DataFrame | None = None,
    gate: bool = True,
    keep_earlier: bool = False,
) -> int:
    """Stage, validate and curate one run's data, and return the provider table's row count.

    If `gate` is set and the pass rate is below the threshold, this raises `QualityGateError` instead of curating.
    Rerunning with the same run id skips completed steps and runs the rest.
    """
    run = lake.begin(run)
    stage(lake, run, df)
    result = check(lake, run, lake.staged(API).read(run), keep_earlier)
    if gate:
        result.enforce_gate()
    return curate(lake, run)


def checked_rows(lake: Lake) -> DataFrame:
    """Union the passed and quarantine zones, with quality flags on every row."""
    passed_df = (
        lake.passed(API)
        .read()
        .selectExpr(
            *RECORD_COLUMNS,
            *(f"0 AS {flag}" for flag in PROVIDER_RULES.flags),
            "1 AS quality_pass",
        )
    )
    return passed_df.unionByName(
        lake.quarantine(API).read().drop("run_id").withColumn("quality_pass", F.lit(0))
    )


def zone_counts_by_year(lake: Lake, **extra_dfs: DataFrame) -> DataFrame:
    """Count rows per year in each zone, the provider table and each of `extra_dfs`."""
    datasets = {
        "staged_rows": lake.staged(API),
        "passed_rows": lake.passed(API),
        "failed_rows": lake.quarantine(API),
        "curated_rows": lake.table(PROVIDERS),
    }
    empty_df = create_small_dataframe(lake.spark, [], "year int")
    dfs = {
        name: dataset.read() if dataset.exists() else empty_df
        for name, dataset in datasets.items()
    }
    counts_df = count_frames_by_key("year", dfs | extra_dfs)
    # Reading the table shuffles all of its batches, which may need more partitions than the caller's session uses.
    sized_df = with_sized_shuffles(counts_df, sized_like=dfs["curated_rows"])
    return (
        counts_df
        if sized_df is counts_df
        else rebind_to_session(lake.spark, materialize(sized_df, "zone-counts"))
    )
