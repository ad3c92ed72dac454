"""End-to-end orchestration: both pipelines in parallel, and the daily run that lands the API pages first."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.columns import create_small_dataframe
from tarn.plans.api_chain import run_api_chain
from tarn.plans.db_chain import REPLICATED, run_db_chain
from tarn.session import side_by_side
from tarn.sources.api_pages import land_pages
from tarn.sources.providers import API, PROVIDERS
from tarn.sources.replica import DATABASE
from tarn.storage.lake import Lake, Source
from tarn.storage.table import TableSpec
from tarn.storage.zone import Run

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChainResult:
    """The result of one source's pipeline: this run's row count per zone, and the curated table's total."""

    source: str
    error: str | None
    rows: dict[str, int]

    @property
    def status(self) -> str:
        return "success" if self.error is None else "failed"


def run_both_chains(
    lake: Lake, run: Run | None = None, records: DataFrame | None = None
) -> list[ChainResult]:
    """Run the API and database pipelines on the raw zone in parallel.

    A failing stage stops only its own pipeline, and the error is reported in the result rather than raised.
    Pass `records` to use already parsed records instead of reading the database's raw files.
    """
    run = lake.begin(run)

    def run_api() -> int:
        return run_api_chain(lake, run)

    def run_db() -> int:
        return sum(run_db_chain(lake, run, records).table_rows.values())

    chains = ((API, PROVIDERS, run_api), (DATABASE, REPLICATED, run_db))
    return side_by_side(
        lake.spark, [partial(_try_run_chain, lake, run, *chain) for chain in chains]
    )


def _try_run_chain(
    lake: Lake, run: Run, source: Source, spec: TableSpec, chain: Callable[[], int]
) -> ChainResult:
    try:
        curated_count, error = chain(), None
    except Exception as exc:
        log.error("The %s chain of run %s failed: %s", source.name, run.id, exc)
        table = lake.table(spec)
        curated_count, error = table.count() if table.exists() else 0, str(exc)
    rejected_count, staged_count, passed_count, failed_count = (
        (get_zone(source).counts(run) or {"rows": 0})["rows"]
        for get_zone in (lake.rejected, lake.staged, lake.passed, lake.quarantine)
    )
    row_counts = {
        "raw": staged_count + rejected_count,
        "staged": staged_count,
        "passed": passed_count,
        "failed": failed_count,
        "curated": curated_count,
    }
    return ChainResult(source.name, error, row_counts)


def run_daily(
    lake: Lake,
    pages_df: DataFrame,
    run: Run | None = None,
    records: DataFrame | None = None,
) -> list[ChainResult]:
    """Land the API pages in the raw zone, then run both pipelines. If landing raises, nothing is processed."""
    land_pages(pages_df, lake.raw(API))
    return run_both_chains(lake, run, records)


def build_status_report(lake: Lake, results: list[ChainResult]) -> DataFrame:
    """Return one status row per pipeline, with a flag for whether all pipelines succeeded."""
    rows = [
        {
            "source": result.source,
            "status": result.status,
            **{f"{zone}_rows": count for zone, count in result.rows.items()},
        }
        for result in results
    ]
    schema = "source string, status string, staged_rows bigint, passed_rows bigint, curated_rows bigint"
    all_succeeded = all(result.error is None for result in results)
    return create_small_dataframe(lake.spark, rows, schema).withColumn(
        "all_succeeded", F.lit(all_succeeded)
    )


def build_zone_report(lake: Lake, results: list[ChainResult]) -> DataFrame:
    """Return one row per pipeline and zone, with its row count and the pipeline's status."""
    rows = [
        {
            "source": result.source,
            "zone_name": zone,
            "row_count": count,
            "status": result.status,
        }
        for result in results
        for zone, count in result.rows.items()
    ]
    return create_small_dataframe(
        lake.spark,
        rows,
        "source string, zone_name string, row_count bigint, status string",
    )
