"""Streaming ingestion from the raw zone: each batch of new files runs through its source's full pipeline.

The stream contains only file paths. The files are then read as in a batch run, so each CSV is parsed with its own
header. Spark tracks files by path, so a corrected file must arrive under a new name. A batch includes all files
since the previous one and is never split, so the quality gate evaluates each load as a whole.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.plans import api_chain, db_chain, upload_chain
from tarn.quality.audit import gate_open
from tarn.sources.providers import API, PROVIDERS
from tarn.sources.registry import RegisteredColumn
from tarn.sources.replica import DATABASE, read_records
from tarn.sources.uploads import UPLOADS, read_uploads
from tarn.storage.files import escape_glob
from tarn.storage.lake import Lake, Source
from tarn.storage.zone import Run
from tarn.streaming.batches import UNLIMITED_FILE_AGE_OPTIONS, for_each_batch

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def follow_api_files(
    lake: Lake, every: str | None = None, gate: bool = True
) -> StreamingQuery:
    """Stage, validate and curate new API files. Batches failing the quality gate skip curation but block no others."""

    def run_pipeline(paths: list[str], run: Run) -> None:
        api_chain.stage(lake, run, paths=paths)
        result = api_chain.check(
            lake, run, lake.staged(API).read(run), keep_earlier=True
        )
        if gate and not gate_open(result.processed, result.passed):
            log.error(
                "Batch %s isn't curated: %d of %d rows passed.",
                run.id,
                result.passed,
                result.processed,
            )
        else:
            lake.table(PROVIDERS).merge(
                lake.passed(API).read(run), once=("follow-api", run.id)
            )

    return _start_file_stream(lake, API, run_pipeline, every)


def follow_database_files(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Stage, audit and curate newly replicated files."""

    def run_pipeline(paths: list[str], run: Run) -> None:
        db_chain.stage(lake, run, read_records(lake.spark, paths))
        db_chain.check(lake, run)
        passed_df = lake.passed(DATABASE).read(run)
        lake.table(db_chain.REPLICATED).merge(
            passed_df, once=("follow-database", run.id)
        )
        db_chain.publish_tables(lake, passed_df)

    return _start_file_stream(lake, DATABASE, run_pipeline, every)


def follow_uploads(
    lake: Lake,
    every: str | None = None,
    registered: Sequence[RegisteredColumn] = upload_chain.REFERRALS.columns,
) -> StreamingQuery:
    """Validate new uploads against the `registered` columns, then stage and curate the accepted files."""

    def run_pipeline(paths: list[str], run: Run) -> None:
        upload_chain.run_upload_chain(
            lake, registered, run, read_uploads(lake.spark, paths)
        )

    return _start_file_stream(lake, UPLOADS, run_pipeline, every)


def _start_file_stream(
    lake: Lake,
    source: Source,
    handler: Callable[[list[str], Run], None],
    every: str | None,
) -> StreamingQuery:
    options = {"recursiveFileLookup": "true", **UNLIMITED_FILE_AGE_OPTIONS}
    paths_df = (
        lake.spark.readStream.options(**options)
        .load(lake.raw(source), "binaryFile", _BINARY_FILE_SCHEMA)
        .select("path")
    )

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        if paths := [escape_glob(row.path) for row in batch_df.collect()]:
            handler(paths, run)

    return for_each_batch(lake, f"raw-{source.name}", paths_df, process_batch, every)
