"""Stream uploaded files into the typed table for their layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.plans import upload_chain
from tarn.sources.registry import Layout, RegisteredColumn
from tarn.storage.lake import Lake
from tarn.storage.zone import Run
from tarn.streaming.batches import for_each_batch


def ingest_files(
    lake: Lake,
    files: DataFrame,
    every: str | None = None,
    registered: Sequence[RegisteredColumn] = upload_chain.REFERRALS.columns,
    layout: Layout = upload_chain.REFERRALS,
) -> StreamingQuery:
    """Validate, stage and curate each batch of `files`. Late-arriving files don't overwrite rows from newer ones."""

    def ingest_batch(batch_df: DataFrame, run: Run) -> None:
        upload_chain.run_upload_chain(lake, registered, run, batch_df, layout)

    return for_each_batch(lake, f"uploads-{layout.table}", files, ingest_batch, every)
