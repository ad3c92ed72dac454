"""Micro-batch processing of newly arrived files.

After a crash, Spark replays the uncommitted batch with the same batch ID. Each batch is therefore passed to
the job as a `Run` identified by the query ID and batch ID, and zones, tables and the audit trail all skip
runs that they have already committed. This gives exactly-once semantics without a watermark, so late rows
are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarn.storage.lake import Lake
from tarn.storage.zone import Run

# By default Spark ignores a file that is a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream unprocessed files from `path`, splitting any backlog into size-limited micro-batches."""
    options = {"maxBytesPerTrigger": max_batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS}
    return spark.readStream.options(**options).load(path, file_format, schema)


def for_each_batch(
    lake: Lake,
    job: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, Run], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch, triggered every `interval` or else by `availableNow`."""

    def process(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, lake.begin(Run(f"{query_id}-{batch_id}")))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process)
        .trigger(**trigger)
        .start(checkpointLocation=lake.checkpoint(job))
    )
