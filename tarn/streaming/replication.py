"""Database replication streams: load CSV records into curated tables and apply CDC feeds to replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.plans.change_feed import changes_to_replica_rows
from tarn.session import side_by_side
from tarn.sources.replica import DATABASE, invalid_records, valid_records
from tarn.storage.lake import Lake
from tarn.storage.table import TableSpec, VersionedTable
from tarn.storage.zone import Run
from tarn.streaming.batches import for_each_batch

# The latest version of each record, with its delivery count and first ingestion time.
DELIVERED_RECORDS = TableSpec(
    "delivered_records",
    key=("source_table", "record_id"),
    order_by=("ingestion_timestamp", "file_path", "record_no"),
    combine={"deliveries": "sum", "first_landed_at": "min"},
    partition_by="source_table",
)


def ingest_records(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert valid records by key, deduplicating across all batches, and append invalid ones to the rejected zone."""
    job = "db-ingest"
    table = lake.table(DELIVERED_RECORDS)

    def ingest_batch(batch_df: DataFrame, run: Run) -> None:
        valid_df = valid_records(batch_df).selectExpr(
            "*", "1L AS deliveries", "ingestion_timestamp AS first_landed_at"
        )
        side_by_side(
            lake.spark,
            [
                lambda: table.merge(valid_df, once=(job, run.id)),
                lambda: lake.rejected(DATABASE).append(invalid_records(batch_df), run),
            ],
        )

    return for_each_batch(lake, job, records, ingest_batch, every)


def apply_changes(
    lake: Lake, replica: VersionedTable, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a CDC feed into a replica. Late changes never overwrite newer ones or restore deleted rows."""
    job = f"changes-{replica.spec.name}"

    def merge_batch(batch_df: DataFrame, run: Run) -> None:
        replica.merge(batch_df, once=(job, run.id))

    return for_each_batch(
        lake, job, changes_to_replica_rows(changes), merge_batch, every
    )
