"""Load periodic extracts of a source table by primary key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.times import utc_date
from tarn.operators.lookup import join_lookup
from tarn.operators.merge import diff_snapshots
from tarn.storage.table import TableSpec, VersionedTable
from tarn.storage.work import materialize

INVOICES = TableSpec("invoices", key=("invoice_id",), order_by=("extracted_at",))

# Partition by month and sort by day, so date-range reads can skip other data without daily partitions.
INVOICES_BY_DATE = TableSpec(
    "invoices_by_event_date",
    key=("invoice_id",),
    order_by=("extracted_at",),
    partition_by="event_month",
    sort_by=("event_date",),
)


def load_increments(table: VersionedTable, extracts_df: DataFrame) -> None:
    """Commit each extract in time order, loading only the rows updated after the watermark.

    The watermark is the maximum `updated_at` loaded so far. It is derived from the stored rows, so it stays
    consistent with them after a crash. If there is no watermark yet, all rows are loaded. Rows that the source
    committed late with an older timestamp are missed: affected tables need the CDC feed.

    An extract's latest row is loaded whenever any of its rows is, so all watermarks come from one
    aggregation and any backlog of extracts loads in a single pass.
    """
    stored_watermark = (
        table.history().agg(F.unix_micros(F.max("updated_at"))).first()[0]
        if table.exists()
        else None
    )
    # This window is unpartitioned, but has only one row per extract.
    preceding_window = Window.orderBy("extracted_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_updated_df = extracts_df.groupBy("extracted_at").agg(
        F.max(F.unix_micros("updated_at")).alias("_newest")
    )
    watermarks_df = max_updated_df.withColumn(
        "_mark",
        F.greatest(
            F.lit(stored_watermark).cast("bigint"),
            F.max("_newest").over(preceding_window),
        ),
    )
    joined_df = join_lookup(
        extracts_df, materialize(watermarks_df, "marks"), ["extracted_at"], "inner"
    )
    incremental_df = joined_df.filter(
        "_mark IS NULL OR unix_micros(updated_at) > _mark"
    ).select(extracts_df.columns)
    table.merge_loads(incremental_df, "extracted_at")


def find_missed_updates(table: VersionedTable, extracts_df: DataFrame) -> DataFrame:
    """Return the keys whose stored row is missing or differs from its latest extract, with both rows.

    These are the changes that the incremental load skipped because they were committed late or had no timestamp.
    """
    (key,) = table.spec.key
    compare_columns = [
        name for name in extracts_df.columns if name not in (key, "extracted_at")
    ]
    diff_df = diff_snapshots(
        table.read(), table.spec.reduce(extracts_df), key, compare_columns
    )
    return diff_df.filter("new IS NOT NULL").selectExpr(
        key,
        "IF(old IS NULL, 'missing', 'stale') AS problem",
        "old AS stored",
        "new AS extracted",
    )


def with_event_date(extracts_df: DataFrame) -> DataFrame:
    """Add `event_date` (the issue date, falling back to the extract date) and `event_month`."""
    dated_df = extracts_df.withColumn(
        "event_date", F.coalesce("issued_on", utc_date("extracted_at"))
    )
    return dated_df.withColumn("event_month", F.trunc("event_date", "month"))


def read_event_dates(
    table: VersionedTable, start_date: date, end_date: date
) -> DataFrame:
    """Read rows with an event date in the inclusive range. On a compacted table, other months are pruned."""
    months_df = table.read().filter(
        F.col("event_month").between(start_date.replace(day=1), end_date)
    )
    return months_df.filter(F.col("event_date").between(start_date, end_date))
