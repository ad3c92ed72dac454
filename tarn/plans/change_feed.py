"""Source table replication using a full load followed by change data capture (CDC).

Every row stores the log position of its last change, and a deleted key is kept as a hidden tombstone
with its position. Late, duplicate and out-of-order changes are therefore safe to apply.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.sql_text import column
from tarn.operators.columns import union_by_name
from tarn.operators.sequence import with_previous
from tarn.storage.lake import Lake
from tarn.storage.table import TableSpec, VersionedTable

MODES = ("full-load", "cdc", "full-load-and-cdc")


def replica_table(lake: Lake, name: str, *key: str) -> VersionedTable:
    """Return the replica table `name` with primary key `key`."""
    return lake.table(
        TableSpec(name, key, order_by=("last_change_seq",), visible="NOT is_deleted")
    )


def snapshot_to_replica_rows(
    snapshot: DataFrame, change_seq: int | None = None
) -> DataFrame:
    """Convert a full load to replica rows. Changes before its log position `change_seq` can't overwrite them."""
    return snapshot.withColumns(
        {
            "last_change_seq": F.lit(change_seq).cast("bigint"),
            "is_deleted": F.lit(False),
        }
    )


def changes_to_replica_rows(changes: DataFrame) -> DataFrame:
    """Convert CDC events to replica rows. Op 'D' deletes the key, and any other op upserts the whole row."""
    flagged = changes.withColumns(
        {
            "last_change_seq": F.col("change_seq"),
            "is_deleted": F.col("op").eqNullSafe("D"),
        }
    )
    return flagged.drop("change_seq", "op", "committed_at")


def replicate(
    replica: VersionedTable,
    snapshot: DataFrame | None,
    changes: DataFrame | None,
    mode: str = "full-load-and-cdc",
) -> None:
    """Write the full load, merge the changes, or both, depending on `mode`."""
    if mode not in MODES:
        raise ValueError(f"Unknown replication mode {mode!r}; choose from {MODES}.")
    if mode != "cdc":
        replica.overwrite(snapshot_to_replica_rows(snapshot))
    if mode != "full-load":
        replica.merge(changes_to_replica_rows(changes))


def backfill(
    replica: VersionedTable,
    snapshot: DataFrame,
    changes: DataFrame,
    loaded_at: datetime,
) -> None:
    """Commit the full load at `loaded_at` and each change batch at its `landed_at`, to support time travel reads."""
    initial_load = snapshot_to_replica_rows(snapshot).withColumn(
        "landed_at", F.lit(loaded_at)
    )
    replica.merge_loads(
        initial_load.unionByName(changes_to_replica_rows(changes)), "landed_at"
    )


def read_live_rows(replica: VersionedTable, as_of: datetime | None = None) -> DataFrame:
    """Read the replica's non-deleted rows with their `last_change_seq`, at the latest version or at time `as_of`."""
    return (replica.as_of(as_of) if as_of else replica.read()).drop(
        "is_deleted", "landed_at"
    )


def build_row_history(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history of the source rows, with `change_seq`, `valid_from` and `valid_to` per version.

    Full load versions have a null `valid_from` and current versions a null `valid_to`. A delete only closes the
    previous version, and a no-op change creates no new one. This history uses source commit time,
    whereas `backfill` uses the time that changes arrived at the replica.
    """
    state = F.when(
        ~F.col("op").eqNullSafe("D"), F.struct(*map(column, snapshot.columns))
    ).alias("_state")
    events = (
        union_by_name([snapshot, changes])
        .select(key, state, "change_seq", "committed_at")
        .distinct()
    )
    transitions = with_previous(events, [key], ["change_seq"], ["_state"]).filter(
        "NOT _state <=> previous._state"
    )
    # Order newest first with the full load last, so a version's `valid_to` is the preceding row's commit time.
    newest_first = transitions.drop("previous").selectExpr(
        "*", "change_seq IS NULL AS _is_load", "~change_seq AS _countdown"
    )
    versions = with_previous(
        newest_first, [key], ["_is_load", "_countdown"], ["committed_at"]
    )
    return versions.filter("_state IS NOT NULL").selectExpr(
        "_state.*",
        "change_seq",
        "committed_at AS valid_from",
        "previous.committed_at AS valid_to",
    )
