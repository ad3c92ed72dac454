"""Keyed tables on plain Parquet: an append-only history with commit timestamps, and a view over it.

Spark's built-in Parquet tables support neither `MERGE` nor time travel. Here a merge appends its batch to the
history, so write cost scales with the batch size, and the table is a query that reduces the history to one row
per key (merge-on-read). Python and SQL readers run the same query. Three objects are registered in the catalog:

    <name>            the current rows
    <name>_as_of(t)   the rows as of a timestamp
    <name>_history    all rows ever merged, stored as history_epoch=<time>/history_batch=<id>/<partition>=<value>/

Rewriting a table starts a new epoch of its history, and the view is then switched to it. Earlier epochs are
retained for time travel. Concurrent merges are safe, but none may run while the table is being rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarn.functions.sql_text import sanitize_table_name, column, quoted
from tarn.functions.times import to_micros
from tarn.operators.columns import create_small_dataframe, run_sql_on, union_by_name
from tarn.operators.merge import latest_per_key, row_number_sql, upsert_sql
from tarn.operators.sizes import with_sized_shuffles
from tarn.storage.catalog import (
    add_partitions,
    define_table,
    define_table_function,
    define_view,
)
from tarn.storage.files import Files, parse_partition_values
from tarn.storage.zone import RECEIPT, Run, Zone

Transform = Callable[[DataFrame], DataFrame]

EPOCH = "history_epoch"
BATCH = "history_batch"
COMMIT_TIME = "history_time"
SPEC_FILE = "_table.json"

# Snapshot batches start an epoch with one row per key. Compaction preserves the rows; a rewrite may change them.
_FOLDED, _REWRITTEN = _SNAPSHOTS = ("folded", "rewritten")


@dataclass(frozen=True)
class TableSpec:
    """A table's key, merge rules and storage layout.

    For each key, the row with the greatest `order_by` value is kept. Columns in `combine` instead apply the given
    SQL aggregate to all of the key's rows. Both must be independent of batch order, to allow late-arriving rows and
    concurrent merges. Rows failing `visible`, such as tombstones, take part in merges but are hidden from readers.

    Files are sorted by `sort_by`, which enables data skipping for filters on those columns. With
    `few_partitions` (e.g. years), each task writes a file to every partition, which avoids a full shuffle.
    """

    name: str
    key: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    combine: Mapping[str, str] = field(default_factory=dict)
    visible: str = "TRUE"
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    few_partitions: bool = False

    @staticmethod
    def from_json(data: dict) -> TableSpec:
        """Deserialize the spec stored in a table's directory."""
        return TableSpec(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in data.items()
            }
        )

    def reduce(self, rows: DataFrame) -> DataFrame:
        """Deduplicate or aggregate `rows` to one row per key."""
        if not self.combine:
            return latest_per_key(rows, self.key, self.order_by)
        return run_sql_on(
            rows, lambda table: self.reduce_sql(rows, f"SELECT * FROM {table}")
        )

    def reduce_sql(self, template: DataFrame, query: str) -> str:
        """Build SQL that reduces `query`, which has the columns of `template`, to one row per key."""
        if not self.combine:
            ranked_sql = f"SELECT *, {row_number_sql(template, self.key, self.order_by)} AS _place FROM ({query})"
            return f"SELECT * EXCEPT (_place) FROM ({ranked_sql}) WHERE _place = 1"
        ordered_cols = dict.fromkeys([*self.order_by, *template.columns])
        value_cols = [
            col
            for col in ordered_cols
            if col not in self.key and col not in self.combine
        ]
        aggs = {
            col: f"max(struct({', '.join(map(quoted, value_cols))})).{quoted(col)}"
            for col in value_cols
        }
        aggs |= {
            col: f"{aggregate}({quoted(col)})"
            for col, aggregate in self.combine.items()
        }
        # Without the cast, decimal precision would widen with every sum.
        exprs = (
            f"CAST({aggs.get(col, quoted(col))} AS {dtype}) AS {quoted(col)}"
            for col, dtype in template.dtypes
        )
        return f"SELECT {', '.join(exprs)} FROM ({query}) GROUP BY {', '.join(map(quoted, self.key))}"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Epoch(NamedTuple):
    """A segment of a table's history: its start time in microseconds and its committed batch IDs."""

    start: int
    batches: list[str]

    @property
    def has_snapshot(self) -> bool:
        return not set(_SNAPSHOTS).isdisjoint(self.batches)

    @property
    def merges(self) -> int:
        return len(self.batches) - self.has_snapshot


class VersionedTable:
    """A versioned table at `path`. `sql_name` returns the fully qualified name of a table, view or function."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        sql_name: Callable[[str], str],
    ):
        self.spark = spark
        self.spec = spec
        self._files = Files(spark)
        self.path = self._files.qualified(path)
        self._view, self._table, self._function = (
            sql_name(spec.name + sfx) for sfx in ("", "_history", "_as_of")
        )
        self._layout = (spec.partition_by,) if spec.partition_by else ()

    def exists(self) -> bool:
        return bool(self.newest_epoch().batches)

    def epochs(self) -> Iterator[Epoch]:
        """Iterate over epochs with at least one commit, newest first. Each epoch's batches are listed lazily."""
        starts = (
            int(parse_partition_values(folder)[EPOCH])
            for folder in self._files.glob(self.path, f"{EPOCH}=*")
        )
        all_epochs = (
            Epoch(start, self._zone(start).run_ids())
            for start in sorted(starts, reverse=True)
        )
        return (epoch for epoch in all_epochs if epoch.batches)

    def newest_epoch(self) -> Epoch:
        return next(self.epochs(), Epoch(0, []))

    def history(self) -> DataFrame:
        """Return all rows in the latest epoch, including `history_time` and `history_batch`."""
        return self._zone(self.newest_epoch().start).read()

    def commits(self) -> DataFrame:
        """Return the history since the last rewrite, with the original merged rows in place of compacted snapshots."""
        epoch_dfs = []
        for start, batches in self.epochs():
            epoch_dfs.append(self._zone(start).read().filter(F.col(BATCH) != _FOLDED))
            if _FOLDED not in batches:
                return union_by_name(epoch_dfs)
        raise FileNotFoundError(f"{self.path} doesn't hold the table's first commits.")

    def read(self, narrow: Transform = _identity) -> DataFrame:
        """Return the current rows.

        `narrow` filters the history before it is reduced, so the filter is pushed down to the scan. It must keep
        every row for the keys that the caller needs.
        """
        return self._reduced(self.newest_epoch(), narrow).filter(self.spec.visible)

    def as_of(self, timestamp: datetime, narrow: Transform = _identity) -> DataFrame:
        """Return the rows as of `timestamp`. The result is empty before the first commit."""
        epoch = next(
            (
                epoch
                for epoch in self.epochs()
                if epoch.start <= max(0, to_micros(timestamp))
            ),
            None,
        )
        if epoch is None:
            return self.read().limit(0)
        is_committed = F.col(COMMIT_TIME) <= F.lit(timestamp)
        return self._reduced(
            epoch, lambda rows: narrow(rows.filter(is_committed))
        ).filter(self.spec.visible)

    def count(self) -> int:
        """Count the current rows. Only the key columns are read unless the spec has a visibility filter."""
        if self.spec.key and self.spec.visible == "TRUE":
            return self.history().select(*map(quoted, self.spec.key)).distinct().count()
        return self.read().count()

    def merge(
        self,
        rows: DataFrame,
        once: tuple[str, str] | None = None,
        is_reduced: bool = False,
    ) -> int | None:
        """Upsert `rows` in one commit and return the number of distinct keys written.

        `once` is an idempotency key: (writer name, batch ID). If that batch is already committed, no rows are written
        and None is returned, so retries are safe. Set `is_reduced` to skip a shuffle if keys are already unique.
        """
        batch_id = (
            f"{sanitize_table_name(once[0])}-{once[1]}" if once else uuid.uuid4().hex
        )
        return self._append(
            rows if is_reduced else self.spec.reduce(rows), F.lit(_now()), batch_id
        )

    def merge_loads(self, rows: DataFrame, load_time_col: str) -> None:
        """Upsert `rows` in a single write, treating each distinct `load_time_col` value as a commit at that time.

        Within an epoch, `as_of` and `undo` depend only on that timestamp, not on the order the loads were merged in.
        """
        self._append(rows, column(load_time_col), uuid.uuid4().hex)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which must have one row per key."""
        self._start_epoch(self.newest_epoch(), rows, _REWRITTEN)

    def rewrite(self, transform: Transform) -> None:
        """Rewrite all rows, including hidden ones, with `transform`, e.g. to delete rows or rename or cast columns."""
        epoch = self.newest_epoch()
        self._start_epoch(epoch, transform(self._reduced(epoch)), _REWRITTEN)

    def fold(self) -> None:
        """Compact the history into a snapshot, so that readers only need to apply later batches."""
        if (epoch := self.newest_epoch()).merges:
            self._start_epoch(epoch, self._reduced(epoch), _FOLDED)

    def delete_where(self, condition: Column) -> None:
        """Delete the rows matching `condition`. Nothing is written if no rows match."""
        if not self.read().filter(condition).isEmpty():
            self.rewrite(lambda rows: rows.filter(~condition.eqNullSafe(True)))

    def undo(self, start: datetime, end: datetime) -> None:
        """Roll back the commits in [`start`, `end`). Time travel to before the rollback still includes them."""
        if any(
            _REWRITTEN in epoch.batches and epoch.start >= to_micros(start)
            for epoch in self.epochs()
        ):
            raise ValueError(
                "The table was rewritten after that period began; merge corrected rows instead."
            )
        epoch = self.newest_epoch()
        commits_df = self.commits()
        in_range = (F.col(COMMIT_TIME) >= F.lit(start)) & (
            F.col(COMMIT_TIME) < F.lit(end)
        )
        if not commits_df.filter(in_range).isEmpty():
            self._start_epoch(epoch, commits_df.filter(~in_range), "repair")

    def publish(self) -> None:
        """Sync the catalog objects with all stored batches. This is enough to register the table in a new catalog."""
        latest_epoch, *_ = epochs = list(self.epochs())
        schema = self._zone(latest_epoch.start).schema().add(EPOCH, "long")
        template = create_small_dataframe(self.spark, [], schema).drop(
            EPOCH, BATCH, COMMIT_TIME
        )
        define_table(
            self.spark, self._table, schema, (EPOCH, BATCH, *self._layout), self.path
        )
        for epoch in epochs:
            self._register(epoch)

        def build_read_sql(condition: str, epoch: Epoch | None = None) -> str:
            history = f"(SELECT * FROM {self._table} WHERE {condition})"
            return f"SELECT * FROM ({self._query(template, history, epoch)}) WHERE {self.spec.visible}"

        epoch_candidates = ", ".join(
            f"IF(unix_micros(_instant) >= {start}, {start}, 0)" for start, _ in epochs
        )
        as_of_sql = build_read_sql(
            f"{EPOCH} = greatest(0, {epoch_candidates}) AND {COMMIT_TIME} <= _instant"
        )
        define_table_function(
            self.spark, self._function, "_instant TIMESTAMP", template.schema, as_of_sql
        )
        define_view(
            self.spark,
            self._view,
            build_read_sql(f"{EPOCH} = {latest_epoch.start}", latest_epoch),
        )

    def _zone(self, epoch_start: int) -> Zone:
        return Zone(
            self.spark, f"{self.path}/{EPOCH}={epoch_start}", self._layout, BATCH
        )

    def _query(self, template: DataFrame, history: str, epoch: Epoch | None) -> str:
        """Build SQL that reduces the relation `history` to one row per key, with the columns of `template`."""
        base_sql = f"SELECT {', '.join(map(quoted, template.columns))} FROM {history}"
        if not (epoch and epoch.has_snapshot):
            return (
                self.spec.reduce_sql(template, base_sql) if self.spec.key else base_sql
            )
        snapshot = f"{base_sql} WHERE {BATCH} IN {_SNAPSHOTS}"
        delta = f"{base_sql} WHERE {BATCH} NOT IN {_SNAPSHOTS}"
        reduce = partial(self.spec.reduce_sql, template)
        return (
            upsert_sql(snapshot, delta, self.spec.key, reduce)
            if epoch.merges
            else snapshot
        )

    def _reduced(self, epoch: Epoch, narrow: Transform = _identity) -> DataFrame:
        history = self._zone(epoch.start).read()
        return run_sql_on(
            narrow(history),
            lambda table: self._query(history.drop(BATCH, COMMIT_TIME), table, epoch),
        )

    def _append(
        self, rows: DataFrame, commit_time: Column, batch_id: str
    ) -> int | None:
        if self._files.glob(self.path, f"{EPOCH}=*/{BATCH}={batch_id}/{RECEIPT}*"):
            self.publish()
            return None
        epoch = self.newest_epoch()
        _check_schema_compatibility(
            rows.schema,
            self._zone(epoch.start).schema() if epoch.batches else rows.schema,
        )
        row_count = self._write(
            rows.withColumn(COMMIT_TIME, commit_time), epoch.start, batch_id
        )
        view_cols = (
            self.spark.table(self._view).columns
            if self.spark.catalog.tableExists(self._view)
            else []
        )
        if epoch.merges and set(rows.columns) <= set(view_cols):
            self._register(self.newest_epoch())
        else:
            self.publish()
        return row_count

    def _start_epoch(
        self, previous_epoch: Epoch, rows: DataFrame, batch_id: str
    ) -> None:
        start = _now()
        timestamped_df = (
            rows.withColumn(COMMIT_TIME, F.lit(start))
            if batch_id in _SNAPSHOTS
            else rows
        )
        self._write(timestamped_df, to_micros(start), batch_id)
        self.publish()
        if conflicts := set(self._zone(previous_epoch.start).run_ids()) - set(
            previous_epoch.batches
        ):
            raise RuntimeError(
                f"{conflicts} were merged while {self.spec.name} was rewritten; merge their rows again."
            )

    def _write(self, rows: DataFrame, epoch_start: int, batch_id: str) -> int:
        if not self._files.exists(f"{self.path}/{SPEC_FILE}"):
            self._files.write_json(f"{self.path}/{SPEC_FILE}", asdict(self.spec))
        # Rebalance so that each partition gets a few large files instead of a small file from every task.
        df = (
            rows.hint("rebalance", *self._layout)
            if self._layout and not self.spec.few_partitions
            else rows
        )
        return self._zone(epoch_start).append(
            with_sized_shuffles(df), Run(batch_id), sort_by=self.spec.sort_by
        )["rows"]

    def _register(self, epoch: Epoch) -> None:
        """Register partitions for the epoch's batches that are missing from the catalog."""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self._table} PARTITION ({EPOCH} = {epoch.start})"
        ).collect()
        missing_ids = set(epoch.batches) - {
            parse_partition_values(row[0])[BATCH] for row in partitions
        }
        patterns = (
            f"{EPOCH}={epoch.start}/{BATCH}={batch_id}{'/*=*' * len(self._layout)}"
            for batch_id in missing_ids
        )
        folders = [
            folder
            for pattern in patterns
            for folder in self._files.glob(self.path, pattern)
        ]
        add_partitions(self.spark, self._table, self.path, folders)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _check_schema_compatibility(
    incoming_schema: StructType, stored_schema: StructType
) -> None:
    """Reject reserved names and type changes (which need a rewrite). New columns are allowed, and null in old rows."""
    stored_types = {f.name.lower(): f.dataType.simpleString() for f in stored_schema}
    for name, data_type in (
        (f.name.lower(), f.dataType.simpleString()) for f in incoming_schema
    ):
        if name in (EPOCH, BATCH, COMMIT_TIME):
            raise ValueError(f"Rename {name}: the table's history uses that name.")
        if stored_types.get(name, data_type) != data_type:
            raise ValueError(
                f"Column {name} is stored as {stored_types[name]}; rewrite the table first."
            )
