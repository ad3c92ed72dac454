"""Zones: plain Parquet directories that store data between pipeline stages."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarn.functions.sql_text import quoted
from tarn.operators.columns import rebind_to_session
from tarn.operators.sizes import estimated_bytes
from tarn.session import clone_session
from tarn.storage.files import Files
from tarn.storage.work import get_compression_codec, write_parquet

RECEIPT = "_receipt"

# Rows are about ten times larger in memory than on disk, and the next stage sorts all rows within a task.
MAX_SPLIT_BYTES = 32 << 20


@dataclass(frozen=True)
class Run:
    """A single pipeline run. Restarting with the same ID resumes it.

    If `since` is set, the run is incremental and reads only the raw files written after that time.
    """

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    since: datetime | None = None

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.id):
            raise ValueError(
                f"A run id names a folder; use letters, digits, '_', '.' and '-', not {self.id!r}."
            )


class Zone:
    """A Parquet dataset partitioned as `<path>/<id_column>=<run>/<partition>=<value>/`.

    A run is committed once it has a commit marker (`RECEIPT`), a small file written last that stores the schema and
    counts. Writes are idempotent: a retry overwrites uncommitted output and skips a committed run, so restarts and
    replayed micro-batches neither lose nor duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: tuple[str, ...] = (),
        id_column: str = "run_id",
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.id_column = id_column
        self._files = Files(spark)
        self._codec = get_compression_codec(spark)

    def append(
        self, rows: DataFrame, run: Run, *metrics: Column, sort_by: Sequence[str] = ()
    ) -> dict:
        """Append the run's rows and return the `metrics`, plus the row count under 'rows'."""
        if (counts := self.counts(run)) is None:
            rows = rows.drop(self.id_column)
            counts = write_parquet(
                rows,
                self.folder(run.id),
                self.partition_by,
                sort_by,
                metrics,
                self._codec,
            )
            self._sign(run, rows, counts)
        return counts

    def overwrite(self, rows: DataFrame, run: Run, *metrics: Column) -> dict:
        """Like `append`, but delete the data of all other runs."""
        if (counts := self.counts(run)) is None:
            run_df = rows.withColumn(self.id_column, F.lit(run.id))
            counts = write_parquet(
                run_df,
                self.path,
                (self.id_column, *self.partition_by),
                (),
                metrics,
                self._codec,
            )
            self._sign(run, rows.drop(self.id_column), counts)
        return counts

    def counts(self, run: Run) -> dict | None:
        """Return the run's write metrics, or None if it is not committed."""
        marker = self._receipts(run.id).get(run.id)
        return (
            marker
            and self._files.read_json(f"{self.folder(run.id)}/{marker}")["counts"]
        )

    def exists(self) -> bool:
        return bool(self.run_ids())

    def run_ids(self) -> list[str]:
        """Return the IDs of all committed runs."""
        return list(self._receipts("*"))

    def folder(self, run_id: str) -> str:
        return f"{self.path}/{self.id_column}={run_id}"

    def read(self, run: Run | None = None) -> DataFrame:
        """Read one run or all runs, merging their schemas and including the run ID column."""
        markers = self._receipts(run.id if run else "*")
        schema = self._schema(markers)

        def scan(spark: SparkSession) -> DataFrame:
            return (
                spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*map(self.folder, markers))
            )

        df = scan(self.spark)
        split_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        if min(split_bytes, estimated_bytes(df)) > MAX_SPLIT_BYTES:
            scan_session = clone_session(
                self.spark, {"spark.sql.files.maxPartitionBytes": MAX_SPLIT_BYTES}
            )
            df = rebind_to_session(self.spark, scan(scan_session))
        return df.selectExpr(*map(quoted, schema.names))

    def schema(self) -> StructType:
        """Return the schema that `read` produces, without listing any data files."""
        return self._schema(self._receipts("*"))

    def _schema(self, markers: dict[str, str]) -> StructType:
        if not markers:
            raise FileNotFoundError(
                f"{self.path} holds no finished run of those asked for."
            )
        fields: dict[str, StructField] = {}
        for marker, run_id in sorted(
            {marker: run_id for run_id, marker in markers.items()}.items()
        ):
            for struct_field in StructType.fromJson(
                self._files.read_json(f"{self.folder(run_id)}/{marker}")["schema"]
            ):
                fields.setdefault(struct_field.name.lower(), struct_field)
        return StructType([*fields.values(), StructField(self.id_column, StringType())])

    def _receipts(self, run_pattern: str) -> dict[str, str]:
        marker_paths = self._files.glob(
            self.path, f"{self.id_column}={run_pattern}/{RECEIPT}*"
        )
        return dict(
            path.removeprefix(f"{self.id_column}=").split("/") for path in marker_paths
        )

    def _sign(self, run: Run, rows: DataFrame, counts: dict) -> None:
        # The marker's name includes a schema hash, so readers open one marker per schema instead of one per run.
        schema = rows.schema.toNullable()
        marker = f"{RECEIPT}-{len(schema):05d}-{hashlib.sha256(schema.json().encode()).hexdigest()[:16]}.json"
        self._files.write_json(
            f"{self.folder(run.id)}/{marker}",
            {"counts": counts, "schema": schema.jsonValue()},
        )
