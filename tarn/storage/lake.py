"""Directory layout of a data lake under its storage root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tarn.functions.keys import register_sql_functions
from tarn.functions.sql_text import sanitize_table_name, literal, quoted
from tarn.functions.times import utc
from tarn.session import clone_session
from tarn.storage.catalog import SESSION_CATALOG
from tarn.storage.files import Files
from tarn.storage.table import SPEC_FILE, TableSpec, VersionedTable
from tarn.storage.work import new_work_path
from tarn.storage.zone import Run, Zone


@dataclass(frozen=True)
class Source:
    """A data source, defined by its directory name and the partition columns of its zones."""

    name: str
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Lake:
    """A storage root and the catalog database in which its tables and views are published."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in a new work directory."""
        root = new_work_path(spark, "lake")
        return cls(spark, root, sanitize_table_name(root.rsplit("/", 1)[1]))

    def __post_init__(self):
        location = literal(Files(self.spark).qualified(f"{self.root}/catalog"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {SESSION_CATALOG}.{quoted(self.database)} LOCATION {location}"
        )

    def name(self, relation: str) -> str:
        """Return the fully qualified name of a table or view."""
        return f"{SESSION_CATALOG}.{quoted(self.database)}.{quoted(relation)}"

    def sql_session(self) -> SparkSession:
        """Create an isolated session that defaults to the lake's database and has `extract_year` registered."""
        session = clone_session(self.spark)
        session.catalog.setCurrentCatalog(SESSION_CATALOG)
        session.catalog.setCurrentDatabase(self.database)
        register_sql_functions(session)
        return session

    def raw(self, source: Source) -> str:
        """Return the landing directory for a source's raw files."""
        return f"{self.root}/raw/{source.name}"

    def raw_paths(self, source: Source) -> list[str]:
        """Return the landing directory as a list of input paths, or an empty list if it doesn't exist yet."""
        return Files(self.spark).existing(self.raw(source))

    def staged(self, source: Source) -> Zone:
        """Return the zone for parsed rows with their key and ingestion timestamp."""
        return self._zone(f"staged/{source.name}", source)

    def rejected(self, source: Source) -> Zone:
        """Return the zone for raw records and files that couldn't be staged."""
        return self._zone(f"rejected/{source.name}", source)

    def passed(self, source: Source) -> Zone:
        """Return the zone for staged rows that passed the data quality checks."""
        return self._zone(f"quality-checks/{source.name}/passed", source)

    def quarantine(self, source: Source) -> Zone:
        """Return the zone for staged rows that failed a data quality check."""
        return self._zone(f"quality-checks/{source.name}/failed", source)

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return the curated table for `spec`."""
        return VersionedTable(
            self.spark, f"{self.root}/curated/{spec.name}", spec, self.name
        )

    def tables(self) -> list[VersionedTable]:
        """List all curated tables with at least one commit, regardless of which job wrote them."""
        files = Files(self.spark)
        curated_dir = f"{self.root}/curated"
        stored_specs = (
            files.read_json(f"{curated_dir}/{path}")
            for path in files.glob(curated_dir, f"*/{SPEC_FILE}")
        )
        return [
            table
            for table in map(self.table, map(TableSpec.from_json, stored_specs))
            if table.exists()
        ]

    def begin(self, run: Run | None = None) -> Run:
        """Register a run. If its ID is already registered, return the stored run."""
        run = run or Run()
        files = Files(self.spark)
        path = f"{self.root}/runs/{run.id}.json"
        if files.exists(path):
            return Run(
                run.id,
                **{
                    name: timestamp and utc(timestamp)
                    for name, timestamp in files.read_json(path).items()
                },
            )
        files.write_json(
            path,
            {"at": run.at.isoformat(), "since": run.since and run.since.isoformat()},
        )
        return run

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job}"

    def _zone(self, relative_path: str, source: Source) -> Zone:
        return Zone(self.spark, f"{self.root}/{relative_path}", source.partition_by)
