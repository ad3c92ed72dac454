"""Run a single data lake job. Exits with status 1 if a quality gate or a source pipeline fails."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from inspect import getdoc, getmembers, isfunction, signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarn.analytics import dashboard, kpi
from tarn.analytics import queries as analytics_queries
from tarn.functions.times import utc
from tarn.governance import masking
from tarn.governance import queries as governance_queries
from tarn.plans import (
    api_chain,
    change_feed,
    db_chain,
    extracts,
    flows,
    full_load,
    keyed_tables,
    onboarding,
    table_files,
    upload_chain,
)
from tarn.plans import queries as batch_queries
from tarn.quality import alerts, audit
from tarn.quality import queries as quality_queries
from tarn.session import build_session
from tarn.sources.api_client import fetch_pages
from tarn.sources.api_pages import land_pages
from tarn.sources.jdbc import Database
from tarn.sources.providers import API, PROVIDERS
from tarn.sources.registry import RegisteredColumn, registered_columns
from tarn.sources.replica import DATABASE
from tarn.sources.tables import read_table
from tarn.storage.lake import Lake
from tarn.storage.table import TableSpec
from tarn.storage.zone import Run
from tarn.streaming import monitor, providers, raw_zone, replication, uploads
from tarn.streaming.batches import read_file_stream

log = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (
        batch_queries,
        quality_queries,
        analytics_queries,
        governance_queries,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__
    and name[0] != "_"
    and "data_dir" in signature(function).parameters
}
STREAMS = {
    "api-ingest": providers.stage_rows,
    "api-quality": providers.split_by_quality,
    "api-upsert": providers.upsert_providers,
    "api-totals": providers.refresh_totals,
    "db-ingest": replication.ingest_records,
    "uploads": uploads.ingest_files,
    "quality-monitor": monitor.follow_audit_trail,
}
FOLLOWERS = {
    "api": raw_zone.follow_api_files,
    "db": raw_zone.follow_database_files,
    "uploads": raw_zone.follow_uploads,
}

# Job parameters after `lake` and `run` map to these CLI options, which are required unless they have a default.
OPTIONS = {
    "datasets": {
        "help": "a CSV file of the API's data sets, with the columns dataset_id, year and url"
    },
    "complete_only": {
        "help": "don't land a fetch that broke off",
        "action": "store_true",
    },
    "url": {"help": "the JDBC address of the source database"},
    "properties": {
        "help": "a JSON file of JDBC properties, such as user and password",
        "type": Path,
    },
    "file_format": {"choices": full_load.FORMATS},
    "compression": {"choices": full_load.COMPRESSIONS},
    "config": {
        "help": "a JSON list of tables, each with its name, key and required columns",
        "type": Path,
    },
    "tables": {"help": "a folder of Parquet tables, each as <name>.parquet"},
    "output": {"help": "the folder to write to"},
    "start": {"help": "the first instant to take back", "type": utc},
    "end": {"help": "the first instant to keep again", "type": utc},
    "table": {"help": "the table's name in the lake"},
    "key": {"help": "the columns of its primary key", "nargs": "+"},
    "snapshot": {"help": "the full load, as Parquet"},
    "changes": {
        "help": "the change feed, as Parquet with change_seq, op and the table's columns"
    },
    "extracted": {"help": "the extracts, as Parquet with updated_at and extracted_at"},
    "registry": {"help": "the registered columns with their tags, as Parquet"},
    "keys": {
        "help": "a JSON object that gives source tables the columns of their primary key",
        "type": Path,
    },
    "folder": {"help": "the folder that the table's files land in"},
    "columns": {
        "help": "its columns in the order of the CSV fields, such as 'id bigint, name string'"
    },
    "source": {"choices": FOLLOWERS},
    "feed": {"choices": STREAMS},
    "inbox": {
        "help": "the folder in which Parquet files arrive; it must hold one already"
    },
    "every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "statement": {"help": "Spark SQL"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": f"one of {', '.join(QUERIES)}",
    },
}
JOBS: dict[str, Callable] = {}


class ChainFailed(RuntimeError):
    """Raised when a source pipeline in a flow fails, after both pipelines have been attempted."""


def job(function: Callable) -> Callable:
    """Register `function` as a CLI subcommand."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def daily(lake: Lake, run: Run, datasets: str | None = None) -> None:
    """Land the API datasets, if given, then process both sources from the raw zone into curated tables."""
    results = (
        flows.run_daily(lake, _fetch(lake, run, datasets), run)
        if datasets
        else flows.run_both_chains(lake, run)
    )
    flows.build_zone_report(lake, results).show()
    if failures := [
        f"{result.source}: {result.error}"
        for result in results
        if result.error is not None
    ]:
        raise ChainFailed("; ".join(failures))


@job
def api_land(lake: Lake, run: Run, datasets: str, complete_only: bool = False) -> None:
    """Fetch the API datasets and land them as raw CSV files."""
    land_pages(_fetch(lake, run, datasets), lake.raw(API), complete_only)


@job
def api_stage(lake: Lake, run: Run) -> None:
    """Stage the raw API files with their year, key and load time."""
    api_chain.stage(lake, run)


@job
def api_check(lake: Lake, run: Run) -> None:
    """Split the run's staged API rows by the quality rules, audit them and enforce the quality gate."""
    api_chain.check(lake, run, lake.staged(API).read(run)).enforce_gate()


@job
def api_curate(lake: Lake, run: Run) -> None:
    """Upsert the run's validated API rows into the provider table."""
    api_chain.curate(lake, run)


@job
def api_run(lake: Lake, run: Run) -> None:
    """Stage, validate and curate the raw API files."""
    api_chain.run_api_chain(lake, run)


@job
def db_extract(
    lake: Lake,
    run: Run,
    url: str,
    output: str,
    properties: Path | None = None,
    file_format: str = "csv",
    compression: str = "none",
) -> None:
    """Extract a consistent snapshot of all tables in a live database, overwriting previous extracts."""
    source = Database(
        lake.spark, url, json.loads(properties.read_text()) if properties else {}
    )
    extracted_tables = full_load.extract_database(
        source, output, full_load.Landing(file_format, compression)
    )
    log.info("Run %s copied %s.", run.id, sorted(extracted_tables))


@job
def db_stage(lake: Lake, run: Run) -> None:
    """Stage the replicated CSV and Parquet files, quarantining invalid records."""
    db_chain.stage(lake, run)


@job
def db_check(lake: Lake, run: Run) -> None:
    """Audit nulls in the run's staged database rows and pass the rows through for curation."""
    db_chain.check(lake, run)


@job
def db_curate(lake: Lake, run: Run) -> None:
    """Upsert the run's audited database rows into their curated tables."""
    db_chain.curate(lake, run)


@job
def db_run(lake: Lake, run: Run) -> None:
    """Stage, audit and curate the replicated files."""
    db_chain.run_db_chain(lake, run)


@job
def db_apply(lake: Lake, run: Run, registry: str, keys: Path) -> None:
    """Merge the run's staged database records into a typed table per source table, by primary key."""
    staged = lake.staged(DATABASE).read(run)
    catalog = lake.spark.read.parquet(registry)
    keyed_tables.apply_staged(
        lake,
        run,
        keyed_tables.get_registered_tables(
            catalog, staged, json.loads(keys.read_text())
        ),
    )


@job
def db_files(lake: Lake, run: Run, table: str, folder: str, columns: str) -> None:
    """Load one table's Parquet and CSV files into a deduplicated table with the given schema."""
    files = table_files.TableFiles(folder, StructType.fromDDL(columns))
    table_files.curate_table_files(lake, {table: files}, run).show()


@job
def db_replicate(
    lake: Lake,
    run: Run,
    table: str,
    key: list[str],
    snapshot: str | None = None,
    changes: str | None = None,
) -> None:
    """Write a table's full load, apply its CDC feed by primary key, or do both."""
    if not snapshot and not changes:
        raise ValueError("Give a snapshot, changes or both.")
    mode = (
        "full-load-and-cdc"
        if snapshot and changes
        else "full-load" if snapshot else "cdc"
    )
    inputs = (
        lake.spark.read.parquet(path) if path else None for path in (snapshot, changes)
    )
    change_feed.replicate(change_feed.replica_table(lake, table, *key), *inputs, mode)


@job
def db_increments(
    lake: Lake, run: Run, table: str, key: list[str], extracted: str
) -> None:
    """Upsert the extracted rows that were updated after the table's high-water mark."""
    target = lake.table(TableSpec(table, tuple(key), order_by=("extracted_at",)))
    extracts.load_increments(target, lake.spark.read.parquet(extracted))


@job
def uploads_run(lake: Lake, run: Run, registry: str | None = None) -> None:
    """Validate the schema of uploaded CSV and JSON files, and upsert accepted records into the referrals table."""
    upload_chain.run_upload_chain(lake, _get_upload_columns(lake, registry), run)


@job
def onboard(lake: Lake, run: Run, config: Path, tables: str) -> None:
    """Stage, validate and curate the configured source tables."""
    configs = [
        onboarding.TableConfig(**entry) for entry in json.loads(config.read_text())
    ]
    onboarding.onboard_tables(
        lake, configs, partial(read_table, lake.spark, tables), run
    ).show(len(configs))


@job
def deploy_views(lake: Lake, run: Run) -> None:
    """Publish the KPI views over the provider table and verify that each can be queried."""
    lake.table(PROVIDERS).publish()
    kpi.deploy_views(lake.spark, lake.database, lake.name(PROVIDERS.name))
    kpi.verify_views(lake.spark, lake.database).show(truncate=False)


@job
def refresh_dashboard(lake: Lake, run: Run) -> None:
    """Overwrite the dashboard's materialized, typed copy of the provider table."""
    dashboard.refresh_dataset(lake, lake.table(PROVIDERS).read())


@job
def deploy_roles(
    lake: Lake, run: Run, table: str, key: list[str], registry: str
) -> None:
    """Publish a masked view of a catalog table for each role. Key columns are never masked."""
    masking.publish_role_views(
        lake, table, registered_columns(lake.spark.read.parquet(registry), table), key
    )


@job
def raise_alerts(lake: Lake, run: Run) -> None:
    """Store an alert for each audited run below the pass rate threshold."""
    alerts.raise_alerts(lake, run, lake.table(audit.AUDIT_TRAIL).read())


@job
def expire_audit(lake: Lake, run: Run) -> None:
    """Purge audit rows that are past their retention period."""
    audit.purge_expired(lake.table(audit.AUDIT_TRAIL), run.at)


@job
def fold(lake: Lake, run: Run, table: str | None = None) -> None:
    """Compact the history of one or all tables to avoid merging on read. Must not run during other writes to them."""
    for lake_table in lake.tables():
        if table in (None, lake_table.spec.name):
            lake_table.fold()


@job
def undo(lake: Lake, run: Run, start: datetime, end: datetime) -> None:
    """Roll back the provider table's merges in the time range [start, end), keeping later merges."""
    lake.table(PROVIDERS).undo(start, end)


@job
def follow(
    lake: Lake,
    run: Run,
    source: str,
    every: str | None = None,
    registry: str | None = None,
) -> None:
    """Run a source's pipeline on the raw files added since the last checkpoint."""
    schema_args = [_get_upload_columns(lake, registry)] if source == "uploads" else []
    FOLLOWERS[source](lake, every, *schema_args).awaitTermination()


@job
def stream(
    lake: Lake,
    run: Run,
    feed: str,
    inbox: str,
    every: str | None = None,
    registry: str | None = None,
) -> None:
    """Run one streaming step on the Parquet files added to the inbox directory since the last checkpoint."""
    input_stream = read_file_stream(
        lake.spark, inbox, lake.spark.read.parquet(inbox).schema
    )
    schema_args = [_get_upload_columns(lake, registry)] if feed == "uploads" else []
    STREAMS[feed](lake, input_stream, every, *schema_args).awaitTermination()


@job
def sql(lake: Lake, run: Run, statement: str, output: str | None = None) -> None:
    """Run SQL in the lake's database, first registering any tables and KPI views missing from the catalog."""
    catalog = lake.spark.catalog
    for lake_table in lake.tables():
        if not catalog.tableExists(lake.name(lake_table.spec.name)):
            lake_table.publish()
            if lake_table.spec == db_chain.REPLICATED:
                db_chain.publish_tables(lake, lake_table.history())
    table = lake.name(PROVIDERS.name)
    if catalog.tableExists(table) and not all(
        catalog.tableExists(lake.name(view)) for view in kpi.VIEWS
    ):
        kpi.deploy_views(lake.spark, lake.database, table)
    _write_or_show(lake.sql_session().sql(statement), output)


@job
def query(
    lake: Lake, run: Run, name: str, tables: str, output: str | None = None
) -> None:
    """Run a report or preview a job against a directory of tables."""
    _write_or_show(QUERIES[name](lake.spark, tables), output)


def _get_upload_columns(lake: Lake, registry: str | None) -> Sequence[RegisteredColumn]:
    """Return the expected upload schema from the registry, if given, or from the table definition."""
    layout = upload_chain.REFERRALS
    return (
        registered_columns(lake.spark.read.parquet(registry), layout.table)
        if registry
        else layout.columns
    )


def _fetch(lake: Lake, run: Run, datasets: str) -> DataFrame:
    return fetch_pages(lake.spark.read.csv(datasets, header=True), run.at)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    """Write `df` as Parquet to the new directory `output` if given; otherwise show its first rows."""
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarn", description=__doc__)
    parser.add_argument(
        "--root", help="the lake's storage root; every job but query needs it"
    )
    parser.add_argument(
        "--database",
        default="lake",
        help="the catalog database for its tables and views",
    )
    parser.add_argument(
        "--run-id",
        help="give an earlier run's id to resume it, or to run its next stage",
    )
    parser.add_argument(
        "--since", type=utc, help="stage only the raw files written after this time"
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        command = commands.add_parser(
            name, help=getdoc(function), description=getdoc(function)
        )
        for parameter in list(signature(function).parameters.values())[2:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run the job specified by `arguments` and return the exit status."""
    parser = _parser()
    args = parser.parse_args(arguments)
    if not args.root and args.job != "query":
        parser.error(f"{args.job} needs --root")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarn").setLevel(logging.INFO)
    spark = spark or build_session(f"tarn {args.job}")
    lake = Lake(spark, args.root, args.database) if args.root else Lake.scratch(spark)
    run = lake.begin(Run(args.run_id or Run().id, since=args.since))
    log.info("Starting %s as run %s.", args.job, run.id)
    try:
        JOBS[args.job](
            lake,
            run,
            **{name: value for name, value in vars(args).items() if name in OPTIONS},
        )
    except (api_chain.QualityGateError, ChainFailed) as error:
        log.error("Run %s failed: %s", run.id, error)
        return 1
    return 0
