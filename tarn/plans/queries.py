"""Batch jobs exposed as queries: each reads the tables in `data_dir` and returns its output as a DataFrame.

Jobs that write data use a new, empty lake under the session's work directory.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.times import utc
from tarn.operators.columns import rebind_to_session
from tarn.plans import (
    api_chain,
    change_feed,
    db_chain,
    extracts,
    flows,
    history,
    keyed_tables,
    upload_chain,
)
from tarn.plans.onboarding import TableConfig, onboard_tables
from tarn.quality import audit
from tarn.quality.rules import PROVIDER_RULES
from tarn.session import side_by_side
from tarn.sources import api_client, api_pages
from tarn.sources.providers import (
    API,
    ID_COLUMNS,
    MEASURES,
    PROVIDERS,
    RECORD_COLUMNS,
    to_staging_schema,
    sum_as_double,
    with_measures,
)
from tarn.sources.tables import read_table
from tarn.storage.lake import Lake
from tarn.storage.zone import Run

log = logging.getLogger(__name__)

# Default query parameters: the run and full-load timestamps, the cutover between the initial and
# incremental runs, and the timestamps used for time travel reads.
RUN_TIME = utc("2025-11-20 01:00")
FULL_LOAD_TIME = utc("2025-11-10 01:00")
CUTOVER = utc("2025-11-15")
AS_OF = utc("2025-11-15 10:00")
LOOKING_BACK = (utc("2025-11-09"), utc("2025-11-12 01:00"), AS_OF, RUN_TIME)

ONBOARDED = (
    TableConfig("customer", key=["c_custkey"], required=["c_name"]),
    TableConfig("orders", key=["o_orderkey"], required=["o_custkey", "o_orderdate"]),
    TableConfig("lineitem", required=["l_partkey", "l_suppkey"]),
)
PRIMARY_KEYS = {"billing/payments": ["payment_id"], "support/tickets": ["ticket_id"]}


def split_runs_at_cutover(
    rows: DataFrame, arrival_column: str, cutover: datetime = CUTOVER
) -> list[tuple[Run, DataFrame]]:
    """Split `rows` into an initial run (arrived before `cutover`) and an incremental run (at or after it)."""
    is_before_cutover = F.col(arrival_column) < F.lit(cutover)
    return [
        (Run(), rows.filter(is_before_cutover)),
        (Run(), rows.filter(~is_before_cutover)),
    ]


def _read_staged_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_staging_schema(read_table(spark, data_dir, "provider_services"))


def api_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each API dataset's latest fetch to the raw zone as CSV and read the records back."""
    raw_dir = Lake.scratch(spark).raw(API)
    api_pages.land_pages(read_table(spark, data_dir, "api_pages"), raw_dir)
    return api_pages.read_landed(spark, raw_dir).select(
        *api_pages.FETCH_KEY, *ID_COLUMNS, *MEASURES.values()
    )


def api_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetches completed and which landed truncated data."""
    return api_pages.build_fetch_report(read_table(spark, data_dir, "api_pages"))


def api_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every dataset from replayed API responses, land the records and return the request log."""
    requests_df = api_client.replay_pages(read_table(spark, data_dir, "api_pages"))
    api_pages.land_pages(requests_df, Lake.scratch(spark).raw(API))
    return requests_df.select(
        *api_pages.FETCH_KEY, "page_no", "request_offset", "outcome", "record_count"
    )


def api_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route provider rows to the passed or quarantine zone and return all rows with their quality flags."""
    lake = Lake.scratch(spark)
    try:
        api_chain.check(
            lake, Run(), _read_staged_providers(spark, data_dir)
        ).enforce_gate()
    except api_chain.QualityGateError as exc:
        log.error("Quality gate closed: %s", exc)
    return api_chain.checked_rows(lake).select(
        *ID_COLUMNS, *MEASURES.values(), "year", *PROVIDER_RULES.flags, "quality_pass"
    )


def api_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality score of the provider rows and return the resulting audit row."""
    lake, run = Lake.scratch(spark), Run()
    score_df = PROVIDER_RULES.score(read_table(spark, data_dir, "provider_services"))
    audit.record(lake, score_df, api_chain.QUALITY_JOB, run)
    return audit.read_run_audit(lake, api_chain.QUALITY_JOB, run).selectExpr(
        "records_processed",
        "records_passed",
        "records_failed",
        *audit.VIOLATION_COUNTS,
        "quality_score",
        "status",
        "status != 'FAILED' AS gate_open",
    )


def api_staged_to_curated(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Create the provider table from valid rows ingested before `cutover`, then upsert the later ones."""
    lake = Lake.scratch(spark)
    runs = split_runs_at_cutover(
        _read_staged_providers(spark, data_dir), "ingestion_timestamp", cutover
    )
    side_by_side(
        spark,
        [
            partial(lake.passed(API).append, PROVIDER_RULES.passing(batch_df), run)
            for run, batch_df in runs
        ],
    )
    for run, _ in runs:
        api_chain.curate(lake, run)
    return spark.table(lake.name(PROVIDERS.name)).select(*RECORD_COLUMNS)


def api_gate_each_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily load independently and merge only those that pass the quality gate."""
    return history.gate_each_load(
        Lake.scratch(spark), Run(), _read_staged_providers(spark, data_dir)
    )


def curated_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AS_OF
) -> DataFrame:
    """Backfill all loads, then read the provider table as of `instant`."""
    table = history.backfill(
        Lake.scratch(spark), _read_staged_providers(spark, data_dir)
    )
    return table.as_of(instant).select(*RECORD_COLUMNS)


def curated_sql_time_travel(
    spark: SparkSession, data_dir: str, instants: tuple[datetime, ...] = LOOKING_BACK
) -> DataFrame:
    """Backfill all loads, then query the yearly metrics as of each of `instants` using only SQL."""
    lake = Lake.scratch(spark)
    history.backfill(lake, _read_staged_providers(spark, data_dir))
    return rebind_to_session(
        spark, lake.sql_session().sql(history.yearly_metrics_sql(instants))
    )


def curated_provider_lookup(
    spark: SparkSession,
    data_dir: str,
    npi: str = "8000000001",
    instant: datetime = AS_OF,
) -> DataFrame:
    """Backfill all loads, then look up one provider's rows as of `instant`."""
    table = history.backfill(
        Lake.scratch(spark), _read_staged_providers(spark, data_dir)
    )
    return history.provider_as_of(table, npi, instant).select(*RECORD_COLUMNS)


def curated_snapshot_diff(
    spark: SparkSession, data_dir: str, since: datetime = AS_OF
) -> DataFrame:
    """Return the provider records that were inserted, or whose measures changed, after `since`."""
    table = history.backfill(
        Lake.scratch(spark), _read_staged_providers(spark, data_dir)
    )
    return history.changes_since(table, since).selectExpr(
        "record_id",
        "change_type",
        "old.tot_srvcs AS old_services",
        "new.tot_srvcs AS new_services",
        "old.avg_mdcr_pymt_amt AS old_paid",
        "new.avg_mdcr_pymt_amt AS new_paid",
        "new.ingestion_timestamp AS changed_at",
    )


def curated_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider table's commit log: one version per load, with inserted and updated row counts."""
    return history.build_commit_log(
        history.backfill(Lake.scratch(spark), _read_staged_providers(spark, data_dir))
    )


def curated_undo_load(
    spark: SparkSession, data_dir: str, day: date = date(2025, 11, 16)
) -> DataFrame:
    """Backfill all loads, then roll back those that landed on `day` (UTC)."""
    table = history.backfill(
        Lake.scratch(spark), _read_staged_providers(spark, data_dir)
    )
    day_start = datetime.combine(day, time(), timezone.utc)
    table.undo(day_start, day_start + timedelta(days=1))
    return table.read().select(*RECORD_COLUMNS)


def curated_concurrent_merges(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Upsert the pre- and post-cutover loads in two concurrent jobs and return the resulting table.

    The jobs share only the table directory. Each appends its own batch, and the row kept for a key is independent
    of commit order, so neither blocks the other. Each batch becomes visible to readers atomically.
    """
    lake = Lake.scratch(spark)
    runs = split_runs_at_cutover(
        PROVIDER_RULES.passing(_read_staged_providers(spark, data_dir)),
        "ingestion_timestamp",
        cutover,
    )
    side_by_side(
        spark, [partial(lake.table(PROVIDERS).merge, batch_df) for _, batch_df in runs]
    )
    return lake.table(PROVIDERS).read().select(*RECORD_COLUMNS)


def staged_replace_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the year partitions present in each load, then aggregate the final data by year."""
    staged_df = history.replace_years(
        Lake.scratch(spark), read_table(spark, data_dir, "provider_services")
    )
    return (
        with_measures(staged_df)
        .groupBy("year")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count("*").alias("row_count"),
            F.count_distinct("rndrng_npi").alias("provider_count"),
            sum_as_double("services").alias("total_services"),
        )
    )


def db_data_quality(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Count the nulls in each replicated table and return the resulting audit rows."""
    lake, run = Lake.scratch(spark), Run(at=at)
    db_chain.stage(lake, run, read_table(spark, data_dir, "replica_records"))
    db_chain.check(lake, run)
    return audit.read_run_audit(lake, db_chain.QUALITY_JOB, run).selectExpr(
        "subject AS source_table",
        "records_processed AS total_records",
        "records_passed AS passed_records",
        "records_failed AS failed_records",
        "null_count",
        "quality_score AS pass_rate",
        "execution_date",
        "ttl_timestamp",
    )


def db_chain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the database pipeline and return each table's row count per zone."""
    lake = Lake.scratch(spark)
    db_chain.run_db_chain(lake, records=read_table(spark, data_dir, "replica_records"))
    return db_chain.zone_counts_by_table(lake)


def db_apply_changes(
    spark: SparkSession, data_dir: str, mode: str = "full-load-and-cdc"
) -> DataFrame:
    """Return the accounts replica after applying the full load and/or CDC feed, according to `mode`."""
    replica = change_feed.replica_table(Lake.scratch(spark), "accounts", "account_id")
    change_feed.replicate(
        replica,
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "account_changes"),
        mode,
    )
    return change_feed.read_live_rows(replica)


def db_replica_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AS_OF
) -> DataFrame:
    """Commit the accounts full load and each CDC batch, then read the replica as of `instant`."""
    replica = change_feed.replica_table(Lake.scratch(spark), "accounts", "account_id")
    snapshot_df = read_table(spark, data_dir, "accounts")
    changes_df = read_table(spark, data_dir, "account_changes")
    change_feed.backfill(replica, snapshot_df, changes_df, FULL_LOAD_TIME)
    return change_feed.read_live_rows(replica, instant)


def db_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each account with its validity period (SCD Type 2)."""
    snapshot_df = read_table(spark, data_dir, "accounts")
    changes_df = read_table(spark, data_dir, "account_changes")
    return change_feed.build_row_history(snapshot_df, changes_df, "account_id")


def db_payments_by_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current state of the source payments table, with typed columns, from the replicated files."""
    lake = Lake.scratch(spark)
    run = Run()
    payments = keyed_tables.PAYMENTS
    db_chain.stage(lake, run, read_table(spark, data_dir, "replica_records"))
    keyed_tables.apply_staged(lake, run, [payments])
    return (
        lake.table(payments.spec)
        .read()
        .selectExpr(
            *payments.names,
            "to_json(_extra_fields) AS extra_fields",
            "_position.file_path",
            "_position.record_no",
        )
    )


def db_tables_by_primary_key(
    spark: SparkSession, data_dir: str, cutover: datetime = utc("2025-11-14")
) -> DataFrame:
    """Rebuild every registered source table with its schema in two runs and return all current values."""
    lake = Lake.scratch(spark)
    records_df = read_table(spark, data_dir, "replica_records")
    tables = keyed_tables.get_registered_tables(
        read_table(spark, data_dir, "catalog_columns"), records_df, PRIMARY_KEYS
    )
    runs = split_runs_at_cutover(records_df, "landed_at", cutover)
    side_by_side(
        spark, [partial(db_chain.stage, lake, run, batch_df) for run, batch_df in runs]
    )
    for run, _ in runs:
        keyed_tables.apply_staged(lake, run, tables)
    return keyed_tables.read_current_values(lake, tables)


def db_incremental_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each extract's rows that are newer than the high-water mark and return the invoice table."""
    table = Lake.scratch(spark).table(extracts.INVOICES)
    extracts.load_increments(table, read_table(spark, data_dir, "invoice_extracts"))
    return table.read()


def db_missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices left missing or stale by timestamp-based loading, with their stored and extracted values."""
    table = Lake.scratch(spark).table(extracts.INVOICES)
    extracts_df = read_table(spark, data_dir, "invoice_extracts")
    extracts.load_increments(table, extracts_df)
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in ("updated_at", "invoice_status", "amount")
        for side in ("stored", "extracted")
    )
    return extracts.find_missed_updates(table, extracts_df).selectExpr(
        "invoice_id", "problem", *value_exprs
    )


def db_upsert_by_event_date(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Upsert initial and incremental extracts and return the invoice table, laid out by event date."""
    table = Lake.scratch(spark).table(extracts.INVOICES_BY_DATE)
    for _, batch_df in split_runs_at_cutover(
        read_table(spark, data_dir, "invoice_extracts"), "extracted_at", cutover
    ):
        table.merge(extracts.with_event_date(batch_df))
    table.fold()
    return table.read().drop("event_month")


def db_onboard_tables(
    spark: SparkSession, data_dir: str, configs: tuple[TableConfig, ...] = ONBOARDED
) -> DataFrame:
    """Stage, validate and curate the configured tables and return their row counts."""
    return onboard_tables(
        Lake.scratch(spark), configs, partial(read_table, spark, data_dir)
    )


def etl_daily_master_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API pages, run the API and database pipelines and return row counts per zone."""
    lake = Lake.scratch(spark)
    pages_df = read_table(spark, data_dir, "api_pages")
    records_df = read_table(spark, data_dir, "replica_records")
    return flows.build_zone_report(
        lake, flows.run_daily(lake, pages_df, records=records_df)
    )


def upload_staged_to_curated(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Create the referrals table from files that landed before `cutover`, then upsert the later ones."""
    lake = Lake.scratch(spark)
    runs = split_runs_at_cutover(
        read_table(spark, data_dir, "upload_files"), "landed_at", cutover
    )
    side_by_side(
        spark,
        [partial(upload_chain.stage, lake, run, files_df) for run, files_df in runs],
    )
    for run, _ in runs:
        upload_chain.merge_staged(lake, run)
    return upload_chain.read_curated(upload_chain.curated_table(lake))
