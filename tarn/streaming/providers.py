"""Stream incoming API rows into the staged zone, the quality zones, the provider table and its aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.numbers import Number
from tarn.functions.times import utc_date
from tarn.operators.columns import union_by_name
from tarn.operators.merge import row_number_sql, semi_join_on_key
from tarn.operators.sizes import fits_broadcast
from tarn.plans import api_chain
from tarn.quality.rules import PROVIDER_RULES
from tarn.session import side_by_side
from tarn.sources.providers import (
    API,
    ID_COLUMNS,
    PROVIDERS,
    to_staging_schema,
    with_measures,
)
from tarn.storage.lake import Lake
from tarn.storage.table import BATCH, COMMIT_TIME, TableSpec, VersionedTable
from tarn.storage.work import materialized
from tarn.storage.zone import Run
from tarn.streaming.batches import for_each_batch

# Each total is stored as an exact component and a remainder, with a count of the non-null values in each.
_TOTALS = {"services": "services", "paid": "paid_amount"}
_PARTS = {
    total + suffix: measure + suffix
    for total, measure in _TOTALS.items()
    for suffix in ("", "_rest")
}
_SUMS = (
    "record_count",
    "providers_offering",
    *_PARTS,
    *(f"{part}_count" for part in _PARTS),
)

# All measures are additive, so each batch is merged as a delta.
PROCEDURE_TOTALS = TableSpec(
    "procedure_totals",
    key=("procedure_code", "year"),
    combine=dict.fromkeys(_SUMS, "sum"),
    visible="record_count > 0",
)


def stage_rows(
    lake: Lake, delivered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each incoming row to the staged zone exactly once."""

    def stage_batch(batch_df: DataFrame, run: Run) -> None:
        api_chain.stage(lake, run, batch_df)

    return for_each_batch(
        lake, "api-ingest", to_staging_schema(delivered), stage_batch, every
    )


def split_by_quality(
    lake: Lake, delivered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Route each row to the passed or quarantine zone, and audit each batch."""

    def validate_batch(batch_df: DataFrame, run: Run) -> None:
        api_chain.check(lake, run, batch_df, keep_earlier=True)

    return for_each_batch(
        lake, "api-quality", to_staging_schema(delivered), validate_batch, every
    )


def count_validation_results(lake: Lake) -> DataFrame:
    """Count passed rows, quarantined rows and rule violations by load date and year."""
    return (
        api_chain.checked_rows(lake)
        .groupBy(utc_date("ingestion_timestamp").alias("load_date"), "year")
        .agg(
            F.expr("count_if(quality_pass = 1) AS passed_rows"),
            F.expr("count_if(quality_pass = 0) AS failed_rows"),
            *PROVIDER_RULES.violation_counts(),
        )
    )


def upsert_providers(
    lake: Lake, delivered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert valid rows into the provider table and quarantine the rest. Late rows never overwrite newer ones."""
    job, table = "api-upsert", lake.table(PROVIDERS)

    def upsert_batch(batch_df: DataFrame, run: Run) -> None:
        side_by_side(
            lake.spark,
            [
                lambda: table.merge(
                    PROVIDER_RULES.passing(batch_df), once=(job, run.id)
                ),
                lambda: lake.quarantine(API).append(
                    api_chain.select_quarantine_rows(batch_df), run
                ),
            ],
        )

    return for_each_batch(lake, job, to_staging_schema(delivered), upsert_batch, every)


def refresh_totals(
    lake: Lake, delivered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into the provider table and incrementally update the yearly totals for each procedure.

    Each batch applies a delta computed from the affected records, so the table is never re-aggregated. The
    delta is committed before the batch is merged, so a replay either recomputes the same delta or finds it
    already committed. This stream must be the table's only writer from the time the table is created.
    """
    job = "api-totals"
    table = lake.table(PROVIDERS)
    totals_table = lake.table(PROCEDURE_TOTALS)

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        with materialized(
            PROVIDERS.reduce(PROVIDER_RULES.passing(batch_df)), "latest-rows"
        ) as latest_df:
            totals_table.merge(
                compute_totals_delta(table, latest_df, is_reduced=True),
                once=(job, run.id),
            )
            table.merge(latest_df, once=(job, run.id), is_reduced=True)

    return for_each_batch(lake, job, to_staging_schema(delivered), process_batch, every)


def procedure_totals(lake: Lake) -> DataFrame:
    """Return the stored totals per procedure and year."""
    sums = {
        name: Number(
            *(f"IF({part}_count > 0, {part}, NULL)" for part in Number.named(name))
        )
        for name in _TOTALS
    }
    total_exprs = (f"{number.real} AS total_{name}" for name, number in sums.items())
    totals_df = lake.table(PROCEDURE_TOTALS).read()
    return totals_df.selectExpr(
        *PROCEDURE_TOTALS.key, "record_count", "providers_offering", *total_exprs
    )


def compute_totals_delta(
    table: VersionedTable, batch_df: DataFrame, is_reduced: bool = False
) -> DataFrame:
    """Compute the change in totals from merging `batch_df` into the provider table, reading only affected years."""
    latest_df = batch_df if is_reduced else PROVIDERS.reduce(batch_df)
    if table.exists():
        history_df = _read_affected_history(table, batch_df).selectExpr(
            "*", "1 AS from_table"
        )
        df = union_by_name([latest_df.selectExpr("*", "0 AS from_table"), history_df])
        # Each key has at most one row per merge, and one shuffle finds its latest row with and without the batch.
        rank_after = row_number_sql(df, PROVIDERS.key, PROVIDERS.order_by)
        rank_before = row_number_sql(
            df, (*PROVIDERS.key, "from_table"), PROVIDERS.order_by
        )
        df = df.selectExpr("*", f"int({rank_after} = 1) AS is_stored")
        df = df.selectExpr("*", f"from_table * int({rank_before} = 1) AS was_stored")
    else:
        df = latest_df.selectExpr("*", "1 AS is_stored", "0 AS was_stored")

    changes_df = with_measures(df.selectExpr("*", "is_stored - was_stored AS sign"))
    provider_deltas_df = changes_df.groupBy(
        F.col("hcpcs_cd").alias("procedure_code"), "year", "rndrng_npi"
    ).agg(
        F.expr("sum(sign) AS record_count"),
        F.expr("bigint(max(is_stored) - max(was_stored)) AS providers_offering"),
        *(
            agg_expr
            for name, value in _PARTS.items()
            for agg_expr in _signed_sums(value, name)
        ),
    )
    return provider_deltas_df.drop("rndrng_npi")


def _read_affected_history(table: VersionedTable, batch_df: DataFrame) -> DataFrame:
    """Read the history for at least the provider/procedure pairs in `batch_df`, in the years it can affect."""

    def filter_to_batch_pairs(df: DataFrame) -> DataFrame:
        # Join on the provider and procedure as they appear in the key string hashed into record_id. All rows with
        # the same record_id share this join key, as do all rows that determine whether a provider offers a procedure.
        join_key = F.expr(
            "xxhash64(substring_index(concat_ws('|', rndrng_npi, hcpcs_cd), '|', 2))"
        )
        return semi_join_on_key(
            df.withColumn("_pair", join_key),
            batch_df.withColumn("_pair", join_key),
            ["_pair"],
        )

    # A row with a null year can share its record_id only with the year at the end of its key string.
    year = f"coalesce(year, try_cast(substring_index(concat_ws('|', {', '.join(ID_COLUMNS)}), '|', -1) AS INT)) AS year"
    undated = filter_to_batch_pairs(table.history().filter("year IS NULL"))
    years = [
        row[0]
        for row in batch_df.selectExpr(year)
        .union(undated.selectExpr(year))
        .dropna()
        .distinct()
        .collect()
    ]
    history_df = (
        table.history()
        .filter(F.col("year").isNull() | F.col("year").isin(years))
        .drop(BATCH, COMMIT_TIME)
    )
    # Other pairs don't change the totals. Without a broadcast join, filtering them out would cost an extra shuffle.
    return (
        filter_to_batch_pairs(history_df).drop("_pair")
        if fits_broadcast(batch_df)
        else history_df
    )


def _signed_sums(value: str, name: str) -> list[Column]:
    return [
        F.expr(f"sum(IF({value} IS NULL, 0, sign)) AS {name}_count"),
        F.expr(
            f"sum(CASE sign WHEN 1 THEN {value} WHEN -1 THEN -{value} END) AS {name}"
        ),
    ]
