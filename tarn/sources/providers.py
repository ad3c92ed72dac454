"""Billing records from the public API, one per provider, procedure, place of service and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.keys import record_key
from tarn.functions.numbers import Number, product, select_number
from tarn.storage.lake import Source
from tarn.storage.table import TableSpec

# Field names as returned by the API: three IDs, then the five measures.
API_FIELDS = (
    "Rndrng_NPI",
    "HCPCS_Cd",
    "Place_Of_Srvc",
    "Tot_Benes",
    "Tot_Srvcs",
    "Avg_Sbmtd_Chrg",
    "Avg_Mdcr_Alowd_Amt",
    "Avg_Mdcr_Pymt_Amt",
)
ID_COLUMNS = ("rndrng_npi", "hcpcs_cd", "place_of_srvc")
BUSINESS_KEY = (*ID_COLUMNS, "year")

# Maps each measure's name in reports to the string column that stores it.
MEASURES = {
    "beneficiaries": "tot_benes",
    "services": "tot_srvcs",
    "submitted": "avg_sbmtd_chrg",
    "allowed": "avg_mdcr_alowd_amt",
    "paid": "avg_mdcr_pymt_amt",
}
TEXT_COLUMNS = (
    "rndrng_npi",
    "rndrng_prvdr_name",
    "rndrng_prvdr_type",
    "rndrng_prvdr_region",
    "hcpcs_cd",
    "hcpcs_desc",
    "place_of_srvc",
    *MEASURES.values(),
)

# Raw fields staged as top-level columns. All others go into the `other_fields` map; add a field here
# to promote it to a column starting with the next run.
RAW_COLUMNS = (*TEXT_COLUMNS, "dataset_id", "fetched_at")

# A record's keys, measures and ingestion time, without the descriptive columns.
RECORD_COLUMNS = ("record_id", *BUSINESS_KEY, *MEASURES.values(), "ingestion_timestamp")

API = Source("public-api", partition_by=("year",))
PROVIDERS = TableSpec(
    "public_api_providers",
    key=("record_id",),
    order_by=("ingestion_timestamp", *TEXT_COLUMNS, "year"),
    partition_by="year",
    sort_by=("rndrng_npi",),
    few_partitions=True,
)

# Select expressions that cast the measures to numbers, then weight the amounts by service count.
AMOUNTS = ("submitted", "allowed", "paid")
TYPED_MEASURES = tuple(
    expr for name, column in MEASURES.items() for expr in select_number(column, name)
)
WEIGHTED_AMOUNTS = tuple(
    expr
    for name in AMOUNTS
    for expr in product(Number.named(name), Number.named("services")).select_as(
        f"{name}_amount"
    )
)


def with_record_id(df: DataFrame) -> DataFrame:
    """Add a `record_id` derived from the business key, unless the column already exists."""
    return (
        df
        if "record_id" in df.columns
        else df.withColumn("record_id", record_key(*BUSINESS_KEY))
    )


def to_staging_schema(raw_df: DataFrame) -> DataFrame:
    """Convert raw rows to the staging schema: add `record_id` and rename `landed_at` to `ingestion_timestamp`."""
    return with_record_id(raw_df.withColumnRenamed("landed_at", "ingestion_timestamp"))


def with_measures(df: DataFrame) -> DataFrame:
    """Add each measure as a named `Number`, plus `<amount>_amount` for each amount multiplied by services.

    Catalyst prunes any of these columns that a query doesn't use, along with their source string columns.
    """
    return df.selectExpr("*", *TYPED_MEASURES).selectExpr("*", *WEIGHTED_AMOUNTS)


def sum_as_double(measure: str) -> Column:
    """Return the exact sum of a measure, cast to double."""
    return F.expr(Number.named(measure).sum.real)


def mean_as_double(measure: str) -> Column:
    """Return a measure's mean as a double, using its exact sum so equal means tie regardless of row count."""
    total = Number.named(measure).sum
    count = f"count({measure})"
    exact_mean = (
        f"double(try_divide(try_multiply({total.exact}, 1e10BD), {count})) / 1e10"
    )
    return F.expr(
        f"coalesce(IF({total.rest} IS NULL, {exact_mean}, NULL), try_divide({total.real}, {count}))"
    )
