"""Approximate aggregates from mergeable sketches, for low-latency dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.quality.profile import QUANTILE_ACCURACY, SKETCH_PRECISION
from tarn.sources.providers import sum_as_double, with_measures
from tarn.storage.table import TableSpec

# Sketches from each new load are merged into this table incrementally, without rescanning earlier source rows.
PROVIDER_SKETCHES = TableSpec(
    "provider_sketches",
    key=("procedure_code", "year"),
    combine={"row_count": "sum", "providers": "hll_union_agg"},
)


def provider_sketches(providers: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of provider IDs per procedure and year."""
    valid_df = providers.dropna(subset=["hcpcs_cd", "rndrng_npi", "year"])
    # Hash the IDs first because the sketch ignores empty strings.
    return valid_df.groupBy(F.col("hcpcs_cd").alias("procedure_code"), "year").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("rndrng_npi"), SKETCH_PRECISION).alias("providers"),
    )


def estimate_distinct_providers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct providers per procedure and year, plus an all-years rollup marked by a null year."""
    by_year = sketches.select("procedure_code", "year", "row_count", "providers")
    all_years = PROVIDER_SKETCHES.reduce(
        by_year.withColumn("year", F.lit(None).cast("int"))
    )
    return by_year.unionByName(all_years).select(
        "procedure_code",
        "year",
        "row_count",
        F.hll_sketch_estimate("providers").alias("provider_estimate"),
    )


def estimate_revenue_cutoffs(
    providers: DataFrame, percentiles: Sequence[int] = (50, 75, 90)
) -> DataFrame:
    """Estimate provider revenue percentiles per year, with a rank error of at most 0.05 percent."""
    revenues = (
        with_measures(providers.filter("rndrng_npi IS NOT NULL"))
        .groupBy("year", "rndrng_npi")
        .agg(sum_as_double("paid_amount").alias("revenue"))
        .filter("revenue IS NOT NULL")
    )
    cutoffs = F.percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_year = revenues.groupBy("year").agg(
        F.count("*").alias("provider_count"), cutoffs.alias("cutoffs")
    )
    df = by_year.selectExpr(
        "year", "provider_count", "posexplode(cutoffs) AS (place, cutoff)"
    )
    return df.select(
        "year",
        F.get(F.lit(list(percentiles)), "place").alias("percentile"),
        "provider_count",
        "cutoff",
    )
