"""Aggregations for the provider dashboard's visuals, and the dataset exposed to BI tools.

Unlike the KPI views, these aggregations don't weight amounts by service count and don't round.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.numbers import Number, double
from tarn.functions.sql_text import quoted
from tarn.operators.columns import with_columns_computed_once
from tarn.sources.providers import (
    MEASURES,
    mean_as_double,
    sum_as_double,
    with_measures,
)
from tarn.storage.lake import Lake
from tarn.storage.table import TableSpec

DIMENSIONS = {"provider_id": "rndrng_npi", "procedure_code": "hcpcs_cd"}
METRICS = {
    "total_services": lambda: sum_as_double("services"),
    "total_beneficiaries": lambda: sum_as_double("beneficiaries"),
    "unique_providers": lambda: F.count_distinct("provider_id"),
    "unique_procedures": lambda: F.count_distinct("procedure_code"),
    "avg_payment": lambda: mean_as_double("paid"),
    "avg_submitted": lambda: mean_as_double("submitted"),
    "total_payments": lambda: sum_as_double("paid"),
    "total_submitted": lambda: sum_as_double("submitted"),
}

DATASET_COLUMNS = {
    "rndrng_npi": "string",
    "hcpcs_cd": "string",
    "year": "int",
    **dict.fromkeys(MEASURES.values(), "double"),
}
DATASET = TableSpec("dashboard_dataset", key=(), partition_by="year")
DATASET_MODES = ("stored", "live")


def summarize(
    providers: DataFrame, dimensions: list[str], metrics: list[str]
) -> DataFrame:
    """Aggregate `metrics` by `dimensions`, excluding null keys. With no dimensions, aggregate the whole table."""
    df = with_measures(providers).withColumnsRenamed(
        {source_col: name for name, source_col in DIMENSIONS.items()}
    )
    valid_df = df.filter(
        " AND ".join(["TRUE", *(f"{name} IS NOT NULL" for name in dimensions)])
    )
    return valid_df.groupBy(*dimensions).agg(
        *(METRICS[name]().alias(name) for name in metrics)
    )


def get_top_n(
    providers: DataFrame, dimension: str, metric: str, n: int = 20
) -> DataFrame:
    """Return the top `n` values of `dimension` ranked by `metric`, breaking ties by ascending `dimension`."""
    sort_order = F.desc_nulls_last(metric), F.asc(dimension)
    top_df = summarize(providers, [dimension], [metric]).orderBy(*sort_order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
        dimension,
        metric,
    )


def histogram(providers: DataFrame, measure: str, bins: int = 10) -> DataFrame:
    """Count rows in `bins` equal-width bins between the minimum and maximum of `measure`.

    Bins include their lower edge, and the last bin also includes its upper edge. The first scan finds the range
    and the second counts the values below each edge; neither shuffles input rows, and edges are exact.
    """
    exact, rest = Number.named(measure)
    values = with_columns_computed_once(
        with_measures(providers), exact=f"IF({rest} IS NULL, {exact}, NULL)", rest=rest
    )
    min_max_row = values.agg(
        F.min("exact"), F.max("exact"), F.min("rest"), F.max("rest")
    ).first()
    bounds = [Fraction(str(value)) for value in min_max_row if value is not None]
    low = min(bounds, default=0)
    high = max(bounds, default=0)
    edges = [low + Fraction(i, bins) * (high - low) for i in range(bins + 1)]

    def count_below(edge: Fraction) -> str:
        # Exact values have eight decimal places, so rounding the edge up to that scale preserves the comparison.
        threshold = Decimal(f"{ceil(max(-(10**20), min(edge, 10**20)) * 10**8)}e-8")
        return f"count_if(exact < {threshold:f}BD OR rest < {float(edge)!r}D)"

    total_count = "(count(exact) + count(rest))"
    cumulative_counts = [
        "0L",
        *(count_below(edge) if low < high else total_count for edge in edges[1:-1]),
        total_count,
    ]
    bin_structs = ", ".join(
        f"({i + 1} AS bin_no, {float(edges[i])!r}D AS bin_low, {float(edges[i + 1])!r}D AS bin_high, "
        f"{cumulative_counts[i + 1]} - {cumulative_counts[i]} AS row_count)"
        for i in range(bins)
    )
    return (
        values.agg(F.expr(f"array({bin_structs}) AS bins"))
        .selectExpr("inline(bins)")
        .filter(F.lit(bool(bounds)))
    )


def refresh_dataset(
    lake: Lake,
    providers: DataFrame,
    mode: str = "stored",
    columns: Mapping[str, str] = DATASET_COLUMNS,
) -> DataFrame:
    """Return `columns` cast to their declared types, as a live query or a materialized copy depending on `mode`.

    The materialized copy is overwritten atomically, so dashboards never see a partial refresh.
    """
    if mode not in DATASET_MODES:
        raise ValueError(
            f"Unknown data set mode {mode!r}; choose from {DATASET_MODES}."
        )
    source_types = dict(providers.dtypes)

    def build_cast(name: str, data_type: str) -> str:
        is_string_to_double = data_type == "double" and source_types[name] == "string"
        return (
            double(quoted(name))
            if is_string_to_double
            else f"try_cast({quoted(name)} AS {data_type})"
        )

    df = providers.selectExpr(
        *(
            f"{build_cast(name, dtype)} AS {quoted(name)}"
            for name, dtype in columns.items()
        )
    )
    if mode == "live":
        return df
    table = lake.table(
        DATASET if "year" in columns else TableSpec(DATASET.name, key=())
    )
    table.overwrite(df)
    return table.read()
