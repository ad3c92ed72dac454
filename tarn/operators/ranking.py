"""Exact ranks and quantiles without sorting a whole group in one task.

Values are first bucketed into magnitude bands and counted. Cumulative counts give each band's offset
in the sort order, so only the values within one narrow band are ever sorted together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.numbers import Number, magnitude_bucket
from tarn.operators.lookup import join_lookup
from tarn.storage.work import materialize

TIE_SPLITS = 1024
SLOTS_PER_BAND = 10_000


def percent_rank_sql(query: str, value: Number, key: str, *other_columns: str) -> str:
    """Build SQL that adds `percentile` (nulls rank highest) and the `Number` `grand_total` to the rows of `query`.

    This is a scalable `percent_rank() OVER (ORDER BY value)` that can still be used as a view. The only
    unpartitioned window and the only broadcast use the band totals, whose row count is bounded. Each band
    sorts only the totals of its `SLOTS_PER_BAND` slots, and tied values are salted into up to `TIE_SPLITS`
    groups, so neither a band nor a value held by a third of the rows is concentrated in one task. Including
    all `other_columns` in the salt hash keeps every use of `query` identical, which lets Spark
    compute it once.
    """
    cumulative_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    hash_cols = ", ".join([key, *other_columns])
    # A sum of doubles may differ in its last digit between evaluations, so such rows are matched on `key`.
    salt = f"IF({value.rest} IS NULL, pmod(xxhash64({hash_cols}), {TIE_SPLITS}), xxhash64({key}))"
    return f"""
        WITH shares AS (SELECT *, {salt} AS share FROM ({query})),
        ties AS (
            SELECT {value.exact} AS tied_value, share, max({value.real}) AS size, count(*) AS members,
                   {magnitude_bucket(f"max({value.real})")} AS band, {", ".join(value.sum.select_as("subtotal"))},
                   {magnitude_bucket(f"max({value.real})", SLOTS_PER_BAND)} AS slot
            FROM shares GROUP BY {value.exact}, share),
        bands AS (
            SELECT band,
                   sum(sum(members)) OVER (ORDER BY band {cumulative_frame}) - sum(members) AS below_band,
                   sum(sum(members)) OVER () AS population,
                   sum(sum(subtotal)) OVER () AS grand_total,
                   sum(sum(subtotal_rest)) OVER () AS grand_total_rest
            FROM ties GROUP BY band),
        slots AS (
            SELECT band, slot,
                   sum(sum(members)) OVER (PARTITION BY band ORDER BY slot {cumulative_frame}) - sum(members) AS below_slot
            FROM ties GROUP BY band, slot),
        places AS (
            SELECT tied_value, share, band, slot,
                   sum(members) OVER (PARTITION BY band, slot ORDER BY size, tied_value {cumulative_frame})
                   - sum(members) OVER (PARTITION BY band, slot, size, tied_value) AS below_in_slot
            FROM ties)
        SELECT /*+ BROADCAST(bands) */ shares.*, grand_total, grand_total_rest,
               coalesce(try_divide(below_band + nvl(below_slot, 0) + below_in_slot, population - 1), 0) AS percentile
        FROM places
        LEFT JOIN slots ON places.band = slots.band AND places.slot = slots.slot
        JOIN shares ON shares.{value.exact} <=> places.tied_value AND shares.share = places.share
        JOIN bands ON places.band = bands.band"""


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Mapping[str, float],
    magnitude: str | None = None,
) -> DataFrame:
    """Compute exact quantiles per group, one column each. Quantile p of n values is the value at rank ceil(p * n).

    The first pass finds the band containing each target rank, and the second counts only the values in those
    bands. Both shuffle counts rather than rows. Null groups and values are excluded. A non-numeric `value`
    needs a `magnitude` expression that is monotonically non-decreasing in it.
    """
    values = df.filter(f"{group} IS NOT NULL AND {value} IS NOT NULL").selectExpr(
        group, f"{value} AS value", f"{magnitude_bucket(magnitude or value)} AS band"
    )
    bands = (
        values.groupBy(group, "band")
        .count()
        .withColumn(
            "below",
            F.sum("count").over(Window.partitionBy(group).orderBy("band"))
            - F.col("count"),
        )
        .withColumn("size", F.sum("count").over(Window.partitionBy(group)))
    )
    ranks = {
        name: f"greatest(ceil(size * {quantile!r}), 1)"
        for name, quantile in quantiles.items()
    }
    conditions = {
        name: f"{rank} > below AND {rank} <= below + count"
        for name, rank in ranks.items()
    }
    target_bands = bands.filter(
        " OR ".join(f"({cond})" for cond in conditions.values())
    ).select(group, "band", "below", "size")

    band_window = Window.partitionBy(group, "band").orderBy("value")
    candidates = (
        join_lookup(
            values,
            materialize(target_bands, "quantile-bands"),
            [group, "band"],
            "inner",
        )
        .groupBy(group, "band", "below", "size", "value")
        .count()
        .withColumn(
            "below", F.col("below") + F.sum("count").over(band_window) - F.col("count")
        )
    )
    return candidates.groupBy(group).agg(
        *(
            F.expr(f"max(IF({cond}, value, NULL)) AS {name}")
            for name, cond in conditions.items()
        )
    )
