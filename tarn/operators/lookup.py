"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.sql_text import quoted
from tarn.operators.sizes import fits_broadcast, get_shuffle_partitions

HOT_KEY_FRACTION = 0.002

# Salts are hashed to partitions, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join `df` to `lookup_df`, which has few rows per join key.

    The lookup table is broadcast if it is small enough. Otherwise the join is salted: one pass finds the hot
    keys holding over `HOT_KEY_FRACTION` of the rows (at most 500, including null), each gets salts in proportion
    to its frequency, and only their lookup rows are replicated. Milder skew is left to adaptive query execution
    (AQE), which can split this join because both sides are freshly shuffled.

    If `df` is expensive to compute twice, pass a cheaper DataFrame as `skewed_like` for hot key detection. The
    result doesn't depend on which keys are treated as hot.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)

    # Both sides must agree on which keys are hot, even if one stores them as a wider type.
    dtypes = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({quoted(name)} AS {dtypes[name]})' for name in on)})"
    keys_df = (df if skewed_like is None else skewed_like).selectExpr(
        f"{key_hash} AS key"
    )
    total, top_keys = keys_df.selectExpr(
        "count(*)", f"approx_top_k(key, {round(1 / HOT_KEY_FRACTION)})"
    ).first()
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    hot_entries = [
        f"{key}L, {ceil(num_salts * n / total)}"
        for key, n in top_keys
        if n > max(1, HOT_KEY_FRACTION * total)
    ]
    if not hot_entries:
        return df.join(lookup_df, list(on), how)
    salts_per_key = F.expr(
        f"coalesce(try_element_at(map({', '.join(hot_entries)}), {key_hash}), 1)"
    )
    # Derive the salt from the row's values and partition id, so it is deterministic across task retries
    # but still distributes duplicate rows.
    hashable_cols = [
        quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), salts_per_key
    ).cast("int")
    salted_df = df.withColumn("_salt", F.when(salts_per_key > 1, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
