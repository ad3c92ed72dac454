"""Bounded, deterministic corpus sampling for fitting small models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.operators.lookup import join_lookup
from tarn.storage.work import materialize


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (F.shiftright(hash_value, 12) + 0.5) / 2.0**52 + 0.5


def sample_excerpts(documents: DataFrame, per_label: int, chars: int) -> pa.Table:
    """Sample up to `per_label` excerpts per label, each up to `chars` characters, from (`id`, `label`, `text`) rows.

    A hash of the id selects both the documents and the excerpt offsets, so the sample is independent of
    partitioning. A first pass over the ids sets each label's sampling rate, so few extra texts are shuffled,
    regardless of the number of tasks.
    """
    rate = (2 * per_label + 20) / F.approx_count_distinct("draw")
    hashed = documents.withColumn("draw", F.xxhash64("id"))
    label_window = Window.partitionBy("label")
    rates = materialize(hashed.groupBy("label").agg(rate.alias("rate")), "sample")
    sampled = join_lookup(hashed, rates, ["label"], "inner").filter(
        uniform(F.col("draw")) < F.col("rate")
    )
    start_sql = f"1 + pmod(draw, greatest(1, length(text) - {chars - 1}))"
    return (
        sampled.selectExpr(
            "label",
            "draw",
            f"coalesce(substring(text, int({start_sql}), {chars}), '') AS text",
        )
        .withColumn("place", F.row_number().over(label_window.orderBy("draw", "text")))
        .filter(F.col("place") <= per_label)
        .toArrow()
        .sort_by([("label", "ascending"), ("place", "ascending")])
        .select(["label", "text"])
    )
