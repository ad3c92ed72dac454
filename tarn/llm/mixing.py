"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

A source with a sampling rate of 2.3 contributes two full copies of every document, plus a sample for the
remaining 0.3. Each document has an inclusion probability and a uniform random draw; the sample is the fixed number
of documents with the smallest odds ratio (odds of the draw divided by odds of inclusion).

Targets are word counts, which a fixed-size sample only meets if its documents are similar in length. Sampling is
therefore stratified by narrow size classes, and large classes are split into hash buckets (the `lane` column),
which also prevents a dominant source from skewing a single task. Selection depends only on a document's own
columns and two small lookup tables, so texts never need to be joined back by id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.sql_text import column
from tarn.llm.samples import uniform
from tarn.operators.lookup import join_lookup
from tarn.storage.work import materialize, materialize_with_metrics

CLASSES_PER_DOUBLING = 2

_CLASS_KEY = ["source_key", "size_class"]
_STRATUM_KEY = [*_CLASS_KEY, "lane"]

# Fold over a source's size classes from longest to shortest, rounding each class's share of the remaining word
# budget to a whole number of documents. Short documents thus absorb the rounding error from the few long ones.
# Sampling a fraction f has an expected word count of f * words + f * (1 - f) * tilt.
_REMAINING_SHARE = "least(1D, greatest(0D, try_divide(rest.wanted, rest.words)))"
_UNROUNDED_FRACTION = f"{_REMAINING_SHARE} * (1 - (1 - {_REMAINING_SHARE}) * this.tilt / greatest(this.words, 1))"
_FRACTION = f"(round(this.members * {_UNROUNDED_FRACTION}) / this.members)"
_FRACTIONS = f"""aggregate(
    class,
    struct(target - whole * source_size AS wanted, source_size AS words, CAST(array() AS array<double>) AS fractions),
    (rest, this) -> struct(
        rest.wanted - {_FRACTION} * (this.words + (1 - {_FRACTION}) * this.tilt) AS wanted,
        rest.words - this.words AS words,
        array_append(rest.fractions, {_FRACTION}) AS fractions
    )
).fractions"""


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings and input column names for source mixing.

    The output has `share` times the corpus word count, with each source capped at `max_repeats` times its own.
    `preference` optionally names a score column from 0 to 1, such as quality, that raises a document's inclusion
    probability within its source and size class; null is treated as 0. By default, the longer documents in a class
    are preferred.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    preference: str | None = None
    id_column: str = "doc_id"
    source: str = "source"
    text: str = "text"


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: tuple[float, ...], source: str = "source"
) -> DataFrame:
    """Return `source` and `weight` rows, cycling through `weight_cycle` over sources in code point order, null last."""
    sources = (
        documents.select(column(source).alias("source"))
        .distinct()
        .withColumn("key", _source_key("source"))
    )
    # Range boundaries are sampled, so materialize the partition ids before two query plans depend on them.
    partitioned = materialize(
        sources.repartitionByRange("key").withColumn("block", F.spark_partition_id()),
        "sources",
    )
    partition_offset = F.sum("count").over(Window.orderBy("block")) - F.col("count")
    offsets = (
        partitioned.groupBy("block")
        .count()
        .select("block", partition_offset.alias("before"))
    )
    source_index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("block").orderBy("key"))
        - 1
    )
    weight = F.lit([float(value) for value in weight_cycle])[
        (source_index % len(weight_cycle)).cast("int")
    ]
    return partitioned.join(offsets, "block").select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, the word counts `size`, `source_size`, `target` and `taken`, and `copies` for each input row.

    `weights` has one `source` and `weight` row per source. Null is treated as a regular source, and a source with no
    weight contributes nothing. A capped source's shortfall is redistributed to the others by weight. A source's
    sampled word count differs from its target only by minor sampling noise, unless one document dominates the source.

    A null or empty text has size 0 and no copies. Duplicate rows each count towards their source's size and share a
    random draw, so they get the same number of copies. The result is independent of partitioning, and empty input
    returns no rows.
    """
    sizes = materialize(_with_sizes(documents, config).drop("document"), "sizes")
    return _with_copies(sizes, sizes, weights, config).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of `documents` by its `plan_mix` copy count, preserving all columns."""
    sized_docs = _with_sizes(documents, config)
    planned_docs = _with_copies(
        sized_docs, materialize(sized_docs.drop("document"), "sizes"), weights, config
    )
    return planned_docs.selectExpr(
        "document", "explode(array_repeat(0, copies))"
    ).select("document.*")


def _source_key(source: str) -> Column:
    """Build a non-null join key that sorts the null source after all named sources."""
    return F.coalesce(F.concat(F.lit("+"), column(source).cast("string")), F.lit("-"))


def _with_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce(column(config.text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    sized_docs = documents.select(
        F.struct(*map(column, documents.columns)).alias("document"),
        column(config.id_column).alias("doc_id"),
        _source_key(config.source).alias("source_key"),
        # Wrap the word count in a generator so it is evaluated once, however many downstream expressions use it.
        F.explode(F.array(word_count)).alias("size"),
    )
    log_size = F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING
    preference = (
        F.col("document")[config.preference].cast("double")
        if config.preference
        else log_size % 1
    )
    clamped_preference = F.least(
        F.greatest(F.nanvl(preference, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)
    )
    # Cast to decimal so that sums don't depend on row order.
    decimal_preference = clamped_preference.cast("decimal(5, 4)")
    return sized_docs.withColumns(
        {"size_class": F.floor(log_size).cast("int"), "preference": decimal_preference}
    )


def _with_copies(
    df: DataFrame, sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add `copies` to `df` using the sampling design computed from `sizes`, the same documents without their text."""
    size_classes = _plan_size_classes(sizes, weights, config)
    sizes_with_odds = _with_odds(sizes, size_classes, sizes, config)
    cutoffs = materialize(_compute_cutoffs(sizes_with_odds), "cutoffs")
    df_with_odds = (
        sizes_with_odds if df is sizes else _with_odds(df, size_classes, sizes, config)
    )
    copies = F.expr("IF(size = 0, 0, whole + IF(odds_ratio <= cutoff, 1, 0))").cast(
        "int"
    )
    return join_lookup(
        df_with_odds, cutoffs, _STRATUM_KEY, skewed_like=sizes_with_odds
    ).withColumn("copies", copies)


def _plan_size_classes(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the number of full copies (`whole`) and the sampling `fraction` for each source and size class."""
    class_totals = sizes.groupBy(_CLASS_KEY).agg(
        F.count("*").alias("members"),
        F.sum("size").alias("words"),
        F.avg("preference").cast("double").alias("mean_preference"),
        F.sum(F.col("size") * F.col("preference"))
        .cast("double")
        .alias("preferred_words"),
    )
    class_totals = materialize(
        class_totals.withColumn(
            "tilt", F.expr("preferred_words - words * mean_preference")
        ),
        "classes",
    )
    class_stats = F.struct("size_class", "members", "words", "mean_preference", "tilt")
    sampling_rate = F.expr("coalesce(try_divide(target, source_size), 0)")
    design = (
        class_totals.groupBy("source_key")
        .agg(F.sort_array(F.collect_list(class_stats), asc=False).alias("class"))
        .join(_compute_source_targets(class_totals, weights, config), "source_key")
        .withColumn("whole", F.floor(sampling_rate))
        .withColumn("fraction", F.expr(_FRACTIONS))
        .selectExpr(
            "source_key",
            "source_size",
            "target",
            "whole",
            "inline(arrays_zip(class, fraction))",
        )
        # Both the bucket count and the documents per bucket grow only with the square root of the class size.
        .selectExpr(
            "*",
            "class.size_class",
            "class.mean_preference",
            "ceil(sqrt(class.members) / 8) AS lanes",
        )
    )
    return materialize(design.drop("class"), "design")


def _compute_source_targets(
    class_totals: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    keyed_weights = weights.select(
        _source_key("source").alias("source_key"), F.col("weight").cast("double")
    )
    sources = (
        class_totals.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"))
        .join(keyed_weights, "source_key", "left")
    )
    sources, metrics = materialize_with_metrics(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))),
        "sources",
        F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"),
    )
    cap = F.col("source_size") * config.max_repeats
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            (config.share * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source_key",
                "source_size",
                F.least(F.col("weight") * level, cap).alias("target"),
            )
        level = next_level


def _with_odds(
    df: DataFrame, size_classes: DataFrame, sizes: DataFrame, config: MixConfig
) -> DataFrame:
    # Centre the preference on the class mean so the probabilities sum to the class's sample size and stay in [0, 1].
    inclusion_prob = F.expr(
        "fraction + fraction * (1 - fraction) * (preference - mean_preference)"
    )
    draw = uniform(F.xxhash64(F.lit(config.seed), "doc_id"))
    return join_lookup(df, size_classes, _CLASS_KEY, skewed_like=sizes).withColumns(
        {
            "lane": F.pmod(
                F.xxhash64("doc_id", F.lit(config.seed), F.lit("lane")), F.col("lanes")
            ),
            "inclusion": inclusion_prob,
            "odds_ratio": F.try_divide(
                draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob
            ),
        }
    )


def _compute_cutoffs(sizes_with_odds: DataFrame) -> DataFrame:
    """Return the largest odds ratio included in each bucket's sample.

    Expected counts are rounded cumulatively across buckets so that they sum to the class's sample size.
    """
    eligible = sizes_with_odds.filter("fraction > 0")
    running_total = F.sum("expected").over(
        Window.partitionBy(_CLASS_KEY).orderBy("lane")
    )
    sample_sizes = (
        eligible.groupBy(_STRATUM_KEY)
        .agg(F.sum(F.col("inclusion").cast("decimal(18, 12)")).alias("expected"))
        .select(
            *_STRATUM_KEY,
            (F.round(running_total) - F.round(running_total - F.col("expected")))
            .cast("int")
            .alias("sample_size"),
        )
    )
    rank = F.row_number().over(Window.partitionBy(_STRATUM_KEY).orderBy("odds_ratio"))
    ranked = eligible.select(
        *_STRATUM_KEY, F.col("odds_ratio").alias("cutoff"), rank.alias("place")
    )
    return (
        ranked.join(sample_sizes, _STRATUM_KEY)
        .filter("place = sample_size")
        .select(*_STRATUM_KEY, "cutoff")
    )
