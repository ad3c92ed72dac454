"""Filter URLs by the likelihood ratio of two character language models, using only DataFrame operations.

One Markov model is trained on accepted URLs and one on rejected URLs. Both are variable-order: a context is used
only if it occurs often enough in its class, and Witten-Bell smoothing interpolates each context with the next
shorter one. A URL's score is the mean difference in log-likelihood per character. The threshold is calibrated on
held-out labelled URLs. The models are stored as DataFrames, so they need not fit on a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.sql_text import column
from tarn.llm.urls import (
    Rule,
    match_rule,
    extract_host,
    extract_path,
    extract_query_and_fragment,
)
from tarn.operators.lookup import join_lookup
from tarn.storage.work import materialize, materialize_with_metrics

# Smoothing starts from a uniform distribution over this many characters.
ALPHABET_SIZE = 256
# Bin width for threshold calibration. Scores are mean log ratios, so the number of bins stays small.
SCORE_BIN_WIDTH = 0.002

_CLASS_CONDITIONS = {"accepted": "accepted", "rejected": "NOT accepted"}
_START, _END = "\x02", "\x03"


@dataclass(frozen=True)
class UrlModels:
    """Per-class (`context`, `symbol`) counts, plus each context's total count and number of distinct symbols."""

    order: int
    counts: DataFrame
    contexts: DataFrame
    threshold: float


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each page's URL, returning `page_id`, `host`, `path`, `rule`, `verdict` and `score`.

    A URL that matches a rule gets that rule's verdict and a null score, and is used as training data. Other URLs
    are blocked if they score below the threshold. URLs that are null or lack `://` are allowed by default, as are
    all unmatched URLs if either class has no training examples. Duplicate rows get the same verdict and are each
    counted, URLs are never truncated, and empty input returns no rows.
    """
    url_parts = pages.select(
        F.monotonically_increasing_id().alias("row"),
        column(id_column).alias("page_id"),
        extract_host(column(url_column)).alias("host"),
        extract_path(column(url_column)).alias("path"),
        extract_query_and_fragment(column(url_column)).alias("tail"),
    )
    with_rules = materialize(
        url_parts.withColumn("rule", match_rule(F.col("host"), F.col("path"), rules)),
        "urls",
    )
    texts = with_rules.selectExpr(
        "row", "concat(host, path, tail) AS text", "rule.verdict = 'allow' AS accepted"
    )
    models = fit_url_models(texts.filter("accepted IS NOT NULL"), order)
    scores = score_urls(texts.filter("accepted IS NULL AND text != ''"), models)
    model_verdict = F.when(F.col("score") < models.threshold, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("rule.verdict", model_verdict).alias("verdict")
    with_scores = with_rules.join(scores, "row", "left")
    return with_scores.select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), verdict, "score"
    )


def fit_url_models(
    labelled: DataFrame, order: int = 4, min_context_count: int = 3, folds: int = 5
) -> UrlModels:
    """Fit and calibrate both models on (`row`, `text`, `accepted`) rows, where `row` is unique.

    Contexts have up to `order` characters and must occur at least `min_context_count` times. One of `folds` folds is
    held out to calibrate the threshold, which is 0 if that fold is missing a class. Folds are assigned by a hash of
    the text, so duplicates stay in the same fold.
    """
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(folds)) == 0
    ngram_counts = _extract_ngrams(
        labelled.filter(~is_held_out), order, "accepted"
    ).groupBy("gram")
    ngram_counts = ngram_counts.agg(
        *(
            F.count_if(F.expr(condition)).alias(label)
            for label, condition in _CLASS_CONDITIONS.items()
        )
    )
    class_sums = [F.sum(label).alias(label) for label in _CLASS_CONDITIONS]
    all_order_counts = (
        _explode_contexts(ngram_counts, order)
        .groupBy("context", "symbol")
        .agg(*class_sums)
    )
    counts, metrics = materialize_with_metrics(
        all_order_counts, "url-counts", *class_sums
    )

    context_total_sql = (
        f"IF(sum({{0}}) >= IF(context = '', 1, {min_context_count}), sum({{0}}), NULL)"
    )
    contexts = counts.groupBy("context").agg(
        *(
            F.expr(context_total_sql.format(label)).alias(f"{label}_total")
            for label in _CLASS_CONDITIONS
        ),
        *(
            F.count_if(F.col(label) > 0).alias(f"{label}_variety")
            for label in _CLASS_CONDITIONS
        ),
    )
    contexts = materialize(
        contexts.filter("coalesce(accepted_total, rejected_total) IS NOT NULL"),
        "url-contexts",
    )
    models = UrlModels(order, counts, contexts, float("-inf"))
    if not all(metrics[label] for label in _CLASS_CONDITIONS):
        return models
    calibration = labelled.filter(is_held_out)
    return replace(
        models,
        threshold=_find_best_threshold(
            score_urls(calibration, models).join(calibration, "row")
        ),
    )


def score_urls(urls: DataFrame, models: UrlModels) -> DataFrame:
    """Score (`row`, `text`) rows. A positive `score` means the text is more likely under the accepted model."""
    ngrams = _extract_ngrams(urls, models.order, "row")
    # Smooth each distinct n-gram once, regardless of how many URLs contain it.
    ngram_contexts = _explode_contexts(
        materialize(ngrams.select("gram").distinct(), "url-grams"), models.order
    )
    matched_contexts = join_lookup(
        ngram_contexts, models.contexts, ["context"], "inner"
    )
    with_counts = join_lookup(
        matched_contexts,
        models.counts,
        ["context", "symbol"],
        skewed_like=ngram_contexts,
    )
    stat_columns = [
        f"{label}{suffix}"
        for label in _CLASS_CONDITIONS
        for suffix in ("", "_total", "_variety")
    ]
    log_ratios = (
        with_counts.groupBy("gram").agg(
            F.array_sort(
                F.collect_list(F.struct(F.length("context"), *stat_columns))
            ).alias("levels")
        )
        # Round to integer millionths so the sum doesn't depend on row order.
        .selectExpr(
            "gram",
            f"int(round(1e6 * ln({_witten_bell_sql('accepted')} / {_witten_bell_sql('rejected')}))) AS ratio",
        )
    )
    scored_ngrams = join_lookup(ngrams, materialize(log_ratios, "url-ratios"), ["gram"])
    return scored_ngrams.groupBy("row").agg(
        (F.sum("ratio") / F.count("*") / 1e6).alias("score")
    )


def _extract_ngrams(urls: DataFrame, order: int, passthrough_column: str) -> DataFrame:
    """Explode each text into n-grams: every character and the end marker, with the `order` preceding characters."""
    padded = F.concat(F.lit(_START * order), "text", F.lit(_END))
    # A lookahead extracts the overlapping n-grams in one pass; `substring` would rescan the text for each.
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return urls.select(passthrough_column, F.explode(ngrams).alias("gram"))


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    contexts = F.array(
        *(
            F.substring("gram", order + 1 - length, length)
            for length in range(order + 1)
        )
    )
    return ngrams.select(
        "*",
        F.explode(contexts).alias("context"),
        F.substring("gram", order + 1, 1).alias("symbol"),
    )


def _witten_bell_sql(label: str) -> str:
    """Build SQL for Witten-Bell interpolation over `levels`, from the empty context to the class's longest one."""
    interpolated = f"(coalesce(at.{label}, 0) + at.{label}_variety * shorter) / (at.{label}_total + at.{label}_variety)"
    return f"aggregate(levels, {1 / ALPHABET_SIZE}D, (shorter, at) -> coalesce({interpolated}, shorter))"


def _find_best_threshold(scored: DataFrame) -> float:
    """Return the threshold between score bins that maximizes balanced accuracy. Ties go to the one closest to 0."""
    bins = scored.groupBy(F.floor(F.col("score") / SCORE_BIN_WIDTH).alias("bin"))
    bins = bins.agg(
        *(
            F.count_if(F.expr(condition)).alias(label)
            for label, condition in _CLASS_CONDITIONS.items()
        )
    )
    cdf_sql = "try_divide(sum({0}) OVER (ORDER BY bin), sum({0}) OVER ())"
    thresholds = bins.selectExpr(
        f"(bin + 1 + lead(bin) OVER (ORDER BY bin)) / 2 * {SCORE_BIN_WIDTH}D AS cut",
        f"{cdf_sql.format('rejected')} - {cdf_sql.format('accepted')} AS gain",
    )
    best = (
        thresholds.filter("cut IS NOT NULL AND gain > 0")
        .orderBy(F.desc("gain"), F.abs("cut"), "cut")
        .first()
    )
    return best["cut"] if best else 0.0
