"""Exact top-k by inner product with the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Dimensions are assigned round-robin to a few lists, so a row's score is the sum of its partial scores in each list.

1. Each shard returns the top rows of each list. The k-th best total among them is the cutoff, a lower bound on
   the scores in the result.
2. A row that meets the cutoff has a partial score of at least cutoff / lists. The cutoff is sent to every shard,
   which reports only the partial scores that meet a uniform threshold derived from it. Unreported partial scores
   are below that threshold, which gives an upper bound on each row's score.
3. Rows reported in all lists raise the cutoff. The few others whose upper bound still meets it are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.sql_text import column
from tarn.llm.vectors import (
    BLOCK_QUERIES,
    SHARD_ROWS,
    SearchGrid,
    as_matrix,
    top_k_per_query,
    is_finite,
    max_dimension,
)
from tarn.storage.work import materialize, materialize_with_metrics

_HEADS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
# `score` is exact when `complete` is true, and an upper bound otherwise.
_ENTRIES_SCHEMA = _HEADS_SCHEMA.append(pa.field("complete", pa.bool_()))


def quantize(
    embeddings: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize each component x to floor(`scale` * x), returning `vec_id` and `vector`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    valid_embeddings = embeddings.filter(
        is_finite(column(vector_column)) & column(id_column).isNotNull()
    )
    quantized = F.transform(
        column(vector_column), lambda x: F.floor(x.cast("double") * scale)
    )
    return valid_embeddings.select(
        column(id_column).cast("long").alias("vec_id"), quantized.alias("vector")
    )


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    lists: int = 2,
    block_queries: int = BLOCK_QUERIES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need the columns produced by `quantize`; other columns are ignored. A query never matches its own
    id, and ties go to the smaller id. A query with fewer than `k` candidates returns them all, and empty input
    returns no rows. Rows are deduplicated and shorter vectors are zero-padded. A score that overflows a long
    raises an error instead of wrapping. The remaining arguments only affect performance.
    """
    distinct_queries, query_metrics = materialize_with_metrics(
        queries.selectExpr("vec_id AS query_id", "vector").distinct(), "queries"
    )
    candidates, candidate_metrics = materialize_with_metrics(
        _prune_duplicate_vectors(vectors, k), "vectors"
    )
    grid = SearchGrid.sized(
        query_metrics["rows"], candidate_metrics["rows"], block_queries, shard_rows
    )

    heads = grid.search(
        distinct_queries,
        candidates,
        partial(_get_list_heads, k=k, lists=lists),
        _HEADS_SCHEMA,
    )
    with_cutoff = distinct_queries.join(_compute_cutoffs(heads, k), "query_id", "left")

    entries = grid.search(
        with_cutoff,
        candidates,
        partial(_entries_above_threshold, k=k, lists=lists),
        _ENTRIES_SCHEMA,
    )
    entries = materialize(entries, "entries")
    complete = entries.filter("complete").drop("complete")

    incomplete = entries.filter("NOT complete").join(
        _compute_cutoffs(complete, k), "query_id", "left"
    )
    rescored = (
        incomplete.filter("cutoff IS NULL OR score >= cutoff")
        .join(distinct_queries.withColumnRenamed("vector", "query"), "query_id")
        .join(candidates, "vec_id")
        .select("query_id", "vec_id", _inner_product("query", "vector").alias("score"))
    )
    return top_k_per_query(complete.unionByName(rescored), k, F.desc("score"))


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep only the k + 1 smallest ids per distinct vector, since ties break by id and one may be the query."""
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.select("vec_id", "vector", rank.alias("place"))
        .filter(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _compute_cutoffs(scored: DataFrame, k: int) -> DataFrame:
    kth_best = top_k_per_query(scored, k, F.desc("score")).filter(F.col("rank") == k)
    return kth_best.selectExpr("query_id", "score AS cutoff")


def _inner_product(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> coalesce(x * y, 0)), 0L, (sum, term) -> sum + term)"
    )


def _build_score_lists(
    block: pa.Table, shard: pa.Table, lists: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's candidate ids in the shard and their partial scores, as a matrix with one row per list."""
    dimension = max_dimension(block["vector"], shard["vector"])
    queries = as_matrix(block["vector"], dimension)
    vectors = as_matrix(shard["vector"], dimension)
    # float64 multiplication is fastest, and is exact for integers below 2 ** 53.
    score_bound = (
        np.linalg.norm(queries.astype(float), axis=1).max()
        * np.linalg.norm(vectors.astype(float), axis=1).max()
    )
    score_dtype = np.int64 if score_bound < 2**61 else object
    compute_dtype = np.float64 if score_bound < 2**52 else score_dtype
    submatrices = [
        vectors[:, offset::lists].T.astype(compute_dtype, order="C")
        for offset in range(lists)
    ]
    ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    for start in range(0, len(queries), 64):
        query_batch = queries[start : start + 64]
        products = [
            query_batch[:, offset::lists].astype(compute_dtype) @ submatrices[offset]
            for offset in range(lists)
        ]
        for query_id, partial_scores in zip(
            query_ids[start:], np.stack(products, axis=1).astype(score_dtype)
        ):
            not_self = ids != query_id
            yield (
                (ids, partial_scores)
                if not_self.all()
                else (ids[not_self], partial_scores[:, not_self])
            )


def _get_list_heads(
    block: pa.Table, shard: pa.Table, k: int, lists: int
) -> Iterator[tuple[np.ndarray, ...]]:
    # Partial scores can be negative, so a sum over only some lists is not a lower bound. Sum over all lists instead.
    for ids, partial_scores in _build_score_lists(block, shard, lists):
        top_indices = (
            np.unique(np.argpartition(partial_scores, -k, axis=1)[:, -k:])
            if len(ids) > k
            else np.arange(len(ids))
        )
        yield ids[top_indices], partial_scores[:, top_indices].sum(axis=0)


def _entries_above_threshold(
    block: pa.Table, shard: pa.Table, k: int, lists: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Aggregate the reported partial scores per row, pruning rows by their upper bound before the shuffle."""
    for cutoff, (ids, partial_scores) in zip(
        block["cutoff"].to_pylist(), _build_score_lists(block, shard, lists)
    ):
        if cutoff is None:
            yield ids, partial_scores.sum(axis=0), np.ones(len(ids), bool)
            continue
        # Use half the highest safe threshold: more partial scores are reported, and the bounds prune far more rows.
        threshold = (cutoff - abs(cutoff) // 2) // lists
        is_reported = partial_scores >= threshold
        upper_bounds = np.where(is_reported, partial_scores, threshold - 1).sum(axis=0)
        candidates = np.flatnonzero(upper_bounds >= cutoff)
        candidates = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
        is_complete = is_reported[:, candidates].all(axis=0)
        may_be_top_k = np.cumsum(is_complete) - is_complete < k
        yield ids[candidates[may_be_top_k]], upper_bounds[
            candidates[may_be_top_k]
        ], is_complete[may_be_top_k]
