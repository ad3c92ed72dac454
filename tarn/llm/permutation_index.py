"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots by distance in a similar order. Each vector is represented by its nearest
pivots, and each shard builds one posting list per pivot. A query scans only the posting lists of its own nearest
pivots, ranks rows by the Spearman footrule distance between pivot orders, and reranks the best by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.sql_text import column
from tarn.llm.batches import concat_ranges, segment_starts
from tarn.llm.samples import uniform
from tarn.llm.vectors import (
    BLOCK_QUERIES,
    SHARD_ROWS,
    SearchGrid,
    as_matrix,
    top_k_per_query,
    is_finite,
    max_dimension,
)
from tarn.storage.work import materialize_with_metrics


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a materialized table of `vec_id`, `vector` and `order` (the row's `prefix` nearest pivots)."""

    pivots: np.ndarray
    prefix: int
    rows: DataFrame
    size: int


def filter_valid_vectors(
    embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Select `vec_id` and `vector`, dropping null ids and vectors that are null, all-zero or have non-finite values."""
    is_valid = (
        column(id_column).isNotNull()
        & is_finite(column(vector))
        & F.exists(column(vector), lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(
        column(id_column).cast("long").alias("vec_id"), column(vector).alias("vector")
    )


def build_index(
    vectors: DataFrame, pivots: int = 2048, prefix: int = 128
) -> PermutationIndex:
    """Deduplicate and index `vectors`, which must have the schema returned by `filter_valid_vectors`.

    The pivots are a hash-based sample of at most `pivots` distinct vectors.
    """
    hashed = vectors.select("vector", uniform(F.xxhash64("vector")).alias("draw"))
    sampling_rate = (2 * pivots + 20) / max(
        1, hashed.agg(F.approx_count_distinct("draw")).first()[0]
    )
    sample = (
        hashed.filter(F.col("draw") < sampling_rate)
        .distinct()
        .orderBy("draw")
        .limit(pivots)
        .toArrow()["vector"]
    )
    pivot_matrix = as_matrix(sample, max_dimension(sample)).astype(np.float64)
    prefix = min(prefix, len(pivot_matrix))
    distinct_vectors = vectors.select("vec_id", "vector").distinct()
    materialized, metrics = materialize_with_metrics(
        _with_pivot_order(distinct_vectors, pivot_matrix, prefix), "permutations"
    )
    return PermutationIndex(pivot_matrix, prefix, materialized, metrics["rows"])


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    rerank_share: float = 0.125,
    block_queries: int = BLOCK_QUERIES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, `rank`, `vec_id`, `score` (Euclidean distance).

    Each shard reranks the `rerank_share` fraction of its rows with the lowest footrule distance, and at least 10 * `k`.
    The default achieves a recall of 0.9 even on unstructured vectors; clustered vectors need a much smaller fraction.

    A query's own id is excluded and ties go to the smaller id. A query with fewer than `k` candidates returns them
    all, and empty input returns no rows. Queries are deduplicated, and shorter vectors are zero-padded.
    """
    distinct_queries = queries.selectExpr("vec_id AS query_id", "vector").distinct()
    encoded_queries, metrics = materialize_with_metrics(
        _with_pivot_order(distinct_queries, index.pivots, index.prefix), "queries"
    )
    grid = SearchGrid.sized(metrics["rows"], index.size, block_queries, shard_rows)
    search = partial(
        _search_shard,
        pivots=len(index.pivots),
        prefix=index.prefix,
        k=k,
        rerank_share=rerank_share,
    )
    schema = pa.schema(
        [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
    )
    return top_k_per_query(
        grid.search(encoded_queries, index.rows, search, schema), k, F.asc("score")
    )


class InvertedFile:
    """Maps each pivot to the rows whose prefix contains it, along with its distance from the end of each prefix."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self._size, self._prefix = orders.shape
        self._lengths = np.bincount(orders.ravel(), minlength=pivots)
        self._starts = segment_starts(self._lengths)
        self._rows, ranks = np.divmod(
            np.argsort(orders.ravel(), kind="stable"), self._prefix
        )
        self._leads = self._prefix - ranks

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance from `order`. A pivot missing from a prefix ranks just past its end."""
        postings = concat_ranges(self._starts[order], self._lengths[order])
        query_weights = np.repeat(
            self._prefix - np.arange(self._prefix), self._lengths[order]
        )
        overlap = np.bincount(
            self._rows[postings],
            np.minimum(self._leads[postings], query_weights),
            self._size,
        )
        return self._prefix * (self._prefix + 1) - 2 * overlap.astype(np.int64)


def _with_pivot_order(df: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    half_squared_norms = (pivots**2).sum(axis=1) / 2

    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        dim = pivots.shape[1]
        matrix = as_matrix(vectors, max(dim, max_dimension(vectors)))[:, :dim]
        orders = np.empty((len(matrix), prefix), np.int32)
        for start in range(0, len(matrix) if prefix else 0, 512):
            distance_scores = (
                half_squared_norms - matrix[start : start + 512] @ pivots.T
            )
            nearest = np.argpartition(distance_scores, prefix - 1, axis=1)[:, :prefix]
            sort_indices = np.argsort(
                np.take_along_axis(distance_scores, nearest, axis=1), axis=1
            )
            orders[start : start + 512] = np.take_along_axis(
                nearest, sort_indices, axis=1
            )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * prefix, orders.ravel()
        )

    return df.withColumn(
        "order", F.arrow_udf(find_nearest_pivots, "array<int>")("vector")
    )


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    pivots: int,
    prefix: int,
    k: int,
    rerank_share: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    dim = max_dimension(block["vector"], shard["vector"])
    num_rows = shard.num_rows
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["vector"], dim).astype(np.float64)
    inverted_file = InvertedFile(as_matrix(shard["order"], prefix), pivots)
    num_candidates = min(num_rows, max(10 * k + 1, round(rerank_share * num_rows)))
    queries = zip(
        block["query_id"].to_numpy(),
        as_matrix(block["vector"], dim),
        as_matrix(block["order"], prefix),
    )
    for query_id, query, order in queries:
        candidates = np.argpartition(
            inverted_file.footrule(order) * num_rows + np.arange(num_rows),
            num_candidates - 1,
        )[:num_candidates]
        candidates = np.sort(candidates[ids[candidates] != query_id])
        distances = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        yield ids[candidates[top_k]], distances[top_k]
