"""Tests for exact and approximate vector search against a brute-force baseline."""

from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from tarn.llm import threshold_top_k
from tarn.llm.permutation_index import (
    InvertedFile,
    build_index,
    find_nearest_neighbours,
    filter_valid_vectors,
)
from tarn.llm.threshold_top_k import exact_top_k, quantize
from tests.llm.corpora import make_embeddings
from tests.support import collect_sorted_rows

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int, score_fn, sign: int
) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scored = (
            (
                score_fn(zip_longest(vectors[query_id], vectors[vec_id], fillvalue=0)),
                vec_id,
            )
            for vec_id in vectors
        )
        top_k = sorted(
            (sign * score, vec_id) for score, vec_id in scored if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, sign * score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def inner_product(pairs) -> int:
    return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in pairs)


def distance(pairs) -> float:
    return math.sqrt(sum((x - y) ** 2 for x, y in pairs))


@pytest.mark.parametrize(("lists", "shard_rows"), [(2, 150), (5, 10_000), (1, 8)])
def test_top_k_is_exact_with_ties_duplicates_and_edge_case_vectors(
    spark, lists, shard_rows
):
    rng = np.random.default_rng(lists)
    vectors = dict(enumerate(rng.normal(size=(400, 12)).astype(np.float32).tolist()))
    vectors |= dict.fromkeys(range(400, 600), [9.0] + [0.0] * 11)
    vectors |= {
        600: [0.0] * 12,
        620: [],
        640: [-1.0],
        660: [0.5] * 15,
        -20: [-0.0001] * 12,
    }
    quantized_df = quantize(
        make_embeddings(spark, [*vectors.items(), (0, vectors[0]), *INVALID_VECTORS]),
        1024,
    )
    result_df = exact_top_k(
        quantized_df.filter("vec_id % 20 = 0"),
        quantized_df,
        10,
        lists,
        block_queries=12,
        shard_rows=shard_rows,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors,
        [vec_id for vec_id in vectors if vec_id % 20 == 0],
        10,
        inner_product,
        -1,
    )


@pytest.mark.parametrize("size", [3.0, 2.0**18, 2.0**30])
@pytest.mark.parametrize("k", [2, 10])
def test_top_k_handles_negative_and_large_scores_and_fewer_than_k_candidates(
    spark, size, k
):
    vectors = {
        0: [size, 1 / 1024],
        1: [-3.0, 1 / 1024],
        2: [-3.0, 2 / 1024],
        3: [-1.0, -(2.0**18)],
    }
    quantized_df = quantize(make_embeddings(spark, list(vectors.items())), 1024)
    assert collect_sorted_rows(
        exact_top_k(quantized_df.filter("vec_id = 0"), quantized_df, k)
    ) == brute_force_top_k(vectors, [0], k, inner_product, -1)


def test_threshold_prunes_candidates_before_shuffle():
    matrix = np.random.default_rng(0).integers(-100, 100, (5001, 32))
    cutoff = int(np.sort(matrix[1:] @ matrix[0])[-10])
    block = pa.table({"query_id": [0], "vector": [matrix[0]], "cutoff": [cutoff]})
    shard = pa.table({"vec_id": np.arange(5001), "vector": list(matrix)})
    ((ids, bounds, _),) = threshold_top_k._entries_above_threshold(
        block, shard, k=10, lists=2
    )
    assert 10 <= len(ids) < 50 and (bounds >= matrix[ids] @ matrix[0]).all()


def test_index_reaches_90_percent_recall_on_random_vectors(spark):
    matrix = np.random.default_rng(1).normal(size=(12_000, 64)).astype(np.float32)
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float64)
    valid_df = filter_valid_vectors(
        make_embeddings(spark, list(enumerate(matrix.tolist())))
    )
    index = build_index(valid_df)
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(index, valid_df.filter("vec_id % 100 = 0"))
    )
    distances = {
        query_id: np.linalg.norm(matrix - matrix[query_id], axis=1)
        for query_id in range(0, len(matrix), 100)
    }
    true_pairs = {
        (query_id, vec_id)
        for query_id, query_distances in distances.items()
        for vec_id in query_distances.argsort()[1:11]
    }
    assert index.size == len(matrix) and len(neighbours) == len(true_pairs)
    assert len(
        true_pairs.intersection(
            (query_id, vec_id) for query_id, _, vec_id, _ in neighbours
        )
    ) >= 0.9 * len(true_pairs)
    assert all(
        score == pytest.approx(distances[query_id][vec_id], rel=1e-14)
        for query_id, _, vec_id, score in neighbours
    )


def test_nearest_neighbours_breaks_ties_by_id_and_excludes_invalid_vectors(spark):
    vectors = {
        0: [1.0, 2.0],
        1: [1.0],
        2: [1.0, 2.0, 0.5],
        **dict.fromkeys(range(3, 700), [4.0, 6.0]),
    }
    valid_df = filter_valid_vectors(
        make_embeddings(
            spark,
            [*vectors.items(), (0, vectors[0]), (800, [0.0, -0.0]), *INVALID_VECTORS],
        )
    )
    result_df = find_nearest_neighbours(
        build_index(valid_df),
        valid_df.filter("vec_id % 100 = 0"),
        block_queries=3,
        shard_rows=300,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, list(range(0, 700, 100)), 10, distance, 1
    )


def test_inverted_file_computes_footrule_distance():
    rng = np.random.default_rng(2)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(40)])
    ranks = np.array(
        [
            [[*permutation, pivot].index(pivot) for pivot in range(12)]
            for permutation in permutations
        ]
    )
    assert (
        InvertedFile(permutations, 12).footrule(permutations[3])
        == np.abs(ranks - ranks[3]).sum(axis=1)
    ).all()


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), *INVALID_VECTORS]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    quantized_df = quantize(make_embeddings(spark, rows), 1024)
    valid_df = filter_valid_vectors(make_embeddings(spark, rows))
    assert (
        collect_sorted_rows(exact_top_k(quantized_df, quantized_df))
        == collect_sorted_rows(find_nearest_neighbours(build_index(valid_df), valid_df))
        == []
    )
