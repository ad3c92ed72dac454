"""Tests for SimHash fingerprints, edges and near-duplicate groups against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tarn.llm.components import EDGE_SCHEMA, connected_components
from tarn.llm.simhash import (
    SimHashOptions,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    build_variant_masks,
)
from tests.llm.corpora import make_documents
from tests.support import make_df, collect_sorted_rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_component_labels(
    fingerprints: list[int], labels: list, max_bits: int
) -> list:
    values = np.array(fingerprints, np.int64).view(np.uint64)
    adjacency = [
        np.flatnonzero(np.bitwise_count(values ^ value) <= max_bits) for value in values
    ]
    while labels != (
        new_labels := [
            min(labels[neighbour] for neighbour in neighbours)
            for neighbours in adjacency
        ]
    ):
        labels = new_labels
    return labels


@pytest.fixture(scope="module")
def rows(odd_rows) -> list[tuple]:
    """Return edge-case rows plus a chain of near-duplicates, each differing from the previous one by one word."""
    words = [f"word{i}" for i in range(900)]
    chain = []
    for step in range(60):
        words[step * 15] = "changed"
        chain.append((200 - step, " ".join(words)))
    return [*odd_rows, *chain, (300, chain[0][1].upper().replace(" ", "\t\n"))]


def test_groups_match_all_pairs_reference(spark, rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_component_labels(
        fingerprints, [(doc_id is None, doc_id) for doc_id, _ in rows], 4
    )
    expected = [
        (doc_id, value, label)
        for (doc_id, _), value, (_, label) in zip(rows, fingerprints, labels)
    ]
    assert Counter(
        collect_sorted_rows(find_near_duplicate_groups(make_documents(spark, rows)))
    ) == Counter(expected)
    assert len(set(labels)) < len(set(fingerprints)) - 20


def test_deduplication_keeps_one_full_row_per_group(spark, rows, no_broadcast):
    documents = make_documents(spark, rows)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_component_labels(
        fingerprints, [(doc_id is None, doc_id) for doc_id, _ in rows], 4
    )
    expected = {
        row
        for row in collect_sorted_rows(documents)
        if (row[0] is None, row[0]) in labels
    }
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns and Counter(
        collect_sorted_rows(deduplicated_df)
    ) == Counter(expected)


@pytest.mark.parametrize(("max_bits", "block_size"), [(4, 16), (3, 512), (1, 4)])
def test_edges_preserve_connectivity_without_quadratic_growth_in_dense_clusters(
    spark, max_bits, block_size
):
    rng = random.Random(max_bits)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    dense_cluster = [centres[0] ^ i << 58 for i in range(64)] + [
        flip_bits(centres[0], 2) for _ in range(400)
    ]
    neighbours = [
        flip_bits(centre, rng.choice([1, max_bits, max_bits + 1])) for centre in centres
    ]
    fingerprints = sorted(set(map(signed, centres + dense_cluster + neighbours)))
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = build_fingerprint_edges(
        fingerprints_df, SimHashOptions(max_bits=max_bits, block_size=block_size)
    )
    expected = [
        pair
        for pair in zip(
            fingerprints,
            reference_component_labels(fingerprints, fingerprints, max_bits),
        )
        if pair[0] != pair[1]
    ]
    assert collect_sorted_rows(connected_components(edges)) == expected
    assert edges.count() < 8 * len(fingerprints)


def test_extended_variants_produce_same_components(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(300)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), i % 6)) for i in range(1200)
    )
    fingerprints = sorted(
        {signed(rng.choice(centres) ^ mask) for mask in flip_masks}
        | set(map(signed, centres))
    )
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = build_fingerprint_edges(
        fingerprints_df, SimHashOptions(block_size=4, chance_matches=0)
    )
    expected = [
        pair
        for pair in zip(
            fingerprints, reference_component_labels(fingerprints, fingerprints, 4)
        )
        if pair[0] != pair[1]
    ]
    assert collect_sorted_rows(connected_components(edges)) == expected


@pytest.mark.parametrize("extended", [False, True])
def test_variants_cover_all_differences_within_hamming_distance_four(extended):
    bits = [1 << bit for bit in range(64)]
    uncovered = np.array(
        [sum(subset) for count in range(1, 5) for subset in combinations(bits, count)],
        np.uint64,
    )
    for wildcard, _, mask in build_variant_masks(4, extended):
        is_compared = (uncovered >> wildcard & 1 == 1) | (wildcard in (0, 21, 42))
        uncovered = uncovered[~(is_compared & (uncovered & mask == 0))]
    assert not len(uncovered)


def test_extended_variants_reduce_random_collision_rate():
    base_rate, extended_rate = (
        sum(0.5 ** mask.bit_count() for *_, mask in build_variant_masks(4, extended))
        for extended in (False, True)
    )
    assert base_rate > 300 * extended_rate


def test_path_and_star_graphs_each_form_one_component(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    nodes = random.Random(5).sample(range(-500, 500), 150)
    edges = [*pairwise(nodes), *((700, leaf) for leaf in range(600, 690)), (900, 900)]
    components = connected_components(
        make_df(spark, EDGE_SCHEMA, edges * 2), edges_at_once=8
    )
    expected = [(node, min(nodes)) for node in sorted(nodes)[1:]] + [
        (node, 600) for node in (*range(601, 690), 700)
    ]
    assert collect_sorted_rows(components) == expected


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_documents(spark, []))) == []
    )
