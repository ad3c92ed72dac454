"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures (Zhang et al., 2013).

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k differs by at most one bit
in some segment. Each segment is indexed under every variant with one bit replaced by a wildcard, which turns the
search into an equi-join. Segments are twice as wide as in an exact-segment index, so they collide far less often.

With billions of fingerprints, even these variants see many random collisions. Each is then indexed several times,
extended by one part of the bits outside its segment. There are more parts than remaining differing bits, so at
least one part matches exactly.

Identical fingerprints are indexed once. Fingerprints that share a variant are joined in bounded-size blocks and
verified within the task, which emits only a spanning forest of the edges. This preserves connectivity without
materializing every pair in a large near-duplicate group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.sql_text import column
from tarn.llm.batches import (
    byte_lengths,
    join_texts,
    map_texts,
    concat_ranges,
    segment_sums,
    slice_by_size,
    split_words,
    segment_starts,
)
from tarn.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tarn.operators.lookup import join_lookup
from tarn.operators.sizes import get_shuffle_partitions
from tarn.storage.work import materialize, materialize_with_metrics

PAIR_BATCH_SIZE = 1 << 20

_VARIANT_KEY = ["wildcard", "part", "pattern"]


@dataclass(frozen=True)
class SimHashOptions:
    """Options for SimHash near-duplicate detection.

    Texts are near-duplicates if the fingerprints of their `shingle_words`-word shingles differ in at most `max_bits`
    bits. A variant with more than `block_size` fingerprints is split into blocks, and variants are extended if the
    expected random collisions per variant exceed `chance_matches`. Neither of those two settings affects the result.
    """

    shingle_words: int = 4
    max_bits: int = 4
    seed: int = 42
    block_size: int = 512
    chance_matches: int = 512
    id_column: str = "doc_id"
    text: str = "text"


def fingerprint(text: Column, options: SimHashOptions = SimHashOptions()) -> Column:
    """Compute the SimHash of `text` as a long: the bits set in over half of its shingles' XXH64 hashes.

    Repeated shingles count each time, and ASCII letters are lowercased. A text shorter than a shingle is treated as
    one shingle; a text that is null or has no words returns 0.
    """
    compute = partial(
        _compute_fingerprints, shingle_words=options.shingle_words, seed=options.seed
    )
    return map_texts(compute, text, "long", budget=1 << 20)


def find_near_duplicate_groups(
    documents: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the connected component) for each row.

    Texts that are null or have no words share fingerprint 0 and are grouped like any others. Duplicate rows are
    preserved, `component_id` is null only if every id in the group is null, and empty input returns no rows.
    """
    fingerprint_col = fingerprint(column(options.text), options).alias("fingerprint")
    fingerprints = materialize(
        documents.select(column(options.id_column).alias("doc_id"), fingerprint_col),
        "fingerprints",
    )
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct_fingerprints, metrics = materialize_with_metrics(min_ids, "distinct")
    edges = build_fingerprint_edges(distinct_fingerprints, options, metrics["rows"])
    roots = connected_components(edges).selectExpr("node AS fingerprint", "root")
    members = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    members = materialize(members, "members")
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    labels = materialize(
        join_lookup(members, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        ),
        "labels",
    )
    return join_lookup(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id, including null, are deduplicated to the row whose text sorts first.
    """
    by_id = find_near_duplicate_groups(documents, options).groupBy("doc_id")
    id_status = by_id.agg(
        F.bool_or(F.expr("doc_id <=> component_id")).alias("stays"),
        F.count("*").alias("copies"),
    )
    # List only dropped or repeated ids. As long as they are few enough to broadcast, no text is shuffled.
    duplicate_ids, metrics = materialize_with_metrics(
        id_status.filter("NOT stays OR copies > 1").drop("copies"),
        "duplicates",
        F.count_if("stays").alias("repeated"),
    )
    rows = documents.select(F.struct(*map(column, documents.columns)).alias("document"))
    id_col = F.col("document")[options.id_column]
    text_col = F.col("document")[options.text]
    deduplicated = rows.join(
        duplicate_ids, id_col.eqNullSafe(F.col("doc_id")), "left_anti"
    )
    if metrics["repeated"]:
        repeated_by_id = rows.join(
            duplicate_ids.filter("stays"),
            id_col.eqNullSafe(F.col("doc_id")),
            "left_semi",
        ).groupBy(id_col)
        deduplicated = deduplicated.union(
            repeated_by_id.agg(
                F.min_by("document", F.struct(text_col)).alias("one")
            ).select("one")
        )
    return deduplicated.select("document.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    count: int | None = None,
) -> DataFrame:
    """Build edges over `count` distinct fingerprints with the same connectivity as all pairs within `max_bits`."""
    num_patterns = 2 ** (
        min(stop - start for start, stop in _segment_bounds(options.max_bits)) - 1
    )
    extended = (
        fingerprints.count() if count is None else count
    ) > options.chance_matches * num_patterns
    variants = _explode_variants(
        fingerprints, build_variant_masks(options.max_bits, extended)
    )
    block_counts = variants.groupBy(_VARIANT_KEY).agg(
        F.ceil(F.count("*") / options.block_size).cast("int").alias("blocks")
    )
    skewed_keys = materialize(block_counts.filter("blocks > 1"), "crowded")
    with_blocks = join_lookup(variants, skewed_keys, _VARIANT_KEY).withColumn(
        "blocks", F.coalesce("blocks", F.lit(1))
    )

    # Compare a pair at the wildcard for its one differing bit, or at the segment's first bit if the segments match.
    is_first_bit = F.col("wildcard").isin(
        [start for start, _ in _segment_bounds(options.max_bits)]
    )
    is_set = F.getbit("fingerprint", "wildcard") == 1
    postings = (
        with_blocks.groupBy(
            *_VARIANT_KEY,
            "blocks",
            F.pmod(F.hash("fingerprint"), F.col("blocks")).alias("block"),
        )
        .agg(
            F.collect_list(F.when(is_first_bit | ~is_set, F.col("fingerprint"))).alias(
                "left"
            ),
            F.collect_list(F.when(is_first_bit | is_set, F.col("fingerprint"))).alias(
                "right"
            ),
            F.count("*").alias("members"),
        )
        .filter("blocks > 1 OR (members > 1 AND size(left) > 0 AND size(right) > 0)")
    )
    postings = materialize(postings, "postings")

    def replicate_blocks(side: str, other_side: str) -> DataFrame:
        other_blocks_sql = f"explode(sequence(0, blocks - 1)) AS {other_side}_block"
        return postings.filter(F.size(side) > 0).selectExpr(
            *_VARIANT_KEY, f"block AS {side}_block", other_blocks_sql, f"`{side}`"
        )

    block_pairs = replicate_blocks("left", "right").join(
        replicate_blocks("right", "left"), [*_VARIANT_KEY, "left_block", "right_block"]
    )
    max_bits = options.max_bits
    return block_pairs.select("left", "right").mapInArrow(
        lambda batches: contract_edges(_verify_candidate_pairs(batches, max_bits)),
        EDGE_SCHEMA,
    )


def build_variant_masks(
    max_bits: int, extended: bool = False
) -> list[tuple[int, int, int]]:
    """Return (wildcard position, extension index, mask of the bits that must match) for each variant."""
    masks = []
    for start, stop in _segment_bounds(max_bits):
        outside_bits = [1 << bit for bit in range(64) if not start <= bit < stop]
        for wildcard in range(start, stop):
            # The first wildcard also covers pairs with an equal segment, which may differ in one more bit outside it.
            num_parts = max_bits + (wildcard == start)
            extensions = (
                [sum(outside_bits[part::num_parts]) for part in range(num_parts)]
                if extended and outside_bits
                else [0]
            )
            segment_mask = 2**stop - 2**start - 2**wildcard
            masks += [
                (wildcard, part, segment_mask | extension)
                for part, extension in enumerate(extensions)
            ]
    return masks


def _segment_bounds(max_bits: int) -> list[tuple[int, int]]:
    num_segments = max_bits // 2 + 1
    return list(pairwise(64 * i // num_segments for i in range(num_segments + 1)))


def _explode_variants(
    fingerprints: DataFrame, masks: list[tuple[int, int, int]]
) -> DataFrame:
    """Return one row per fingerprint and mask, with `wildcard`, `part` and the masked bits as `pattern`."""
    mask_structs = (
        f"({bit} AS wildcard, {part} AS part, {mask - (mask >> 63 << 64)}L AS mask)"
        for bit, part, mask in masks
    )
    # A stored fingerprint takes a few bytes but explodes to 64 or more rows, so the scan has too few partitions.
    repartitioned = fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    with_masks = repartitioned.selectExpr(
        "fingerprint", f"inline(array({', '.join(mask_structs)}))"
    )
    return with_masks.selectExpr(
        "fingerprint", "wildcard", "part", "fingerprint & mask AS pattern"
    )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of `left` and `right` fingerprints in each row with a Hamming distance from 1 to `max_bits`."""
    for batch in batches:
        left, right = (batch[side].flatten().to_numpy() for side in ("left", "right"))
        left_sizes, right_sizes = (
            pc.list_value_length(batch[side]).to_numpy() for side in ("left", "right")
        )
        right_starts = np.repeat(segment_starts(right_sizes), left_sizes)
        pair_counts = np.repeat(right_sizes, left_sizes)
        for chunk in slice_by_size(pair_counts, PAIR_BATCH_SIZE):
            src = np.repeat(left[chunk], pair_counts[chunk])
            dst = right[concat_ranges(right_starts[chunk], pair_counts[chunk])]
            distances = np.bitwise_count((src ^ dst).view(np.uint64))
            is_match = (distances > 0) & (distances <= max_bits)
            yield src[is_match], dst[is_match]


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    # With all words joined by single spaces, each shingle is a slice of one buffer.
    buffer = join_texts(words, " ").as_buffer().to_pybytes()
    word_sizes = byte_lengths(words) + 1
    word_ends = np.cumsum(word_sizes)
    shingle_lengths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_lengths + 1, 0)
    first_words = concat_ranges(segment_starts(word_counts), shingle_counts)
    last_words = first_words + np.repeat(shingle_lengths - 1, shingle_counts)
    bounds = zip(
        memoryview((word_ends - word_sizes)[first_words]),
        memoryview(word_ends[last_words] - 1),
    )
    shingles = [buffer[start:stop] for start, stop in bounds]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles)
    )

    # Each sum counts two bit positions at once, one in each 32-bit half of the uint64.
    fingerprints = np.zeros(len(word_counts), np.uint64)
    for bit in range(32):
        bit_counts = segment_sums((hashes >> bit) & (1 << 32 | 1), shingle_counts)
        fingerprints |= (2 * (bit_counts & 0xFFFFFFFF) > shingle_counts).astype(
            np.uint64
        ) << bit
        fingerprints |= (2 * (bit_counts >> 32) > shingle_counts).astype(np.uint64) << (
            bit + 32
        )
    return pa.array(fingerprints.view(np.int64))
