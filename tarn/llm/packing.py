"""Pack tokenized documents into fixed-capacity sequences with sum-of-squares bin packing (Csirik et al., 2006).

Only documents longer than a sequence are split. Each piece is then placed to minimize the sum, over all gap sizes
(remaining capacities), of the squared number of open sequences with that gap. This keeps many gap sizes available,
so later pieces can find an exact fit. Pieces are hash-partitioned evenly into shards that are packed independently.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tarn.functions.sql_text import column
from tarn.llm.batches import (
    byte_lengths,
    join_texts,
    map_chunks,
    segment_ids,
    segment_positions,
    segment_sums,
    split_words,
)
from tarn.llm.tokenizer_files import broadcast_file
from tarn.operators.sizes import get_shuffle_partitions
from tarn.storage.work import materialize_with_metrics

CAPACITY = 2048
SHARD_PIECES = 16384
SHARDS_PER_TASK = 16
CACHE_BYTES = 16 << 20

# Encoding this both in full and word by word detects whether a tokenizer uses context across whitespace.
_PROBE_TEXT = " Two  words,\tit's\n\n3.5 naïve ÉTÉ?! Größe; camelCase:\x0b\x0c\r\nend. "

# Latin-1 letters and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]++)([{_PUNCTUATION}]*+)")


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    separator: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append `separator` and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text produces one piece containing only the separator.
    Duplicate rows each produce their own pieces.
    """
    tokenizer_broadcast = broadcast_file(documents.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_broadcast.value)
        for batch in batches:
            ids, counts = encoder.encode(batch["text"])
            yield _build_piece_batch(
                batch["doc_id"],
                np.insert(ids, np.cumsum(counts), separator),
                counts + 1,
                capacity,
            )

    texts = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        column(text).cast("string").alias("text"),
    )
    return map_chunks(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add or replace the `sequence_id` and `offset` columns on the output of `tokenize_and_split`.

    Each piece is placed exactly once, and pieces in a sequence are contiguous from offset 0. Longer pieces are
    placed first, with ties broken by document. Other columns pass through; drop `ids` if only the layout is needed.
    Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # The row id distinguishes duplicate pieces. The hash is materialized so task retries assign the same shards.
    shard_hash = F.xxhash64("doc_id", "piece", F.monotonically_increasing_id())
    piece_struct = F.struct(*map(column, pieces.columns))
    materialized, metrics = materialize_with_metrics(
        pieces.select(piece_struct.alias("piece"), shard_hash.alias("draw")), "pieces"
    )
    num_shards = max(1, -(-metrics["rows"] // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(shard["piece"])
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bin_ids, offsets = pack_sum_of_squares(rows["length"].to_pylist(), capacity)
        base_id = shard["shard"][0].as_py() << 32
        return rows.append_column(
            "sequence_id", pa.array(base_id + bin_ids)
        ).append_column("offset", pa.array(offsets))

    sharded = materialized.select(
        "piece", F.pmod("draw", F.lit(num_shards)).cast("int").alias("shard")
    )
    schema = StructType(
        [
            *pieces.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    num_partitions = min(
        num_shards, max(get_shuffle_partitions(sharded), num_shards // SHARDS_PER_TASK)
    )
    return (
        sharded.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids`, and the `doc_ids` and `lengths` needed for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return the bin id and offset of each.

    Ties go to the tightest gap, and to an open bin over a new one.
    """
    gap_counts = np.zeros(capacity, np.int64)
    open_bins: dict[int, list[int]] = defaultdict(list)
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_bins = 0
    for i, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit sequences of {capacity}."
            )
        residual_gaps = np.flatnonzero(gap_counts[length:])
        # Placing the item decrements the old gap's count and, unless it fills the bin, increments the new gap's.
        cost_deltas = (
            1
            - 2 * gap_counts[residual_gaps + length]
            + (residual_gaps > 0) * (1 + 2 * gap_counts[residual_gaps])
        )
        if (
            len(cost_deltas)
            and cost_deltas.min() <= 1 + 2 * gap_counts[capacity - length]
        ):
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            gap_counts[gap] -= 1
            bin_id = open_bins[gap].pop()
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[i], offsets[i] = bin_id, capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            open_bins[gap - length].append(bin_id)
    return bin_ids, offsets


class _Encoder:
    """Encodes texts as token ids. If the tokenizer discards whitespace, each distinct word is tokenized only once."""

    def __init__(self, tokenizer_bytes: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(character): self._prepared(character)
            for character in _LETTERS + _PUNCTUATION
        }
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self._by_word = self._each([_PROBE_TEXT]) == [
            b"".join(map(self._ids_of, _PROBE_TEXT.split()))
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the token count of each text."""
        if self._by_word:
            words, counts = split_words(texts)
            dict_encoded = words.dictionary_encode()
            encoded = self._cached(dict_encoded.dictionary.cast(pa.string())).take(
                dict_encoded.indices
            )
        else:
            counts = np.ones(len(texts), np.int64)
            encoded = pa.array(self._each(texts.fill_null("").to_pylist()), pa.binary())
        return (
            np.frombuffer(join_texts(encoded, b"").as_buffer(), np.uint32),
            segment_sums(byte_lengths(encoded), counts) // 4,
        )

    def _cached(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching them in two Arrow arrays (a fifth of the size of a dict)."""
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                pa.array(map(self._ids_of, uncached_words.to_pylist()), pa.binary()),
            ]
        )
        if self._known_words.nbytes + uncached_words.nbytes + ids.nbytes <= CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _ids_of(self, word: str) -> bytes:
        # Normalization and pre-tokenization take two thirds of tokenizer time, so plain words use precomputed results.
        if not (plain_match := _PLAIN_WORD.fullmatch(word)):
            return self._each([word])[0]
        parts = (
            part.translate(self._spelling) for part in plain_match.groups() if part
        )
        return array(
            "I", [token.id for part in parts for token in self._model.tokenize(part)]
        ).tobytes()

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to `text`."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer is not None
            else text
        )

    def _each(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, 256)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = segment_ids(piece_counts)
    piece_indices = segment_positions(piece_counts)
    lengths = np.minimum(capacity, token_counts[doc_indices] - piece_indices * capacity)
    byte_offsets = np.append(0, 4 * np.cumsum(lengths)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
