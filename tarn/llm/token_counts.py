"""Count SentencePiece tokens per document without materializing each document's token ids.

No piece spans a line break or the start of a run of spaces, so a text can be split into pre-tokens whose counts
are additive. Each distinct pre-token in the corpus is encoded once, and its piece count is joined to the
per-document pre-token frequencies.

A few pre-tokens make up most of any corpus and would skew a shuffle join. The piece counts of the most common
ones are therefore broadcast, up to a fixed size, then joined and summed map-side. Only the frequencies of the
remaining rare pre-tokens go through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarn.functions.sql_text import column
from tarn.llm.batches import (
    byte_lengths,
    join_texts,
    map_chunks,
    segment_ids,
    slice_by_size,
    segment_starts,
)
from tarn.llm.tokenizer_files import broadcast_file
from tarn.storage.work import materialize

BROADCAST_BYTES = 12 << 20

_SPACE_MARKER = "▁"
_FREQUENCIES_SCHEMA = "row long, doc_id long, n_bytes long, known_tokens long, rare array<struct<pretoken: string, n: int>>"


def count_tokens(
    documents: DataFrame,
    model_file: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, matching the model's encoding of the full text.

    BOS and EOS tokens are not counted. A null or empty text has 0 bytes and 0 tokens, duplicate rows are
    preserved, and empty input returns no rows. `broadcast_bytes` only affects performance. Raises ValueError if
    the model's pre-token counts are not additive.
    """
    model = broadcast_file(documents.sparkSession, model_file)
    _require_additive(SentencePieceProcessor(model_proto=model.value))
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        column(id_column).cast("long").alias("doc_id"),
        column(text_column).cast("string").alias("text"),
    )
    common = _with_piece_counts(
        _most_common_pretokens(texts.select("text"), broadcast_bytes), model
    ).toArrow()
    count_frequencies = partial(
        _count_pretoken_frequencies,
        common=documents.sparkSession.sparkContext.broadcast(common),
    )
    frequencies = materialize(
        map_chunks(texts, count_frequencies, _FREQUENCIES_SCHEMA), "frequencies"
    )

    rare_pretokens = frequencies.select("row", F.inline("rare"))
    rare_token_counts = (
        rare_pretokens.join(
            _with_piece_counts(rare_pretokens.select("pretoken").distinct(), model),
            "pretoken",
        )
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("pieces")).alias("rare_tokens"))
    )
    return frequencies.join(rare_token_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "known_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into a flat, ordered array of pre-tokens and return it with the pre-token count per text.

    A pre-token is a line break, or a word with its leading spaces. A space is prepended to each non-empty text, as
    the model does.
    """
    normalized = pc.replace_substring(texts.fill_null(""), _SPACE_MARKER, " ")
    sizes = byte_lengths(normalized)
    non_empty = sizes > 0
    data = np.frombuffer(
        b" " * int(non_empty.any())
        + join_texts(normalized.filter(non_empty), " ").as_buffer(),
        np.uint8,
    )
    text_starts = segment_starts(sizes + non_empty)
    is_space = data == ord(" ")
    is_start = data == ord("\n")
    is_start[1:] |= is_start[:-1] | (is_space[1:] & ~is_space[:-1])
    is_start[text_starts[non_empty]] = True
    offsets = np.append(np.flatnonzero(is_start), len(data)).astype(np.int32)
    pretokens = pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pretokens, np.diff(
        np.searchsorted(offsets, text_starts), append=len(pretokens)
    )


def _count_pieces(processor: SentencePieceProcessor, pretokens: pa.Array) -> np.ndarray:
    # A leading newline isolates the space the model prepends to every text, and never merges with other characters.
    prefix_tokens = len(processor.encode("\n"))
    counts: list[int] = []
    for chunk in slice_by_size(byte_lengths(pretokens), 1 << 16):
        counts += map(
            len,
            processor.encode(
                [f"\n{pretoken}" for pretoken in pretokens[chunk].to_pylist()],
                num_threads=1,
            ),
        )
    return np.array(counts, np.int64) - prefix_tokens


def _require_additive(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(len(processor))))
    spans_boundary = any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER)
        or ("\n" in piece and piece != "\n")
        for piece in pieces
    )
    probe = "  ﬁne\t Ｗords \n\n x "
    if spans_boundary or processor.normalize(probe) != f" {probe}".replace(
        " ", _SPACE_MARKER
    ):
        raise ValueError(
            "The model must keep text as it is, and have no pieces that span words or lines."
        )
    if processor.unk_id() in processor.encode("\n\U0010fffd"):
        raise ValueError(
            "The model must fall back on bytes, because neighbouring unknown characters count as one."
        )


def _with_piece_counts(vocabulary: DataFrame, model: Broadcast[bytes]) -> DataFrame:
    def count_batch_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        return (pa.array(_count_pieces(processor, pretokens)) for pretokens in batches)

    return vocabulary.withColumn(
        "pieces", F.arrow_udf(count_batch_pieces, "long")("pretoken")
    )


def _most_common_pretokens(texts: DataFrame, budget_bytes: int) -> DataFrame:
    """Return the most frequent pre-tokens that fit in `budget_bytes`, counting only those repeated within a chunk."""

    def count_repeated_pretokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_counts = pa.RecordBatch.from_struct_array(
                split_pretokens(batch["text"])[0].value_counts()
            )
            yield value_counts.filter(
                pc.greater(value_counts["counts"], 1)
            ).rename_columns(["pretoken", "n"])

    by_pretoken = map_chunks(
        texts, count_repeated_pretokens, "pretoken string, n long"
    ).groupBy("pretoken")
    banded = materialize(
        by_pretoken.agg(F.floor(8 * F.log2(F.sum("n"))).alias("band")), "vocabulary"
    )
    # Safe to collect: there are fewer than 512 frequency bands. Each entry stores its text, an offset and a count.
    band_sizes = (
        banded.groupBy("band").agg(F.sum(F.octet_length("pretoken") + 12)).collect()
    )
    min_band = float("inf")
    for band, size in sorted(band_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            break
        min_band = band
    return banded.filter(F.col("band") >= min_band).select("pretoken")


def _count_pretoken_frequencies(
    batches: Iterable[pa.RecordBatch], common: Broadcast[pa.Table]
) -> Iterator[pa.RecordBatch]:
    """For each text, sum the token counts of its common pre-tokens and list the frequencies of its rare ones."""
    common_pretokens, common_piece_counts = (
        chunked.combine_chunks() for chunked in common.value.columns
    )
    for batch in batches:
        pretokens, counts = split_pretokens(batch["text"])
        encoded = pretokens.dictionary_encode()
        packed_keys, frequencies = np.unique(
            segment_ids(counts) << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        text_indices = packed_keys >> 32
        codes = packed_keys & 0xFFFFFFFF
        piece_counts = (
            common_piece_counts.take(pc.index_in(encoded.dictionary, common_pretokens))
            .fill_null(0)
            .to_numpy()[codes]
        )
        is_rare = piece_counts == 0
        rare_fields = [
            encoded.dictionary.take(codes[is_rare]),
            pa.array(frequencies[is_rare], pa.int32()),
        ]
        offsets = np.searchsorted(text_indices[is_rare], np.arange(len(counts) + 1))
        yield pa.record_batch(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "n_bytes": byte_lengths(batch["text"]),
                "known_tokens": np.bincount(
                    text_indices, frequencies * piece_counts, len(counts)
                ).astype(np.int64),
                "rare": pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(rare_fields, ["pretoken", "n"])
                ),
            }
        )
