"""Tests for token counting and sequence packing, using direct tokenizer output as the reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarn.llm.batches import split_words
from tarn.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_sum_of_squares,
)
from tarn.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tarn.llm.token_counts import BROADCAST_BYTES, count_tokens
from tarn.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import make_documents
from tests.support import collect_sorted_rows

# Fragments for generating random synthetic text, chosen because tokenizers treat them specially.
TEXT_FRAGMENTS = [
    *map(chr, range(256)),
    *" \n.,'▁\u0301ßİΣ漢\U0001f33f" * 12,
    *["the", "'s", "<s>", "<|endoftext|>"] * 9,
]


@pytest.fixture(scope="module")
def rows(odd_rows, corpus) -> list[tuple]:
    rng = random.Random(1)
    random_rows = [
        (1000 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))))
        for i in range(1500)
    ]
    return [
        *odd_rows,
        *random_rows,
        *collect_sorted_rows(
            corpus.filter("doc_id BETWEEN 100 AND 160").select("doc_id", "text")
        ),
    ]


@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé")))
def test_splits_words_on_ascii_whitespace_only(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    words, counts = split_words(pa.array(texts, pa.string()))
    assert (words.to_pylist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, BROADCAST_BYTES])
def test_token_counts_match_encoded_length(spark, rows, broadcast_bytes):
    encode = SentencePieceProcessor(
        model_file=tokenizer_path(COUNTING_TOKENIZER)
    ).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    documents = make_documents(spark, rows).repartition(3)
    token_counts = count_tokens(
        documents, tokenizer_path(COUNTING_TOKENIZER), broadcast_bytes
    )
    assert Counter(collect_sorted_rows(token_counts)) == Counter(expected)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_tokens(spark, rows, name):
    encode = Tokenizer.from_file(tokenizer_path(name)).encode
    expected = Counter(
        (doc_id, piece_index, token_ids)
        for doc_id, text in rows
        for piece_index, token_ids in enumerate(
            batched([*encode(text or "", add_special_tokens=False).ids, 0], 256)
        )
    )
    pieces = tokenize_and_split(
        make_documents(spark, rows), tokenizer_path(name), capacity=256
    )
    packed_df = pack_pieces(
        pieces.selectExpr("*", "'kept' AS shard", "'replaced' AS offset"),
        256,
        shard_pieces=900,
    )
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in collect_sorted_rows(assemble_sequences(packed_df))
    }
    placements = collect_sorted_rows(
        packed_df.filter("start = 256 * piece AND shard = 'kept'").drop(
            "start", "ids", "shard"
        )
    )
    actual = Counter(
        (doc_id, piece_index, tuple(sequences[seq_id][offset : offset + size]))
        for doc_id, piece_index, size, seq_id, offset in placements
    )
    assert actual == expected
    sizes = list(map(len, sequences.values()))
    assert max(sizes) <= 256 and sum(sizes) == sum(
        row[2] for row in placements
    ) > 0.98 * 256 * len(sizes)


@given(st.lists(st.integers(1, 9), max_size=40))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 9)

    gaps = [9] * (len(lengths) + 1)
    for length, bin_index, offset in zip(lengths, *pack_sum_of_squares(lengths, 9)):
        costs = [
            sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]])
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        assert offset == 9 - gaps[bin_index] <= 9 - length
        gaps[bin_index] -= length
        assert sum_of_squares(gaps) == min(costs)


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_counting_and_packing_handle_empty_and_null_input(spark, texts):
    documents = make_documents(spark, list(enumerate(texts)))
    assert collect_sorted_rows(
        count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER))
    ) == [(0, 0, 0)] * len(texts)
    packed_df = pack_pieces(
        tokenize_and_split(documents, tokenizer_path(PACKING_TOKENIZER))
    )
    assert collect_sorted_rows(packed_df) == [(0, 0, 0, 1, bytes(4), 0, 0)] * len(texts)
