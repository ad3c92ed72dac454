"""Tests for the CRF against brute-force enumeration, and for language identification on held-out documents."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarn.llm.batches import segment_positions, segment_starts
from tarn.llm.crf import expected_transitions, forward_backward
from tarn.llm.language_id import (
    filter_by_language_score,
    detect_language,
    detect_language_spans,
    train_language_model,
)
from tarn.llm.queries import is_held_out
from tarn.llm.samples import sample_excerpts
from tests.llm.corpora import make_documents
from tests.support import get_executed_plan, collect_sorted_rows, collect_rows


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.filter(~is_held_out()))


@pytest.fixture(scope="module")
def passages(corpus) -> dict[str, list[str]]:
    """Return the first 30 words of the longest held-out prose line for each language."""
    lines = corpus.filter(is_held_out()).select(
        "lang", F.explode(F.split("text", "\n")).alias("line")
    )
    longest_lines = (
        lines.filter(r"line RLIKE r'^[\p{L} ,.]+$'")
        .groupBy("lang")
        .agg(F.max_by("line", F.length("line")))
    )
    return {
        lang: line.split()[:30] for lang, line in collect_sorted_rows(longest_lines)
    }


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    posterior = np.zeros_like(potentials)
    pair_counts = np.zeros_like(transitions)
    for start, length in zip(segment_starts(lengths), lengths):
        weights = {
            labels: np.prod(
                [potentials[start + i, label] for i, label in enumerate(labels)]
            )
            * np.prod([transitions[pair] for pair in pairwise(labels)])
            for labels in product(range(3), repeat=length)
        }
        for labels, weight in weights.items():
            posterior[start + np.arange(length), list(labels)] += weight / sum(
                weights.values()
            )
            for pair in pairwise(labels):
                pair_counts[pair] += weight / sum(weights.values())
    marginals = forward_backward(
        potentials, np.arange(len(potentials)), lengths, transitions
    )
    assert np.allclose(marginals.posterior, posterior)
    assert np.allclose(
        expected_transitions(
            marginals,
            potentials,
            np.flatnonzero(segment_positions(lengths)),
            transitions,
        ),
        pair_counts,
    )


def test_detects_language_of_held_out_documents(corpus, model):
    is_correct = detect_language(F.col("text"), model)["lang"] == F.col("lang")
    assert (
        corpus.filter(is_held_out()).agg(F.avg(is_correct.cast("int"))).first()[0]
        >= 0.98
    )
    assert (model.transitions.argmax(axis=1) == np.arange(4)).all()


def test_detects_language_boundaries_within_two_words(spark, model, passages):
    documents = make_documents(
        spark,
        [
            (0, " ".join(word for words in passages.values() for word in words)),
            (1, None),
        ],
    )
    (spans,), (null_text_spans,) = collect_rows(
        documents.select(detect_language_spans(F.col("text"), model))
    )
    assert [span["lang"] for span in spans] == list(passages) and null_text_spans == []
    assert [span["first_word"] for span in spans] == pytest.approx(
        [0, 30, 60, 90], abs=2
    )


def test_scores_full_text_and_drops_documents_without_dominant_language(
    spark, model, passages
):
    long_text = " ".join(passages["en"] * 200 + passages["de"] * 900)
    documents = make_documents(
        spark, [(0, long_text), (1, " ".join(map(" ".join, passages.values())))]
    )
    filtered_df = filter_by_language_score(documents, model)
    assert collect_sorted_rows(
        filtered_df.select("doc_id", detect_language(F.col("text"), model)["lang"])
    ) == [(0, "de")]


def test_only_texts_without_letters_are_undetermined_and_dropped(odd_documents, model):
    predictions = odd_documents.select(
        "text", detect_language(F.col("text"), model).alias("found")
    ).select("text", "found.*")
    assert get_executed_plan(predictions).count("ArrowEvalPython") == 1
    for text, lang, score in collect_sorted_rows(predictions):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in model.languages and 0.25 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    rows_with_letters = [
        row
        for row in collect_sorted_rows(odd_documents)
        if any(map(str.isalpha, row[1] or ""))
    ]
    assert (
        collect_sorted_rows(filter_by_language_score(odd_documents, model, min_score=0))
        == rows_with_letters
    )
    assert (
        collect_sorted_rows(
            filter_by_language_score(odd_documents, train_language_model(odd_documents))
        )
        == rows_with_letters
    )


def test_trains_on_single_language_or_empty_corpus(spark):
    documents = make_documents(
        spark,
        [(1, "some words", None, "en"), (2, None, None, "de"), (3, "42", None, "fr")],
    )
    assert train_language_model(documents).languages == ("en",)
    assert train_language_model(documents.limit(0)).languages == ("und",)


def test_sample_is_bounded_and_deterministic(spark):
    df = spark.range(3000).selectExpr(
        "id % 700 AS id", "string(id % 2) AS label", "repeat(string(id), 50) AS text"
    )
    sample = sample_excerpts(df, per_label=20, chars=30)
    assert sample.num_rows == 40 and set(map(len, sample["text"].to_pylist())) == {30}
    assert sample == sample_excerpts(df.repartition(5), per_label=20, chars=30)
