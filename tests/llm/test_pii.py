"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarn.llm.boosting import fit_calibration, fit_trees
from tarn.llm.pii import detect_pii, redact, train_detector
from tarn.llm.pii_candidates import find_candidate_spans, find_certain_spans
from tarn.llm.pii_examples import generate_examples
from tests.llm.corpora import make_documents
from tests.support import collect_sorted_rows, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ (a_é\n",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "007",
    "4242",
    "424242424242",
    "+1 555",
    "0" * 7,
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(corpus):
    return train_detector(corpus)


def redact_texts(spark, detector, texts) -> list:
    return [
        row[1]
        for row in collect_rows(
            redact(make_documents(spark, list(enumerate(texts))), detector)
        )
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_certain_spans_match_reference_patterns(text):
    assert list(find_certain_spans(text)) == reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "a@", "+1 ", "@a", "f:", "key=", " at a", "a-", "AB12 "]
)
def test_scans_adversarial_text_in_linear_time(unit):
    text = unit * (100_000 // len(unit))
    start_time = time.process_time()
    assert all(
        0 <= span.start < span.end <= len(text)
        for span in [*find_certain_spans(text), *find_candidate_spans(text)]
    )
    assert time.process_time() - start_time < 5


def test_redacts_obfuscated_and_mistyped_pii_without_false_positives(spark, detector):
    cases = {
        "\U0001f33f write to ann.lee@mail.example.test today": "\U0001f33f write to [EMAIL] today",
        "contact ann [at] example [dot] org soon": "contact [EMAIL] soon",
        "please call (212) 555-0147, or +44 20 7946 0000": "please call [PHONE], or [PHONE]",
        "paid with 4242 4242 4242 4241 from 192.0.2.1": "paid with [CARD] from [IP]",
        "both 4242424242424241 4242424242424243 failed": "both [CARD] [CARD] failed",
        "SSN: 900-12-3456 on file": "SSN: [SSN] on file",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" here': 'token = "[SECRET]" here',
    }
    non_pii_texts = [
        "released on 2024-03-15 at 10:30:00 as version 3.12.1",
        "order 4242424242424241 has shipped",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 fixed it",
        "from 1990-2004 some 2 500 000 people came",
        "we met at noon. Then we left.",
    ]
    assert redact_texts(spark, detector, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_detector_has_high_precision_and_recall_on_unseen_examples(spark, detector):
    examples = generate_examples(
        ["entirely other words than those of the corpus stand around these"],
        1500,
        seed=9,
    )
    documents = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    findings = documents.select("doc_id", F.inline(detect_pii(F.col("text"), detector)))
    detected = {row[:4]: row[4] for row in collect_sorted_rows(findings)}
    true_spans = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    scored_spans = {span for span, is_certain in detected.items() if not is_certain}
    assert len(true_spans & detected.keys()) >= 0.9 * len(true_spans) and len(
        true_spans & scored_spans
    ) >= 0.95 * len(scored_spans)
    certain_spans = {
        (doc_id, *span)
        for doc_id, (text, _) in enumerate(examples)
        for span in reference_spans(text)
    }
    assert detected.keys() - scored_spans == certain_spans


def test_scans_long_texts_fully_and_merges_overlapping_spans(spark, detector):
    texts = ["word " * 400_000 + "a@b.test", "+4242 4242 4242", f"1.2.3.{'0' * 5000}4"]
    assert redact_texts(spark, detector, texts) == [
        "word " * 400_000 + "[EMAIL]",
        "[PHONE]",
        "[IP]",
    ]


def test_detector_trained_on_empty_corpus_leaves_clean_rows_unchanged(odd_documents):
    detector = train_detector(odd_documents.limit(0), examples=1500)
    assert collect_sorted_rows(redact(odd_documents, detector)) == collect_sorted_rows(
        odd_documents
    )
    assert collect_sorted_rows(redact(odd_documents.limit(0), detector)) == []


def test_calibrated_trees_recover_feature_interaction_probabilities():
    rng = np.random.default_rng(3)
    features = rng.random((9000, 3))
    true_probs = np.where((features[:, 0] > 0.4) != (features[:, 1] > 0.6), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    margins = fit_trees(features[:6000], labels[:6000], trees=20, depth=3).margins(
        features[6000:]
    )
    assert (
        np.abs(
            fit_calibration(margins, labels[6000:]).probabilities(margins)
            - true_probs[6000:]
        ).mean()
        < 0.05
    )
