"""Finding and redacting personal data by scoring candidates with gradient-boosted trees.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always taken. Beyond
them, loose generators propose overlapping spans; trees score each from its format and context; and a span is
taken if its calibrated probability reaches the threshold of its kind. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.sql_text import column
from tarn.llm.batches import map_texts
from tarn.llm.boosting import BoostedTrees, Calibration, fit_calibration, fit_trees
from tarn.llm.pii_candidates import (
    KINDS,
    WORTH_READING,
    Span,
    candidate_spans,
    certain_spans,
    features_of,
)
from tarn.llm.pii_examples import Example, invent_examples
from tarn.llm.samples import sample_excerpts

CANDIDATES_AT_ONCE = 8192

_FINDINGS = "array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"
_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)


class Detector(NamedTuple):
    """The trees, their calibration, and for each kind the probability from which a candidate is taken."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]


class Finding(NamedTuple):
    """A span that is to be redacted. A `certain` one is well-formed, and wasn't left to the trees."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


def train_detector(
    documents: DataFrame,
    examples: int = 7500,
    excerpts: int = 200,
    id_column: str = "doc_id",
    text: str = "text",
) -> Detector:
    """Fit a detector on `examples` invented cases, set among the words of `excerpts` short excerpts of the corpus."""
    corpus = documents.select(
        column(id_column).alias("id"),
        F.lit("any").alias("label"),
        column(text).cast("string").alias("text"),
    )
    return fit_detector(
        invent_examples(
            sample_excerpts(corpus, excerpts, 500)["text"].to_pylist(), examples
        )
    )


def fit_detector(examples: Sequence[Example], precision: float = 0.98) -> Detector:
    """Fit the trees on two thirds of labelled `examples`, and calibrate them on the rest.

    A kind's threshold is the lowest, from 0.5, at which that rest is judged with the wanted `precision`.
    """
    _, rows, labels = _labelled_candidates(
        each for number, each in enumerate(examples) if number % 3
    )
    trees = fit_trees(rows, labels)
    kinds, rows, labels = _labelled_candidates(examples[::3])
    margins = trees.margins(rows)
    calibration = fit_calibration(margins, labels)
    probabilities = calibration.probabilities(margins)

    def threshold(kind: str) -> float:
        for cut in np.arange(50, 99) / 100:
            taken = labels[(kinds == kind) & (probabilities >= cut)]
            if taken.sum() >= precision * len(taken):
                return float(cut)
        return 0.99

    return Detector(trees, calibration, {kind: threshold(kind) for kind in KINDS})


def personal_data_in(text: Column, detector: Detector) -> Column:
    """An array of (`kind`, `start`, `end`, `certain`, `probability`), ordered by start and then as in `KINDS`.

    Places are code points of the whole text, however long, with the end exclusive. Certain spans are all kept,
    even where kinds overlap; a scored span is left out if it lies within another. A null or empty text gives an
    empty array, and equal texts give equal results.
    """
    return map_texts(
        lambda texts: pa.array(_findings(detector, texts), pa.list_(_FINDING)),
        text,
        _FINDINGS,
    )


def redact(documents: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """All rows and columns of `documents`, with each finding in `text` replaced by its kind, such as `[EMAIL]`.

    Overlapping findings become one mark, of the first one's kind. Other texts, null included, stay as they are.
    """
    return documents.withColumn(
        text, map_texts(partial(_redacted, detector), column(text), "string")
    )


def _labelled_candidates(
    examples: Iterable[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [
        (span.kind, features_of(text, span), span in truth)
        for text, truth in examples
        for span in candidate_spans(text)
    ]
    if not found:
        raise ValueError("The examples hold too few candidates to learn from.")
    kinds, rows, labels = zip(*found)
    return np.array(kinds), np.array(rows, float), np.array(labels)


def _findings(detector: Detector, texts: pa.Array) -> list[list[Finding]]:
    worth_reading = pc.indices_nonzero(pc.match_substring_regex(texts, WORTH_READING))
    read = dict(zip(worth_reading.to_pylist(), texts.take(worth_reading).to_pylist()))
    found = {
        row: [Finding(*span, True, 1.0) for span in certain_spans(text)]
        for row, text in read.items()
    }
    for row, span, probability in _scored(detector, read):
        if probability >= detector.thresholds[span.kind]:
            found[row].append(Finding(*span, False, probability))
    return [
        _without_covered(found[row]) if row in found else []
        for row in range(len(texts))
    ]


def _scored(
    detector: Detector, texts: dict[int, str]
) -> Iterator[tuple[int, Span, float]]:
    candidates = (
        (row, span) for row, text in texts.items() for span in candidate_spans(text)
    )
    for some in batched(candidates, CANDIDATES_AT_ONCE):
        margins = detector.trees.margins(
            np.array([features_of(texts[row], span) for row, span in some], float)
        )
        for (row, span), probability in zip(
            some, detector.calibration.probabilities(margins).tolist()
        ):
            yield row, span, probability


def _without_covered(findings: list[Finding]) -> list[Finding]:
    kept, reach = [], 0
    for finding in sorted(
        findings,
        key=lambda each: (each.start, -each.end, not each.certain, -each.probability),
    ):
        if finding.certain or finding.end > reach:
            kept.append(finding)
            reach = max(reach, finding.end)
    return sorted(kept, key=lambda each: (each.start, KINDS.index(each.kind), each.end))


def _redacted(detector: Detector, texts: pa.Array) -> pa.Array:
    findings = _findings(detector, texts)
    changed = [
        _with_marks(texts[row].as_py(), found)
        for row, found in enumerate(findings)
        if found
    ]
    mask = pa.array([bool(found) for found in findings], pa.bool_())
    return pc.replace_with_mask(texts, mask, pa.array(changed, texts.type))


def _with_marks(text: str, findings: list[Finding]) -> str:
    parts, reach = [], 0
    for finding in findings:
        if finding.start >= reach:
            parts += [text[reach : finding.start], f"[{finding.kind.upper()}]"]
        reach = max(reach, finding.end)
    return "".join([*parts, text[reach:]])
