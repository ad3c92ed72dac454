"""Language identification with a linear-chain conditional random field (CRF) over words.

Each word is scored by its affixes, character n-grams and lexicon entry, and learned transition weights model
language switches. Forward-backward then computes per-language probabilities for every word, so a text may
switch language at any point. A document's language is the one with the highest expected share of its letters.

Corpora are labelled per document rather than per word, so training sequences are built by concatenating word spans
from different labelled documents. Each word inherits its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.sql_text import column
from tarn.llm.batches import (
    map_texts,
    segment_ids,
    segment_positions,
    concat_ranges,
    segment_sums,
    split_words,
    segment_starts,
)
from tarn.llm.crf import expected_transitions, forward_backward
from tarn.llm.samples import sample_excerpts
from tarn.llm.word_features import (
    FEATURE_BITS,
    Lexicon,
    build_lexicon,
    extract_features,
    encode_words,
)

UNDETERMINED = "und"

# A task stores several values per word and language, so its chunk size in bytes is this divided by the language count.
CHUNK_CELLS = 16 << 20
WORD_BATCH_SIZE = 16384


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for CRF training.

    The sample is capped at `documents` excerpts of `excerpt_chars` characters each, split evenly across languages.
    Each of the `steps` Adagrad steps samples `chains` new sequences of `runs` spans averaging `run_words` words.
    """

    documents: int = 4000
    excerpt_chars: int = 800
    steps: int = 60
    chains: int = 128
    runs: int = 3
    run_words: int = 16
    learning_rate: float = 0.08
    seed: int = 0


class LanguageModel(NamedTuple):
    """A trained CRF: language labels, per-language feature weights, transition weights and the lexicon."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: Lexicon


class _WordPredictions(NamedTuple):
    """Language probabilities and letter counts per word, and word counts per text."""

    posterior: np.ndarray
    letters: np.ndarray
    counts: np.ndarray


def train_language_model(
    documents_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train the CRF on a sample of the documents with a non-null `label_column`. IDs are only used for sampling.

    If there are no labelled words, the model's only language is 'und'.
    """
    labelled_df = documents_df.filter(column(label_column).isNotNull()).select(
        column(id_column).alias("id"),
        column(label_column).cast("string").alias("label"),
        column(text_column).alias("text"),
    )
    samples_per_label = max(
        1, config.documents // max(1, labelled_df.select("label").distinct().count())
    )
    sample = sample_excerpts(labelled_df, samples_per_label, config.excerpt_chars)
    return fit(sample["text"].combine_chunks(), sample["label"].to_pylist(), config)


def fit(
    texts: pa.Array, labels: list[str], config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit the CRF by maximizing the conditional likelihood of training sequences sampled from `texts`."""
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    encoded_vocab = encode_words(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    has_letters = encoded_vocab.letters[word_ids] > 0
    words, word_counts = words.filter(has_letters), segment_sums(
        has_letters.astype(np.int64), word_counts
    )
    labels, word_counts = [
        label for label, count in zip(labels, word_counts) if count
    ], word_counts[word_counts > 0]
    languages = tuple(sorted(set(labels))) or (UNDETERMINED,)
    gold_labels = np.repeat(
        np.array([languages.index(label) for label in labels], np.int64), word_counts
    )
    lexicon = build_lexicon(
        encoded_vocab.hashes()[word_ids[has_letters]], gold_labels, len(languages)
    )

    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for indices, lengths in (
        _sample_training_chains(word_counts, config) if len(languages) > 1 else ()
    ):
        features = extract_features(encode_words(words.take(indices)), lexicon)
        potentials = _potentials(features.scores(weights))
        transition_potentials = np.exp(transitions)
        marginals = forward_backward(
            potentials, np.arange(len(indices)), lengths, transition_potentials
        )
        targets = np.eye(len(languages), dtype=np.float32)[gold_labels[indices]]
        successors = np.flatnonzero(segment_positions(lengths))
        transition_gradient = (
            expected_transitions(
                marginals, potentials, successors, transition_potentials
            )
            - targets[successors - 1].T @ targets[successors]
        )
        _apply_adagrad_step(
            weights,
            weight_accumulator,
            features.gradient(marginals.posterior - targets),
            config.learning_rate,
        )
        # Use a higher learning rate: a transition's score depends on one weight, while a word's depends on dozens.
        _apply_adagrad_step(
            transitions,
            transition_accumulator,
            transition_gradient,
            10 * config.learning_rate,
        )
    return LanguageModel(languages, weights, transitions, lexicon)


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the detected `lang` and its `score`, the expected fraction of letters in that language.

    Texts are never truncated. Null texts and texts with no letters return 'und' with a score of 0. Results are
    deterministic, and ties are broken alphabetically by language.
    """
    return map_texts(
        partial(_predict_languages, model),
        text,
        "struct<lang: string, score: double>",
        _chunk_bytes(model),
    )


def detect_language_spans(text: Column, model: LanguageModel) -> Column:
    """Return a text's language spans as an array of (`lang`, `first_word`, `words`), with zero-based word indices.

    Words with no letters take their language from context. A text with no words returns an empty array.
    """
    return_type = "array<struct<lang: string, first_word: long, words: long>>"
    return map_texts(partial(_runs, model), text, return_type, _chunk_bytes(model))


def filter_by_language_score(
    documents_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, in which one language accounts for at least `min_score` of the letters.

    Texts with no letters are always dropped. A model trained without labels keeps all other rows.
    """
    # Wrap the score in a generator so this expensive filter isn't pushed down below a repartition meant to parallelize it.
    score = F.explode(
        F.array(detect_language(column(text_column), model)["score"])
    ).alias("score")
    scored_df = documents_df.select(
        F.struct(*map(column, documents_df.columns)).alias("document"), score
    )
    return scored_df.filter(
        (F.col("score") > 0) & (F.col("score") >= min_score)
    ).select("document.*")


def _chunk_bytes(model: LanguageModel) -> int:
    return CHUNK_CELLS // max(4, len(model.languages))


def _sample_training_chains(
    word_counts: np.ndarray, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sampled word indices and the sequence lengths for each training step."""
    rng = np.random.default_rng(config.seed)
    text_starts = segment_starts(word_counts)
    for _ in range(config.steps):
        text_indices = rng.integers(len(word_counts), size=config.chains * config.runs)
        span_lengths = np.minimum(
            rng.geometric(1 / config.run_words, len(text_indices)),
            word_counts[text_indices],
        )
        span_starts = text_starts[text_indices] + rng.integers(
            word_counts[text_indices] - span_lengths + 1
        )
        yield concat_ranges(span_starts, span_lengths), span_lengths.reshape(
            config.chains, config.runs
        ).sum(axis=1)


def _apply_adagrad_step(
    params: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    params -= learning_rate * gradient / np.sqrt(accumulator)


def _potentials(scores: np.ndarray) -> np.ndarray:
    # Clip low scores so that products don't underflow to subnormal floats, which are very slow.
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -40))


def _label_words(model: LanguageModel, texts: pa.Array) -> _WordPredictions:
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    potentials = np.empty((len(vocabulary), len(model.languages)), np.float32)
    letter_counts = np.empty(len(vocabulary), np.float32)
    for start in range(0, len(vocabulary), WORD_BATCH_SIZE):
        batch_slice = slice(start, start + WORD_BATCH_SIZE)
        encoded_batch = encode_words(vocabulary[batch_slice])
        potentials[batch_slice] = _potentials(
            extract_features(encoded_batch, model.lexicon).scores(model.weights)
        )
        letter_counts[batch_slice] = encoded_batch.letters
    potentials[letter_counts == 0] = 1
    marginals = forward_backward(
        potentials, word_ids, word_counts, np.exp(model.transitions)
    )
    return _WordPredictions(marginals.posterior, letter_counts[word_ids], word_counts)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    posterior, letter_counts, word_counts = _label_words(model, texts)
    expected_letters = segment_sums(
        posterior * letter_counts[:, None], word_counts
    ).astype(np.float64)
    totals = expected_letters.sum(axis=1)
    language_ids = np.where(
        totals > 0, expected_letters.argmax(axis=1), len(model.languages)
    )
    languages = pa.array([*model.languages, UNDETERMINED]).take(language_ids)
    scores = np.divide(
        expected_letters.max(axis=1),
        totals,
        out=np.zeros(len(totals)),
        where=totals > 0,
    )
    return pa.StructArray.from_arrays(
        [languages, pa.array(scores.round(4))], ["lang", "score"]
    )


def _runs(model: LanguageModel, texts: pa.Array) -> pa.Array:
    posterior, _, word_counts = _label_words(model, texts)
    labels = posterior.argmax(axis=1)
    positions = segment_positions(word_counts)
    span_starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
    columns = [
        pa.array(model.languages).take(labels[span_starts]),
        positions[span_starts],
        np.diff(span_starts, append=len(labels)),
    ]
    offsets = np.searchsorted(
        segment_ids(word_counts)[span_starts], np.arange(len(word_counts) + 1)
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["lang", "first_word", "words"])
    )
