"""Hashed n-gram, affix and lexicon features for words, vectorized over a whole vocabulary."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tarn.llm.batches import join_texts, segment_positions, segment_sums, segment_starts

FEATURE_BITS = 18
NGRAM_SIZES = (1, 2, 3)
# Shorter affixes are already covered by the n-grams at word boundaries.
AFFIX_SIZES = (3, 4)

_OPEN, _CLOSE = "\t", "\n"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Words as a flat array of lowercase letter code points, each word wrapped in start and end markers."""

    points: np.ndarray
    lengths: np.ndarray

    @property
    def letters(self) -> np.ndarray:
        return self.lengths - 2

    def hashes(self) -> np.ndarray:
        """Return one hash per word. Identical spellings have the same hash."""
        position_encoded = self.points + (
            segment_positions(self.lengths).astype(np.uint64) << np.uint64(21)
        )
        return segment_sums(_mix_hash(_mix_hash(position_encoded)), self.lengths)


class Lexicon(NamedTuple):
    """Sorted hashes of common words, with 1-based classes encoding the most likely language and a confidence flag."""

    hashes: np.ndarray
    classes: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the class of each word, or 0 for out-of-vocabulary words."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.uint64)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(
            self.hashes[indices] == hashes, self.classes[indices], 0
        ).astype(np.uint64)


class Features(NamedTuple):
    """Row indices into a weight matrix for the active character-level and word-level features."""

    at_points: list[np.ndarray]
    at_words: list[np.ndarray]
    lengths: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the active feature weights for each word and label."""
        char_scores = segment_sums(
            sum(weights.take(indices, axis=0) for indices in self.at_points),
            self.lengths,
        )
        return char_scores + sum(
            weights.take(indices, axis=0) for indices in self.at_words
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Compute each weight's gradient by summing the errors of the words in which its feature is active."""
        indices = np.concatenate([*self.at_points, *self.at_words])
        gradients = []
        for error in errors.T:
            expanded = [np.repeat(error, self.lengths)] * len(self.at_points) + [
                error
            ] * len(self.at_words)
            gradients.append(
                np.bincount(
                    indices, np.concatenate(expanded), 1 << FEATURE_BITS
                ).astype(np.float32)
            )
        return np.stack(gradients, axis=1)


def encode_words(words: pa.Array) -> EncodedWords:
    """Encode `words` as lowercase code points, dropping non-letters. Words must not contain ASCII whitespace."""
    delimited_text = (
        _OPEN + join_texts(words, _CLOSE + _OPEN).as_py().lower() + _CLOSE
        if len(words)
        else ""
    )
    code_points = np.frombuffer(delimited_text.encode("utf-32-le"), np.uint32)
    keep_mask = np.bincount(code_points) > 0
    keep_mask[keep_mask] = [
        chr(code).isalpha() or chr(code) in (_OPEN, _CLOSE)
        for code in np.flatnonzero(keep_mask)
    ]
    code_points = code_points[keep_mask[code_points]].astype(np.uint64)
    return EncodedWords(
        code_points, np.diff(np.flatnonzero(code_points == ord(_CLOSE)), prepend=-1)
    )


def build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, num_languages: int, min_count: int = 3
) -> Lexicon:
    """Build a lexicon of the words with at least `min_count` labelled occurrences."""
    unique_hashes, word_ids, totals = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_common = totals >= min_count
    counts = np.zeros((is_common.sum(), num_languages))
    np.add.at(
        counts,
        (
            (np.cumsum(is_common) - 1)[word_ids[is_common[word_ids]]],
            labels[is_common[word_ids]],
        ),
        1,
    )
    is_confident = counts.max(axis=1) >= 0.9 * totals[is_common]
    return Lexicon(
        unique_hashes[is_common], 1 + 2 * counts.argmax(axis=1) + is_confident
    )


def extract_features(encoded_words: EncodedWords, lexicon: Lexicon) -> Features:
    """Extract n-gram, prefix, suffix, whole-word and lexicon class features for each word."""
    code_points, lengths = encoded_words
    starts = segment_starts(lengths)
    # ngram_hashes[n] holds the hash of the n-gram ending at each position, truncated at the start of the word.
    ngram_hashes = {1: _mix_hash(code_points)}
    for size in range(2, max(AFFIX_SIZES) + 2):
        previous_hashes = np.roll(ngram_hashes[size - 1], 1)
        previous_hashes[starts] = size
        ngram_hashes[size] = _mix_hash(previous_hashes + code_points)
    prefixes = [
        ngram_hashes[size + 1][starts + np.minimum(size, lengths - 1)]
        for size in AFFIX_SIZES
    ]
    suffixes = [ngram_hashes[size + 1][starts + lengths - 1] for size in AFFIX_SIZES]
    word_hashes = encoded_words.hashes()
    whole_word_features = [word_hashes, _mix_hash(~lexicon.look_up(word_hashes))]
    word_feature_indices = [
        _feature_index(hashes)
        for hashes in (*prefixes, *suffixes, *whole_word_features)
    ]
    return Features(
        [_feature_index(ngram_hashes[size]) for size in NGRAM_SIZES],
        word_feature_indices,
        lengths,
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
