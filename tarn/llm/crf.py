"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tarn.llm.batches import segment_positions, segment_starts


class Marginals(NamedTuple):
    """Label probabilities per token, given the full sequence (`posterior`) or only earlier tokens (`predicted`)."""

    posterior: np.ndarray
    predicted: np.ndarray


def forward_backward(
    potentials: np.ndarray,
    tokens: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> Marginals:
    """Compute exact label marginals for a batch of concatenated sequences.

    `tokens` holds each token's row index in `potentials`, and `transitions[a, b]` is the positive potential for
    label b following label a. Each time step is vectorized across sequences, so the number of iterations is
    bounded by the longest sequence.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    ranks = np.repeat(seq_ranks, lengths)
    steps = segment_positions(lengths)
    step_offsets = segment_starts(batch_sizes)
    forward = _pass_messages(
        potentials, tokens, step_offsets[steps] + ranks, batch_sizes, transitions
    )
    rev_steps = np.repeat(lengths - 1, lengths) - steps
    posterior = _pass_messages(
        potentials,
        tokens,
        step_offsets[rev_steps] + ranks,
        batch_sizes,
        transitions.T.copy(),
    )
    posterior *= forward
    posterior *= potentials.take(tokens, axis=0)
    posterior /= posterior @ np.ones((len(transitions), 1), transitions.dtype)
    return Marginals(posterior, forward)


def expected_transitions(
    marginals: Marginals,
    potentials: np.ndarray,
    successor_idx: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the expected count of each label transition. `successor_idx` indexes tokens that have a predecessor."""
    prev_forward = (
        marginals.predicted[successor_idx - 1] * potentials[successor_idx - 1]
    )
    return transitions * (
        prev_forward.T
        @ (marginals.posterior[successor_idx] / (prev_forward @ transitions))
    )


def _pass_messages(
    potentials: np.ndarray,
    tokens: np.ndarray,
    packed_idx: np.ndarray,
    batch_sizes: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Compute each token's incoming message in one direction. `packed_idx` orders tokens by step, then sequence."""
    packed_tokens = np.empty_like(tokens)
    packed_tokens[packed_idx] = tokens
    emissions = potentials.take(packed_tokens, axis=0)
    messages = np.ones_like(emissions)
    ones = np.ones_like(transitions)
    start = 0
    for size, next_size in zip(batch_sizes.tolist(), batch_sizes[1:].tolist()):
        outgoing = (
            messages[start : start + next_size] * emissions[start : start + next_size]
        ).dot(transitions)
        start += size
        np.divide(outgoing, outgoing.dot(ones), messages[start : start + next_size])
    return messages.take(packed_idx, axis=0)
