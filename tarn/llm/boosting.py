"""Gradient-boosted decision trees for binary classification, with probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 48


class BoostedTrees(NamedTuple):
    """Ensemble of complete binary trees, one per array row. The root is node 1; node n has children 2n and 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        log_odds = np.zeros(len(samples))
        row_idx = np.arange(len(samples))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_idx, features[nodes]] > thresholds[nodes]
                )
            log_odds += leaves[nodes - len(leaves)]
        return log_odds


class Calibration(NamedTuple):
    """Platt scaling parameters that map margins to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * margins + self.intercept)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    lr: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    edges = np.quantile(
        samples, np.arange(1, BINS + 1) / BINS, axis=0, method="lower"
    ).T
    for feature, values in enumerate(samples.T):
        if len(distinct := np.unique(values)) <= BINS:
            edges[feature] = np.pad(distinct, (0, BINS - len(distinct)), mode="edge")
    bins = np.stack(
        [np.searchsorted(edge, values) for edge, values in zip(edges, samples.T)],
        axis=1,
    )
    flat_bins = bins + BINS * np.arange(len(edges))
    n_bins = edges.size

    shape = (trees, 1 << depth)
    model = BoostedTrees(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
    margins = np.zeros(len(samples))
    row_idx = np.arange(len(samples))
    for features, thresholds, leaves in zip(*model):
        probs = _logistic(margins)
        grad_hess = (labels - probs, probs * (1 - probs))
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in (1 << level for level in range(depth)):
            hist_idx = (nodes[:, None] * n_bins + flat_bins).ravel()
            histograms = (
                np.bincount(hist_idx, np.repeat(stat, len(edges)), n_nodes * n_bins)
                for stat in grad_hess
            )
            grad, hess = (
                hist.reshape(n_nodes, -1, BINS).cumsum(axis=2) for hist in histograms
            )
            right_gain = (grad[..., -1:] - grad) ** 2 / (hess[..., -1:] - hess + l2_reg)
            feat, split = np.divmod(
                (grad**2 / (hess + l2_reg) + right_gain)
                .reshape(n_nodes, -1)
                .argmax(axis=1),
                BINS,
            )
            features[n_nodes : 2 * n_nodes] = feat
            thresholds[n_nodes : 2 * n_nodes] = np.where(
                edges[feat, split] < edges[feat, -1], edges[feat, split], np.inf
            )
            nodes = 2 * nodes + (bins[row_idx, feat[nodes]] > split[nodes])
        grad, hess = (np.bincount(nodes, stat, len(leaves)) for stat in grad_hess)
        leaves[:] = lr * grad / (hess + l2_reg)
        margins += leaves[nodes]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling on held-out margins. Label smoothing keeps the slope finite for separable classes."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    coefs = np.zeros(2)
    for _ in range(25):
        probs = _logistic(design @ coefs)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return Calibration(*coefs.tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
