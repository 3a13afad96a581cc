"""Gradient-boosted trees for binary classification (Friedman, 2001), small enough to serialize with every task.

The trees are oblivious: all nodes at a level share the same split, so finding each row's leaf takes
only a few vectorized column comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_HISTOGRAM_BINS = 32


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble, stored as a split feature and threshold per tree and level, and the log odds of each leaf."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        bit_weights = 1 << np.arange(self.features.shape[1])[::-1]
        logits = np.zeros(len(samples))
        for features, thresholds, leaf_values in zip(
            self.features, self.cuts, self.leaves
        ):
            logits += leaf_values[(samples[:, features] > thresholds) @ bit_weights]
        return logits


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, finding splits in per-feature quantile histograms."""
    bin_edges = np.quantile(
        samples,
        np.arange(1, _HISTOGRAM_BINS + 1) / _HISTOGRAM_BINS,
        axis=0,
        method="lower",
    ).T
    bin_ids = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        axis=1,
    )
    bin_ids += np.arange(len(bin_edges)) * _HISTOGRAM_BINS
    logits = np.zeros(len(samples))
    splits = []
    all_leaf_values = []
    for _ in range(num_trees):
        predicted = probability(logits)
        leaf_ids = np.zeros(len(samples), np.int64)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        for level in range(depth):
            hist_indices = (leaf_ids[:, None] * bin_edges.size + bin_ids).ravel()
            cum_residual, cum_hessian = (
                np.bincount(
                    hist_indices,
                    np.repeat(values, len(bin_edges)),
                    bin_edges.size << level,
                )
                .reshape(-1, *bin_edges.shape)
                .cumsum(2)
                for values in (residuals, hessians)
            )
            right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
                cum_hessian[..., -1:] - cum_hessian + l2_reg
            )
            splits.append(
                best_split := (cum_residual**2 / (cum_hessian + l2_reg) + right_gain)
                .sum(axis=0)
                .argmax()
            )
            leaf_ids = 2 * leaf_ids + (
                bin_ids[:, best_split // _HISTOGRAM_BINS] > best_split
            )
        leaf_values = (
            learning_rate
            * np.bincount(leaf_ids, residuals, 1 << depth)
            / (np.bincount(leaf_ids, hessians, 1 << depth) + l2_reg)
        )
        all_leaf_values.append(leaf_values)
        logits += leaf_values[leaf_ids]
    splits = np.reshape(splits, (num_trees, depth))
    return BoostedTrees(
        splits // _HISTOGRAM_BINS, bin_edges.ravel()[splits], np.array(all_leaf_values)
    )


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling (Platt, 1999) on held-out log odds and return the slope and intercept."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.stack([logits, np.ones_like(logits)], axis=1)
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = probability(design @ coefs)
        hessian = (design.T * predicted * (1 - predicted)) @ design + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - predicted))
    return coefs


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves ``precision``: 1.0 if none does, 0.5 for empty input."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected = labels[probabilities >= threshold]
        if selected.sum() >= precision * len(selected):
            return float(threshold)
    return 1.0
