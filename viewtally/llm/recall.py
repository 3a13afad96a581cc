"""The final stage of the context-mixing model: a match model that adapts online to each document.

A hash of the preceding bytes predicts the byte that last followed that context in the document. A
gate mixes this prediction with the corpus model's, and is updated by Bayes' rule after every bit.
Its odds at the start of a byte are the odds of a correct prediction observed so far in the document,
after a similar streak of correct predictions. All state is reset at the end of each document.

Over the eight bits of a byte, this gives (p + odds) / (1 + odds) for a correct prediction and
p / (1 + odds) for an incorrect one, where p is the corpus model's probability of the byte.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

CONTEXT_BYTES = 16

# A context's hash is the upper 32 bits of the sum of its two 8-byte words, each multiplied by one of these.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# The streak lengths at which each higher confidence level starts, and the prior odds for every level.
STREAK_THRESHOLDS = (1, 4, 16, 64)
PRIOR_ODDS = (0.25, 1.0, 4.0, 16.0, 64.0)

_POSITION_MASK = np.uint64((1 << 32) - 1)


class BytePredictions(NamedTuple):
    """The positions of predicted bytes, whether each prediction was correct, and the gate's odds before it."""

    places: np.ndarray
    right: np.ndarray
    odds: np.ndarray


def _find_context_matches(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions whose context hash occurred earlier in the same text, and each one's previous occurrence."""
    padded = np.concatenate([np.zeros(CONTEXT_BYTES, np.uint8), data])
    older_hash, newer_hash = (
        np.ndarray(len(data), "<u8", padded, offset, 1) * np.uint64(multiplier)
        for offset, multiplier in zip((0, 8), HASH_MULTIPLIERS)
    )
    keys = (older_hash + newer_hash) & ~_POSITION_MASK | np.arange(
        len(data), dtype=np.uint64
    )
    has_predecessor = np.zeros(len(data), bool)
    for start, end in pairwise(offsets.tolist()):
        keys[start + CONTEXT_BYTES : end].sort()
        has_predecessor[start + CONTEXT_BYTES + 1 : end] = True
    match_indices = np.flatnonzero(
        has_predecessor[1:] & (keys[1:] ^ keys[:-1] <= _POSITION_MASK)
    )
    packed_pairs = np.sort(
        keys[match_indices + 1] << np.uint64(32) | keys[match_indices] & _POSITION_MASK
    )
    return (packed_pairs >> np.uint64(32)).view(np.int64), (
        packed_pairs & _POSITION_MASK
    ).view(np.int64)


def _run_starts(continues_run: np.ndarray) -> np.ndarray:
    """Return the index at which each element's run starts."""
    return np.maximum.accumulate(np.arange(len(continues_run)) * ~continues_run)


def predict_bytes(data: np.ndarray, offsets: np.ndarray) -> BytePredictions:
    """Predict bytes in each text delimited by ``offsets``. No prediction depends on a later byte or on another text."""
    positions, previous_positions = _find_context_matches(data, offsets)
    is_correct = data[positions] == data[previous_positions]
    indices = np.arange(len(positions))
    streaks = indices - _run_starts(
        (np.diff(positions, prepend=-1) == 1) & np.roll(is_correct, 1)
    )
    levels = np.searchsorted(STREAK_THRESHOLDS, streaks, "right")

    group_keys = np.searchsorted(offsets, positions, "right") * len(PRIOR_ODDS) + levels
    order = np.argsort(group_keys, kind="stable")
    group_starts = _run_starts(np.diff(group_keys[order], prepend=-1) == 0)
    correct_before = np.cumsum(is_correct[order]) - is_correct[order]
    correct_counts = correct_before - correct_before[group_starts]
    odds = np.empty(len(positions))
    odds[order] = (correct_counts + np.take(PRIOR_ODDS, levels[order])) / (
        indices - group_starts - correct_counts + 1
    )
    return BytePredictions(positions, is_correct, odds)
