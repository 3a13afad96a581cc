"""Suffix arrays and longest previous factors (LPF) for the text chunks within a single task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sort order and the LCP array: for each rank, the length of the longest common prefix
    with the previous rank, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    lcp = np.zeros(len(starts), np.int32)
    for batch_start in range(1, len(order), 8192):
        sorted_prefixes = prefixes[order[batch_start - 1 : batch_start + 8192]]
        mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[batch_start : batch_start + 8192] = np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            depth,
        )
    return order, lcp


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, floor: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each rank, find the nearest lower rank with a smaller position and their LCP, using pointer jumping."""
    nearest = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= floor)
    while len(active := active[positions[nearest[active]] > positions[active]]):
        candidates = nearest[active]
        nearest[active], match_lengths[active] = nearest[candidates], np.minimum(
            match_lengths[active], match_lengths[candidates]
        )
        active = active[match_lengths[active] >= floor]
    return nearest, np.where(match_lengths >= floor, match_lengths, 0)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, floor: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """For each rank, return the length and rank of its longest match at an earlier position.

    The longest earlier match is at either the previous or the next smaller position in suffix order
    (Crochemore and Ilie, 2008). Matches shorter than ``floor`` are pruned and reported as length zero.
    """
    prev_rank, prev_length = _find_previous_smaller(positions, lcp, floor)
    next_rank, next_length = _find_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], floor
    )
    next_rank = len(positions) - 1 - next_rank[::-1]
    next_length = next_length[::-1]
    return np.maximum(prev_length, next_length), np.where(
        prev_length >= next_length, prev_rank, next_rank
    )
