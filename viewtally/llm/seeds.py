"""Seed join keys: every approximate match of a probe shares one with it, while unrelated texts rarely do.

A single q-gram is a poor join key: it is often just a common word, so the join output grows with the product
of both sides. A seed is a pair of q-grams at a known distance (after Vroland, Salson and Touzet, 2014).

Split a probe into k q-grams. With e edits, at least k - e stay intact, with k - e - 1 gaps between them, so by
the pigeonhole principle some gap has at most e // (k - e - 1) edits. That bound limits both the number of q-grams
between the pair around that gap in the probe, and how much the pair's distance can differ in the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from viewtally.llm.arrays import rolling_hashes
from viewtally.llm.bitmaps import might_contain
from viewtally.llm.probes import SearchConfig, to_code_points

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class SeedShape(NamedTuple):
    """Two q-grams of equal ``width`` that start ``distance`` apart in a probe, and within ``slack`` of that in a text."""

    width: int
    distance: int
    slack: int

    def seeds(self, left_hashes: np.ndarray, right_hashes: np.ndarray) -> np.ndarray:
        return (
            (left_hashes + np.uint64(self.distance)) * _HASH_MULTIPLIER + right_hashes
        ) * _HASH_MULTIPLIER


def get_seed_shapes(length: int, config: SearchConfig) -> list[SeedShape]:
    """Return seed shapes such that any match preserves at least one, using enough q-grams that some gap has at most two edits."""
    if length == 1:
        return [SeedShape(1, 0, 0)]
    max_edits = int(config.budget(length))
    n_gaps = max((max_edits + 1) // 2, 1)
    width = length // (max_edits + n_gaps + 1)
    slack = max_edits // n_gaps
    return [
        SeedShape(width, width * (skipped + 1), slack if skipped else 0)
        for skipped in range(slack + 1)
    ]


def iter_item_seeds(
    items: list[str], config: SearchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield item indices, seed hashes and both q-gram hashes for all probes of normalized items, one shape at a time."""
    code_points = to_code_points("".join(items))
    hashes_by_width = {}
    item_indices, starts, lengths = config.probes(np.array([*map(len, items)]))
    for length in np.unique(lengths).tolist():
        probe_indices = np.flatnonzero(lengths == length)
        for shape in get_seed_shapes(length, config):
            if shape.width not in hashes_by_width:
                hashes_by_width[shape.width] = rolling_hashes(code_points, shape.width)
            shifts = np.arange(
                0, length - shape.distance - shape.width + 1, shape.width
            )
            positions, first_indices = np.unique(
                starts[probe_indices, None] + shifts, return_index=True
            )
            left_hashes, right_hashes = hashes_by_width[shape.width][
                [positions, positions + shape.distance]
            ]
            yield item_indices[
                probe_indices[first_indices // len(shifts)]
            ], shape.seeds(left_hashes, right_hashes), left_hashes, right_hashes


def iter_text_seeds(
    code_points: np.ndarray, shapes: Iterable[SeedShape], bitmap: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield seed positions and hashes, one distance at a time, where the seed and both q-grams pass the bitmap filter."""
    for width, width_shapes in groupby(sorted(shapes), lambda shape: shape.width):
        qgram_hashes = rolling_hashes(code_points, width)
        qgram_mask = might_contain(bitmap, qgram_hashes)
        for shape in width_shapes:
            for distance in range(
                shape.distance - shape.slack, shape.distance + shape.slack + 1
            ):
                right_mask = qgram_mask[distance:]
                positions = np.flatnonzero(qgram_mask[: len(right_mask)] & right_mask)
                seeds = shape.seeds(
                    qgram_hashes[positions], qgram_hashes[positions + distance]
                )
                seed_mask = might_contain(bitmap, seeds)
                yield positions[seed_mask], seeds[seed_mask].view(np.int64)
