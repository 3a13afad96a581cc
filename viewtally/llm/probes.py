"""Approximate string matching of benchmark items against texts within one task, using the q-gram lemma.

If m characters match within e edits, the two sides share at least m + 1 - q(e + 1) q-grams, and
those lie on at most e + 1 neighbouring diagonals (Jokinen and Ukkonen, 1991; Rasmussen, Stoye and
Myers, 2006). Counting shared q-grams in overlapping bands of diagonals is therefore a lossless
filter. It leaves few candidate regions, which a banded alignment then verifies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from viewtally.llm.arrays import lengths_to_offsets, concat_ranges, rolling_hashes

# Maps each Basic Multilingual Plane code point to lower case, and any whitespace to a space.
_NORMALIZATION_TABLE = np.array(
    [0x20 if c.isspace() else ord(c.lower()[0]) for c in map(chr, range(1 << 16))],
    np.uint16,
)

# Valid text never contains a surrogate, so this separator cannot match anything.
_TEXT_SEPARATOR = "\ud800"
_STRETCH_CHARS = 1 << 17
_MAX_HITS = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 13
_FILTER_BITS = 22


@dataclass(frozen=True)
class SearchConfig:
    """Fuzzy matching parameters. The default probe is about 13 words long and allows 6 edits.

    Long items are split into overlapping probes, so that partial quotes are found too. An item
    shorter than a probe is searched whole, however short, with a proportional edit budget. Its
    q-grams shrink to suit that budget; in the limit, one q-gram and no edits give an exact search.
    """

    probe_chars: int = 80
    stride: int = 8
    edit_rate: float = 0.08
    max_q: int = 10

    def __post_init__(self):
        if (
            min(self.probe_chars, self.stride, self.max_q) < 1
            or not 0 <= self.edit_rate < 0.5
        ):
            raise ValueError(
                "probe_chars, stride and max_q must be positive, and edit_rate from 0 to below 0.5"
            )

    def budget(self, length):
        return np.floor(length * self.edit_rate).astype(np.int64)

    def q(self, length):
        """Return the largest q, up to ``max_q``, that guarantees a shared q-gram for a probe of this length."""
        return np.minimum(length // (self.budget(length) + 1), self.max_q)

    def needed(self, length):
        """Return the minimum number of q-grams that a probe shares with any matching text."""
        return length + 1 - self.q(length) * (self.budget(length) + 1)

    def probes(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given item lengths, return each probe's item index, start in the concatenated items, and length."""
        max_shifts = np.maximum(lengths - self.probe_chars, 0)
        counts = -(-max_shifts // self.stride) + 1
        item_indices = np.repeat(np.arange(len(lengths)), counts)
        shifts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * self.stride,
            max_shifts[item_indices],
        )
        return (
            item_indices,
            lengths_to_offsets(lengths)[item_indices] + shifts,
            np.minimum(lengths[item_indices], self.probe_chars),
        )

    @property
    def step(self) -> int:
        """The spacing between bands. Bands are two steps wide, so the diagonals of any match fit in one band."""
        return int(self.budget(self.probe_chars)) + 1

    @property
    def margin(self) -> int:
        """A strict upper bound on the number of characters that a match or band can span."""
        return self.probe_chars + 2 * self.step


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the text and collapse whitespace. Return the code points and a mask of the input characters kept."""
    code_points = to_code_points(text)
    code_points = np.where(
        code_points < len(_NORMALIZATION_TABLE),
        _NORMALIZATION_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    keep_mask = code_points != 0x20
    keep_mask[1:] |= keep_mask[:-1].copy()
    return code_points[keep_mask], keep_mask


def fold_item(text: str) -> str:
    return _normalize_text(text.strip())[0].astype("<u4").tobytes().decode("utf-32-le")


class NormalizedTexts:
    """Several texts as one array of normalized code ``points``, padded so that no match can span two texts."""

    def __init__(self, texts: list[str], config: SearchConfig):
        padding = _TEXT_SEPARATOR * 2 * config.margin
        self.points, keep_mask = _normalize_text(padding.join(["", *texts, ""]))
        self._sizes = np.array([*map(len, texts)], np.int64)
        self._origins = lengths_to_offsets(self._sizes + len(padding))[:-1] + len(
            padding
        )
        dropped = np.flatnonzero(~keep_mask)
        self._dropped_before = dropped - np.arange(len(dropped))
        self.starts = self._origins - np.searchsorted(dropped, self._origins)

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains or precedes each position."""
        return (np.searchsorted(self.starts, positions, "right") - 1).clip(0)

    def _as_given(self, positions: np.ndarray) -> np.ndarray:
        return positions + np.searchsorted(self._dropped_before, positions, "right")

    def spans(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Map normalized spans to offsets in the original texts, clipped to each text's bounds."""
        original_bounds = self._as_given(starts), self._as_given(ends - 1) + 1
        return [
            (bound - self._origins[rows]).clip(0, self._sizes[rows])
            for bound in original_bounds
        ]


def crowded(positions: np.ndarray, min_count: int, window_size: int) -> np.ndarray:
    """Filter sorted positions to those that start a window of ``window_size`` with at least ``min_count`` positions."""
    run_ends = positions[min_count - 1 :]
    return positions[: len(run_ends)][
        run_ends - positions[: len(run_ends)] < window_size
    ]


class _ProbeIndex:
    """An index of the q-grams and probes of normalized items that share the same q."""

    def __init__(self, items: list[str], q: int, config: SearchConfig):
        self.search, self.q = config, q
        lengths = np.array([*map(len, items)])
        offsets = lengths_to_offsets(lengths)
        self.points = to_code_points("".join(items) + "\0" * config.probe_chars)

        self.probe_item, self.probe_start, self.probe_length = config.probes(lengths)
        self.probe_end, self.probe_needs = (
            self.probe_start + self.probe_length,
            config.needed(self.probe_length),
        )
        self.least_needed = self.probe_needs.min()

        positions = concat_ranges(offsets[:-1], lengths - q + 1)
        hashes = rolling_hashes(self.points, q)[positions]
        self.places = positions[np.argsort(hashes)]
        self.grams, self.gram_count = np.unique(hashes, return_counts=True)
        self.gram_first = lengths_to_offsets(self.gram_count)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def _hits(
        self, code_points: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item positions and diagonals of shared q-grams near [start, stop), halving ranges with too many hits."""
        hashes = rolling_hashes(code_points[start : stop + self.search.margin], self.q)
        text_positions = np.flatnonzero(
            self.filter.take((hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64))
        )
        gram_indices = np.searchsorted(self.grams, hashes[text_positions]).clip(
            max=len(self.grams) - 1
        )
        is_shared = self.grams[gram_indices] == hashes[text_positions]
        text_positions = text_positions[is_shared]
        gram_indices = gram_indices[is_shared]
        counts = self.gram_count[gram_indices]
        if counts.sum() > _MAX_HITS and stop - start > self.search.margin:
            yield from self._hits(code_points, start, (start + stop) // 2)
            yield from self._hits(code_points, (start + stop) // 2, stop)
        elif len(text_positions):
            item_positions = self.places[
                concat_ranges(self.gram_first[gram_indices], counts)
            ]
            yield item_positions, np.repeat(
                text_positions + start, counts
            ) - item_positions

    def _regions(
        self, positions: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probes that meet the q-gram threshold in a band, and the band's start in the text for each."""
        band_stride = len(self.points)
        bands = diagonals // self.search.step
        hit_keys = np.sort(
            np.concatenate([bands, bands - 1]) * band_stride + np.tile(positions, 2)
        )
        bands, positions = np.divmod(
            crowded(hit_keys, self.least_needed, self.search.probe_chars), band_stride
        )
        first_probes = np.searchsorted(self.probe_end, positions, "right")
        counts = np.maximum(
            np.searchsorted(self.probe_start, positions, "right") - first_probes, 0
        )
        bands, probes = np.divmod(
            np.unique(concat_ranges(bands * band_stride + first_probes, counts)),
            band_stride,
        )
        first_keys = bands * band_stride + self.probe_start[probes]
        last_keys = first_keys + self.probe_length[probes] - self.q
        is_candidate = (
            np.searchsorted(hit_keys, last_keys, "right")
            - np.searchsorted(hit_keys, first_keys)
            >= self.probe_needs[probes]
        )
        return (
            probes[is_candidate],
            bands[is_candidate] * self.search.step
            + self.probe_start[probes[is_candidate]],
        )

    def _align(
        self, code_points: np.ndarray, probes: np.ndarray, band_starts: np.ndarray
    ) -> np.ndarray:
        """Return the item index, minimum edit distance, start and end of each probe that matches within its band.

        Each edit shrinks an alignment's span by one at both ends, so an exact quote gets exact boundaries.
        """
        band = np.arange(2 * self.search.step, dtype=np.int32)[:, None]
        lengths = self.probe_length[probes]
        starts = self.probe_start[probes]
        text = code_points.take(
            band_starts + np.arange(lengths.max() + len(band))[:, None], mode="clip"
        )
        costs = np.zeros((len(band), len(probes)), np.int32)
        for row in range(lengths.max()):
            next_costs = costs + (
                text[row : row + len(band)] != self.points[starts + row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths, np.minimum.accumulate(next_costs - band) + band, costs
            )
        within_budget = costs <= self.search.budget(lengths)
        match_starts = band_starts + (band + costs).min(
            0, where=within_budget, initial=2 * len(band)
        )
        match_ends = (
            band_starts
            + lengths
            + (band - costs).max(0, where=within_budget, initial=-len(band))
        )
        return np.stack(
            [self.probe_item[probes], costs.min(0), match_starts, match_ends]
        )[:, within_budget.any(0)]

    def verified(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(code_points), _STRETCH_CHARS):
            for hits in self._hits(code_points, start, start + _STRETCH_CHARS):
                probes, band_starts = self._regions(*hits)
                for i in range(0, len(probes), _ALIGNMENT_BATCH_SIZE):
                    yield self._align(
                        code_points,
                        probes[i : i + _ALIGNMENT_BATCH_SIZE],
                        band_starts[i : i + _ALIGNMENT_BATCH_SIZE],
                    )


def _merged(
    pair_keys: np.ndarray, edits: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    order = np.argsort(pair_keys)
    pair_keys, group_starts = np.unique(pair_keys[order], return_index=True)
    aggregations = (np.minimum, edits), (np.minimum, starts), (np.maximum, ends)
    return np.stack(
        [
            pair_keys,
            *(
                ufunc.reduceat(values[order], group_starts)
                for ufunc, values in aggregations
            ),
        ]
    )


class FuzzyMatcher:
    """Finds approximate matches of normalized, non-empty items in texts, using one index per q-gram size."""

    def __init__(self, items: list[str], config: SearchConfig):
        self._search = config
        self._count = max(len(items), 1)
        q_values = config.q(
            np.array([min(len(item), config.probe_chars) for item in items], np.int64)
        )
        indices_by_q = {
            int(q): np.flatnonzero(q_values == q) for q in np.unique(q_values)
        }
        self._indexes = [
            (indices, _ProbeIndex([items[i] for i in indices], q, config))
            for q, indices in indices_by_q.items()
        ]

    def matches(self, texts: list[str]) -> list[np.ndarray]:
        """For each matching text and item, return both indices, the best probe's edit distance and the span in the text."""
        normalized = NormalizedTexts(texts, self._search)
        match_batches = [np.empty((4, 0), np.int64)]
        for item_indices, index in self._indexes:
            for items, edits, starts, ends in index.verified(normalized.points):
                pair_keys = (
                    normalized.rows(starts + self._search.margin) * self._count
                    + item_indices[items]
                )
                match_batches.append(_merged(pair_keys, edits, starts, ends))
        pair_keys, edits, starts, ends = _merged(*np.concatenate(match_batches, axis=1))
        rows, items = np.divmod(pair_keys, self._count)
        return [rows, items, edits, *normalized.spans(rows, starts, ends)]
