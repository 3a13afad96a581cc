"""Minimum-cost paths through symbol sequences, computed on a shared grammar instead of per sequence.

Every symbol has a min-plus transfer matrix holding the minimum cost between each pair of states.
Re-Pair (Larsson and Moffat, 2000) creates a rule for every pair that repeats within or across sequences,
so each product is computed only once. Each cell of a rule also stores the midpoint state between its
two children. This represents the path as a rope, which is expanded only on demand.

Ties are broken by the lexicographic order of path labels, without materializing the labels. This requires
that no label of a symbol is a prefix of another from the same state, unless the symbol ends its sequence.
A label's rank within its row can then be derived from the ranks of its two halves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise

import numpy as np

Pair = tuple[int, int]

_BORDER, _GONE = -1, -2


def re_pair(
    sequences: Sequence[Sequence[int]], num_terminals: int
) -> tuple[list[Pair], list[list[int]]]:
    """Replace the most frequent pair with a new symbol until no pair repeats. Return the rules and compressed sequences.

    Rule n defines the symbol ``num_terminals + n``. Frequency ties go to the pair with older
    symbols, which keeps the grammar shallow. Sequences must be non-empty.
    """
    symbols = [
        _BORDER,
        *(symbol for sequence in sequences for symbol in (*sequence, _BORDER)),
    ]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    pair_positions: defaultdict[Pair, set[int]] = defaultdict(set)
    for pos, pair in enumerate(pairwise(symbols)):
        pair_positions[pair].add(pos)

    def make_heap_entry(pair: Pair) -> tuple:
        return -len(pair_positions[pair]), max(pair), pair

    def is_repeated(pair: Pair) -> bool:
        return _BORDER not in pair and len(pair_positions[pair]) > 1

    def replace_pair(pair: Pair, symbol: int) -> Iterator[Pair]:
        for pos in sorted(pair_positions[pair]):
            if symbols[pos] != _GONE:
                left = prev_pos[pos]
                removed = next_pos[pos]
                right = next_pos[next_pos[pos]]
                pair_positions[symbols[left], pair[0]].discard(left)
                pair_positions[pair[1], symbols[right]].discard(removed)
                symbols[pos], symbols[removed], next_pos[pos], prev_pos[right] = (
                    symbol,
                    _GONE,
                    right,
                    pos,
                )
                for new_pos, new_pair in (left, (symbols[left], symbol)), (
                    pos,
                    (symbol, symbols[right]),
                ):
                    pair_positions[new_pair].add(new_pos)
                    yield new_pair
        del pair_positions[pair]

    rules = []
    heap = [*map(make_heap_entry, filter(is_repeated, pair_positions))]
    heapify(heap)
    while heap:
        *_, pair = entry = heappop(heap)
        # Pair counts only decrease, so a popped entry that is not stale is the most frequent pair.
        if entry == make_heap_entry(pair):
            changed_pairs = set(replace_pair(pair, num_terminals + len(rules)))
            rules.append(pair)
        else:
            changed_pairs = [pair]
        for changed_pair in filter(is_repeated, changed_pairs):
            heappush(heap, make_heap_entry(changed_pair))
    groups = groupby(
        (symbol for symbol in symbols if symbol != _GONE),
        lambda symbol: symbol == _BORDER,
    )
    return rules, [list(sequence) for is_border, sequence in groups if not is_border]


def _min_plus_products(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the matrices for a batch of rules from their children's matrices, along with each cell's midpoint state."""
    (left_costs, left_ranks), (right_costs, right_ranks) = left.swapaxes(
        0, 1
    ), right.swapaxes(0, 1)
    num_states = left.shape[-1]
    path_costs = left_costs[:, :, :, None] + right_costs[:, None]
    min_costs = path_costs.min(axis=2)
    mid_states = np.where(
        path_costs == min_costs[:, :, None], left_ranks[:, :, :, None], num_states
    ).argmin(axis=2)
    sort_keys = np.take_along_axis(
        left_ranks, mid_states, 2
    ) * num_states + np.take_along_axis(right_ranks, mid_states, 1)
    return (
        np.stack(
            [min_costs, (sort_keys[:, :, :, None] > sort_keys[:, :, None]).sum(axis=3)],
            axis=1,
        ),
        mid_states,
    )


class Grammar:
    """A Re-Pair grammar for a set of sequences, with transfer matrices evaluated bottom-up.

    ``terminals[symbol]`` holds a cost matrix, infinite for impossible transitions, and a rank matrix.
    """

    def __init__(self, terminals: np.ndarray, sequences: Sequence[Sequence[int]]):
        self._terminals = len(terminals)
        self.rules, compressed_sequences = re_pair(sequences, len(terminals))
        self._roots = [self._root(sequence) for sequence in compressed_sequences]

        depths = [0] * len(terminals)
        for left, right in self.rules:
            depths.append(max(depths[left], depths[right]) + 1)
        self._matrices = np.resize(
            terminals.astype(np.float64), (len(depths), *terminals.shape[1:])
        )
        self._middles = np.zeros((len(depths), *terminals.shape[2:]), np.int8)
        children = np.array(self.rules, np.int64)
        for level in np.split(np.argsort(depths), np.cumsum(np.bincount(depths)))[1:-1]:
            left, right = self._matrices[children[level - len(terminals)].T]
            self._matrices[level], self._middles[level] = _min_plus_products(
                left, right
            )

    def _root(self, symbols: list[int]) -> int:
        """Add a balanced tree of rules for a sequence with no repeated pairs, and return its root symbol."""
        if len(symbols) == 1:
            return symbols[0]
        self.rules.append(
            (
                self._root(symbols[: len(symbols) // 2]),
                self._root(symbols[len(symbols) // 2 :]),
            )
        )
        return self._terminals + len(self.rules) - 1

    def matrix(self, sequence_index: int) -> np.ndarray:
        """Return the cost and rank matrices of a whole sequence, which can serve as a terminal in another grammar."""
        return self._matrices[self._roots[sequence_index]]

    def path(
        self, sequence_index: int, start_state: int, end_state: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each terminal of a sequence with its start and end states on the minimum-cost path."""
        stack = [(self._roots[sequence_index], start_state, end_state)]
        while stack:
            symbol, start_state, end_state = cell = stack.pop()
            if symbol < self._terminals:
                yield cell
            else:
                (left, right), mid_state = self.rules[
                    symbol - self._terminals
                ], self._middles.item(cell)
                stack += [(right, mid_state, end_state), (left, start_state, mid_state)]
