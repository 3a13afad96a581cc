"""Vectorised Viterbi segmentation, computed as a max-plus product over the lattice of pieces in a text.

A forward pass advances many lanes in parallel, one character per step. A lane is a text range with a
fixed entry state. Transfer matrices use one lane per state at the chunk boundary. Encoding uses one
lane between consecutive split points, which are positions that no piece spans, so all paths converge
there. A space after a word is a split point, so previously segmented words are read from a cache.

The state at a chunk boundary is the piece that covers the character after the boundary.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtally.llm.arrays import (
    IntMap,
    WordCache,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slices,
)
from viewtally.llm.piece_model import PieceModel, pack_pair_keys

_BYTES_PER_PASS = 1 << 17
_WORD_END = re.compile("[^ ] ")


class _LatticeEdges(NamedTuple):
    """Pieces starting at each character, shortest first, and the split points (``free``) that no piece spans."""

    offsets: np.ndarray
    pieces: np.ndarray
    free: np.ndarray


class _ViterbiLanes(NamedTuple):
    """Text ranges from ``starts`` to ``stops``, each with its preceding piece and initial score."""

    starts: np.ndarray
    stops: np.ndarray
    pieces: np.ndarray
    scores: np.ndarray


class ChunkTransfer(NamedTuple):
    """Best score for each (entry, exit) state pair of a chunk, and the start position of each state's piece."""

    matrix: np.ndarray
    entry_starts: np.ndarray
    exit_starts: np.ndarray


class PieceLattice:
    """Segments normalised text using a serialised SentencePiece ``model``."""

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        ids, self._unknown, self._size = (
            self.model.ids,
            self.model.unknown,
            len(self.model.scores),
        )
        self._widths = np.ones(self._size, np.int64)
        self._widths[list(ids.values())] = [*map(len, ids)]
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._letters = np.full(max(char_ids) + 2, self._unknown, np.int32)
        self._letters[list(char_ids)] = list(char_ids.values())

        # Trie nodes for complete pieces reuse the piece id; prefix-only nodes get ids above the vocabulary.
        prefixes = {piece[:size] for piece in ids for size in range(2, len(piece) + 1)}
        nodes = ids | {
            prefix: node_id
            for node_id, prefix in enumerate(prefixes - ids.keys(), self._size)
        }
        trie_edges = np.array(
            [
                (nodes[prefix[:-1]], ids[prefix[-1]], nodes[prefix])
                for prefix in prefixes
            ],
            int,
        )
        parents, last_char_ids, children = trie_edges.reshape(-1, 3).T
        self._trie = IntMap(
            pack_pair_keys(parents, last_char_ids), children, self._unknown
        )
        self._spans_words = any(" " in piece.lstrip(" ") for piece in ids)
        self._cache = WordCache(self._segment, words_at_once=1 << 16)

    def _edges(self, char_ids: np.ndarray, offsets: np.ndarray) -> _LatticeEdges:
        """Build the lattice by traversing the trie from every character at once. Pieces never cross text boundaries."""
        masked_char_ids = np.append(char_ids, np.int32(self._unknown))
        masked_char_ids[offsets] = self._unknown
        starts, nodes = np.arange(len(char_ids)), char_ids
        counts = np.ones(len(char_ids), np.int32)
        max_ends = starts + 1
        matches = [(starts, 0, char_ids)]
        while len(starts):
            width = len(matches) + 1
            nodes = self._trie.get(
                pack_pair_keys(nodes, masked_char_ids.take(starts + width - 1))
            )
            active = np.flatnonzero(nodes != self._unknown)
            starts = starts.take(active)
            nodes = nodes.take(active)
            terminal = np.flatnonzero(nodes < self._size)
            positions = starts.take(terminal)
            matches.append(
                (
                    positions,
                    prior_counts := counts.take(positions),
                    nodes.take(terminal),
                )
            )
            counts[positions], max_ends[positions] = prior_counts + 1, positions + width
        edge_offsets = lengths_to_offsets(counts)
        pieces = np.empty(edge_offsets[-1], np.int32)
        for positions, prior_counts, piece_ids in matches:
            pieces[edge_offsets.take(positions) + prior_counts] = piece_ids
        ends = np.arange(1, len(char_ids) + 1)
        return _LatticeEdges(
            edge_offsets,
            pieces,
            np.append(0, ends[np.maximum.accumulate(max_ends) == ends]),
        )

    def _forward(
        self,
        edges: _LatticeEdges,
        lanes: _ViterbiLanes,
        lane_offsets: np.ndarray,
        mask: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass, returning the best score and last piece at each position of each lane.

        Position p of a lane is stored at ``lane_offsets[lane] + (p & mask)``. A mask of -1 retains all
        positions; a positive mask retains the most recent ones in a ring buffer. One piece per position
        is enough: unigram transitions do not depend on it, and under BPE only one is reachable.
        """
        scores = np.full(lane_offsets[-1], -np.inf)
        pieces = np.full(lane_offsets[-1], self._unknown, np.int32)
        scores[lane_offsets[:-1]], pieces[lane_offsets[:-1]] = (
            lanes.scores,
            lanes.pieces,
        )
        lengths = lanes.stops - lanes.starts
        longest_first = np.argsort(-lengths, kind="stable")
        starts = lanes.starts[longest_first]
        bases = lane_offsets[longest_first]
        for step, n_active in enumerate(
            (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
        ):
            if mask > 0:
                scores[bases[:n_active] + (step + self.model.longest & mask)] = -np.inf
            reachable = np.flatnonzero(
                scores.take(bases[:n_active] + (step & mask)) > -np.inf
            )
            positions = starts.take(reachable) + step
            first_edges = edges.offsets.take(positions)
            counts = edges.offsets.take(positions + 1) - first_edges
            base = np.repeat(bases.take(reachable), counts)
            piece = edges.pieces.take(concat_ranges(first_edges, counts))
            allowed = np.flatnonzero(
                self.model.may_follow(pieces.take(base + (step & mask)), piece)
            )
            base = base.take(allowed)
            piece = piece.take(allowed)
            path_scores = scores.take(base + (step & mask)) + self.model.scores.take(
                piece
            )
            targets = base + (step + self._widths.take(piece) & mask)
            improved = path_scores > scores.take(targets)
            targets = targets[improved]
            scores[targets], pieces[targets] = path_scores[improved], piece[improved]
        return scores, pieces

    def _fresh_lanes(self, starts: np.ndarray, stops: np.ndarray) -> _ViterbiLanes:
        return _ViterbiLanes(
            starts, stops, np.full(len(starts), self._unknown), np.zeros(len(starts))
        )

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated code points, their single-character piece ids and the offset of each text."""
        code_points = np.frombuffer(
            flatten_to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return (
            code_points,
            self._letters.take(code_points, mode="clip"),
            lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        )

    def _best_paths(self, texts: pa.Array) -> pa.Array:
        code_points, char_ids, offsets = self._read(texts)
        edges = self._edges(char_ids, offsets)
        lane_offsets = edges.free + np.arange(len(edges.free))
        _, pieces = self._forward(
            edges, self._fresh_lanes(edges.free[:-1], edges.free[1:]), lane_offsets, -1
        )
        on_path = np.zeros(len(pieces), bool)
        bases = lane_offsets[:-1]
        cursors = lane_offsets[1:] - 1
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - self._widths.take(pieces.take(cursors))
            bases, cursors = bases[cursors > bases], cursors[cursors > bases]

        ids = pieces[on_path]
        unknown_chars = code_points[char_ids == self._unknown]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[ids == self._unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        id_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(lengths_to_offsets(self._widths.take(ids)), offsets)
        ]
        ids = np.repeat(ids, token_counts)
        fallback_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = self.model.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return list_array(ids, id_offsets)

    def _segment(self, words: pa.Array) -> pa.Array:
        batches = slices(pa.record_batch({"text": words}), "text", _BYTES_PER_PASS)
        return pa.concat_arrays([self._best_paths(batch["text"]) for batch in batches])

    def encode_closed(self, texts: pa.Array) -> pa.Array:
        """Return the best-path ids for texts that start and end on piece boundaries, such as whole documents."""
        data, offsets = flatten_to_bytes(texts)
        split_mask = np.zeros(len(data), bool)
        if not self._spans_words:
            split_mask[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        return self._cache.encode(data, offsets, split_mask)

    def _without_middle(self, text: str, begin: int, end: int) -> tuple[str, int]:
        """Drop a chunk's interior words, which add the same score to every path. Return the text and removed length."""
        if self._spans_words or not (word_end := _WORD_END.search(text, begin, end)):
            return text, 0
        skip_start = word_end.start() + 1
        skip_end = len(text[: text.rindex(" ", 0, end)].rstrip(" "))
        return text[:skip_start] + text[skip_end:], skip_end - skip_start

    def _states(
        self, edges: _LatticeEdges, boundary: int, text_end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ids of pieces covering the character at a boundary, or one empty state at end of text."""
        if boundary == text_end:
            return np.array([boundary]), np.array([self._unknown], np.int32)
        min_start = max(boundary - self.model.longest + 1, 0)
        offsets = edges.offsets[min_start : boundary + 2]
        starts = min_start + offsets_to_segment_ids(offsets)
        pieces = edges.pieces[offsets[0] : offsets[-1]]
        covers_boundary = starts + self._widths[pieces] > boundary
        return starts[covers_boundary], pieces[covers_boundary]

    def transfers(self, chunks: list[tuple[str, int, int]]) -> list[ChunkTransfer]:
        """Compute the transfer matrix of each (text, begin, end) chunk.

        The text must have enough context around [begin, end) to contain any piece crossing either boundary.
        Scores include the entry piece and exclude the exit piece, up to a constant shared by the whole
        matrix. If all paths converge within a chunk, only its head and tail affect their relative scores.
        """
        trimmed_texts, skip_lengths = zip(
            *(self._without_middle(*chunk) for chunk in chunks)
        )
        _, char_ids, offsets = self._read(pa.array(trimmed_texts, pa.large_string()))
        edges, lanes, boundaries = self._edges(char_ids, offsets), [], []
        for (_, begin, end), text_start, text_end, skip_length in zip(
            chunks, offsets, offsets[1:], skip_lengths
        ):
            begin, end = text_start + begin, text_start + end - skip_length
            (starts, pieces), exit_states = (
                self._states(edges, boundary, text_end) for boundary in (begin, end)
            )
            split_points = edges.free[
                slice(*np.searchsorted(edges.free, [begin, end], "right"))
            ]
            stops = np.full(len(starts), split_points.min(initial=end))
            lane_starts = (starts + self._widths[pieces]).clip(max=end)
            lanes.append(
                _ViterbiLanes(lane_starts, stops, pieces, self.model.scores[pieces])
            )
            lanes.append(
                self._fresh_lanes(
                    split_points[-1:], np.full(len(split_points[-1:]), end)
                )
            )
            boundaries.append(
                (starts - text_start, *exit_states, skip_length - text_start)
            )

        group_offsets, lanes = lengths_to_offsets(
            [len(group.starts) for group in lanes]
        ), _ViterbiLanes(*map(np.concatenate, zip(*lanes)))
        ring_size = 1 << (2 * self.model.longest).bit_length()
        scores, pieces = self._forward(
            edges, lanes, np.arange(group_offsets[-1] + 1) * ring_size, ring_size - 1
        )

        def get_exit_scores(
            lane_ids: np.ndarray, starts: np.ndarray, next_pieces: np.ndarray
        ) -> np.ndarray:
            steps = starts - lanes.starts[lane_ids, None]
            slots = lane_ids[:, None] * ring_size + steps % ring_size
            allowed = self.model.may_follow(
                pieces[slots].ravel(), np.tile(next_pieces, len(lane_ids))
            ).reshape(slots.shape)
            return np.where(allowed & (steps >= 0), scores[slots], -np.inf)

        transfers = []
        for chunk_idx, (entry_starts, exit_starts, exit_pieces, shift) in enumerate(
            boundaries
        ):
            head_lanes, tail_lane = (
                np.arange(*group_offsets[i : i + 2])
                for i in (2 * chunk_idx, 2 * chunk_idx + 1)
            )
            matrix = get_exit_scores(
                tail_lane if len(tail_lane) else head_lanes, exit_starts, exit_pieces
            )
            if len(tail_lane):
                matrix = (
                    get_exit_scores(
                        head_lanes,
                        lanes.stops[head_lanes[:1]],
                        np.array([self._unknown]),
                    )
                    + matrix
                )
            transfers.append(ChunkTransfer(matrix, entry_starts, exit_starts + shift))
        return transfers
