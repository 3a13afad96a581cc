"""Load the vocabulary and the allowed piece transitions from a SentencePiece model file.

A unigram model scores a segmentation as the sum of its piece scores. BPE has no additive score, but
its output is the unique segmentation in which every adjacent pair, encoded in isolation, yields the
same two pieces (Berglund and van der Merwe, 2023). Scoring those transitions 0 and all others minus
infinity makes BPE a best-path problem too. The SentencePiece library normalises the text but is
never used to segment it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from viewtally.llm.arrays import (
    IntMap,
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    spread,
)

SPACE_MARK = "▁"

# Protobuf field numbers and enum values of the model file, and SentencePiece's unknown-character penalty.
_PIECE, _PIECE_TYPE, _USER_DEFINED, _UNUSED = 1, 3, 4, 5
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2
_UNKNOWN_PENALTY = 10

_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 20


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field, message[pos - size : pos]


def pack_pair_keys(left, right):
    return np.asarray(left, np.int64) << 31 | right


class _MergeChecker:
    """Vectorised check of whether pairs of adjacent pieces are unchanged by BPE merging.

    The merge sequence of each piece is precomputed. A pair is checked by replaying both sequences
    in rank order, and is stable unless a merge across the boundary between the pieces takes priority.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray, sentinel_id: int):
        splits = [
            (piece[:i], piece[i:], piece) for piece in ids for i in range(1, len(piece))
        ]
        rules = np.array(
            [
                [ids[part] for part in rule]
                for rule in splits
                if rule[0] in ids and rule[1] in ids
            ],
            int,
        )
        left, right, merged = rules.reshape(-1, 3).T
        self._merged = IntMap(pack_pair_keys(left, right), merged, sentinel_id)
        self._ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self._ranks[sentinel_id] = _NO_MERGE_RANK
        self._remembered = np.full(1 << _CACHE_BITS, -1)

        self._steps = max(map(len, ids))
        symbols = np.full((len(scores), self._steps + 1), sentinel_id, np.int32)
        lengths = np.ones(len(scores), int)
        for piece, piece_id in ids.items():
            symbols[piece_id, : len(piece)], lengths[piece_id] = [
                ids[char] for char in piece
            ], len(piece)
        # For each piece and merge step, store the first symbol, the last symbol and the rank of the next merge.
        self._firsts, self._lasts, self._next = np.full(
            (3, len(scores) * self._steps), _NO_MERGE_RANK, np.int32
        )
        pieces = np.arange(len(scores))
        columns = np.arange(self._steps + 1)
        for step in range(self._steps):
            candidates = self._merged.get(
                pack_pair_keys(symbols[:, :-1], symbols[:, 1:])
            )
            rows = np.arange(len(pieces))
            merge_positions = self._ranks[candidates].argmin(axis=1)
            slots = pieces * self._steps + step
            best_merges = candidates[rows, merge_positions]
            self._firsts[slots], self._lasts[slots] = (
                symbols[:, 0],
                symbols[rows, lengths[pieces] - step - 1],
            )
            self._next[slots] = self._ranks[best_merges]
            symbols[rows, merge_positions] = best_merges
            symbols = np.take_along_axis(
                symbols,
                (columns + (columns > merge_positions[:, None])).clip(max=self._steps),
                1,
            )
            pieces = pieces[best_merges != sentinel_id]
            symbols = symbols[best_merges != sentinel_id]
        self.reachable = self._firsts[
            np.arange(len(scores)) * self._steps + lengths - 1
        ] == np.arange(len(scores))

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_stable = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = left * self._steps
        right = right * self._steps
        while len(pairs):
            left_rank = self._next.take(left)
            right_rank = self._next.take(right)
            cross_rank = self._ranks.take(
                self._merged.get(
                    pack_pair_keys(self._lasts.take(left), self._firsts.take(right))
                )
            )
            # Break rank ties in favour of the leftmost merge.
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            advance_left = left_rank <= right_rank
            is_stable[pairs[merges_across]] = False
            active = np.flatnonzero(
                ~merges_across & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            )
            pairs = pairs[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_stable

    def stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the stable pairs, memoised in a fixed-size cache as the pair key plus a result bit."""
        keys = pack_pair_keys(left, right)
        slots = spread(keys, _CACHE_BITS)
        cached = self._remembered.take(slots)
        if len(misses := np.flatnonzero(cached >> 1 != keys)):
            self._remembered[slots[misses]] = cached[misses] = keys[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return (cached & 1).astype(bool)


class PieceModel:
    """A unigram or BPE model with byte fallback. Normalised text uses plain spaces instead of ``SPACE_MARK``.

    ``ids`` maps each piece that can appear in a segmentation to its id. Out-of-vocabulary characters
    map to ``unknown``.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(
            model_proto=model, num_threads=1
        )
        trainer_spec = b"".join(
            value
            for field, value in _iter_protobuf_fields(model)
            if field == _TRAINER_SPEC
        )
        model_type = dict(_iter_protobuf_fields(trainer_spec)).get(
            _MODEL_TYPE, _UNIGRAM
        )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if model_type not in (_UNIGRAM, _BPE) or not processor.is_byte(
            int(self.byte_ids[0])
        ):
            raise ValueError(
                "the model must be a unigram or BPE model with byte fallback"
            )
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self.unknown = processor.unk_id()

        ids, surfaces = {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        piece_types = {
            dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE)
            for field, value in _iter_protobuf_fields(model)
            if field == _PIECE
        }
        if (
            piece_types & {_USER_DEFINED, _UNUSED}
            or not set("".join(ids)) <= ids.keys()
        ):
            raise ValueError(
                "the model may have no user-defined or unused pieces, and none with unknown characters"
            )

        self.scores = np.array([*map(processor.get_score, range(len(surfaces)))])
        self._merges = None
        if model_type == _BPE:
            self.scores, self._merges = np.zeros_like(self.scores), _MergeChecker(
                ids, self.scores, self.unknown
            )
            ids = {
                piece: piece_id
                for piece, piece_id in ids.items()
                if self._merges.reachable[piece_id]
            }
        else:
            self.scores[self.unknown] = (
                self.scores[list(ids.values())].min() - _UNKNOWN_PENALTY
            )
        self.ids, self.longest = ids, max(map(len, ids))

    def may_follow(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of the allowed transitions. Any piece may follow or precede ``unknown``."""
        return (
            self._merges.stay(prev_pieces, pieces)
            if self._merges
            else np.ones(len(pieces), bool)
        )

    def normalize(self, texts: list[str]) -> pa.Array:
        normalized = pa.array(
            [self._processor.normalize(text) for text in texts], pa.large_string()
        )
        return pc.replace_substring(normalized, SPACE_MARK, " ")

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of ids to bytes, stripping the leading space if encoding added one."""
        data, offsets = flatten_to_bytes(self._surfaces.take(ids.flatten()))
        offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = binary_array(data, offsets)
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
