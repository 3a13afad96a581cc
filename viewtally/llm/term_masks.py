"""Top-k retrieval for weighted terms within one shard, pruning most documents without scoring them.

A document's bitmask records which query terms it contains. The sum of those terms' maximum weighted
gains is an upper bound on its score. Masks are evaluated in descending order of upper bound, and the
search stops at the first mask whose bound is below the current k-th best score.
"""

from __future__ import annotations

import numpy as np

from viewtally.llm.arrays import factorize, lengths_to_offsets, offsets_to_segment_ids

# A group id and the mask bits of this many additional terms are packed into one 64-bit word.
_MASK_BITS = 40
MAX_DOCUMENTS = 1 << 63 - _MASK_BITS

# Lookup table that spreads a byte's bits over the low bits of eight bytes, to transpose bitmaps into masks.
_UNPACKED_BITS = np.unpackbits(np.arange(256, dtype=np.uint8), bitorder="little").view(
    "<u8"
)

_INITIAL_MASKS = 32
_MAX_CACHED_BITMAPS = 1 << 13
_SCORED_TERMS = 128


class IndexShard:
    """Concatenated posting lists of the given ``sizes``, each holding ascending document indices and their gains.

    Score ties are broken in favour of the lower value in ``doc_keys``.
    """

    def __init__(
        self,
        doc_keys: np.ndarray,
        sizes: np.ndarray,
        documents: np.ndarray,
        gains: np.ndarray,
    ):
        self._doc_keys = doc_keys
        self._offsets = lengths_to_offsets(sizes)
        self._documents = documents
        self._gains = gains
        self._peaks = np.maximum.reduceat(gains, self._offsets[:-1])
        self._postings = (
            offsets_to_segment_ids(self._offsets) * len(doc_keys) + documents
        )
        self._bitmaps: dict[int, np.ndarray] = {}

    def _bitmap(self, term: int) -> np.ndarray:
        if term not in self._bitmaps:
            if len(self._bitmaps) >= _MAX_CACHED_BITMAPS:
                self._bitmaps.clear()
            has_term = np.zeros(len(self._doc_keys), bool)
            has_term[self._documents[self._offsets[term] : self._offsets[term + 1]]] = (
                True
            )
            self._bitmaps[term] = np.packbits(has_term, bitorder="little")
        return self._bitmaps[term]

    def _masks(self, terms: list[int]) -> np.ndarray:
        lanes = np.zeros((8, -(-len(self._doc_keys) // 8)), "<u8")
        for bit, term in enumerate(terms):
            lanes[bit // 8] |= _UNPACKED_BITS.take(self._bitmap(term)) << bit % 8
        return np.ascontiguousarray(lanes.view(np.uint8).T).view("<i8")[
            : len(self._doc_keys), 0
        ]

    def groups(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group documents by term mask, returning each document's group id and each group's score upper bound."""
        group_ids = np.zeros(len(self._doc_keys))
        upper_bounds = np.zeros(1, np.int64)
        max_term_scores = weights * self._peaks[terms]
        for start in range(0, len(terms), _MASK_BITS):
            chunk = slice(start, start + _MASK_BITS)
            group_ids, masks = factorize(
                group_ids.astype(np.int64) << _MASK_BITS
                | self._masks(terms[chunk].tolist())
            )
            masks = masks.to_numpy().astype("<i8")
            has_term = np.unpackbits(
                masks[:, None].view(np.uint8),
                axis=1,
                count=len(terms[chunk]),
                bitorder="little",
            )
            upper_bounds = upper_bounds[masks >> _MASK_BITS] + np.einsum(
                "mt,t->m", has_term, max_term_scores[chunk]
            )
        return group_ids, upper_bounds

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(documents), np.int64)
        for start in range(0, len(terms), _SCORED_TERMS):
            posting_keys = (
                terms[start : start + _SCORED_TERMS, None] * len(self._doc_keys)
                + documents
            )
            indices = np.searchsorted(self._postings, posting_keys).clip(
                max=len(self._postings) - 1
            )
            scores += weights[start : start + _SCORED_TERMS] @ (
                self._gains[indices] * (self._postings[indices] == posting_keys)
            )
        return scores

    def best(
        self, terms: np.ndarray, weights: np.ndarray, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the ``top_k`` documents with a positive score, highest first."""
        group_ids, upper_bounds = self.groups(terms, weights)
        pending = np.argsort(-upper_bounds)
        top_docs = scores = np.empty(0, np.int64)
        batch_size, threshold = _INITIAL_MASKS, 1
        # Keep groups whose bound equals the threshold, since their documents may still win the tie-break.
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            candidates = np.flatnonzero(in_batch[group_ids])
            top_docs = np.append(top_docs, candidates)
            scores = np.append(scores, self.scores(terms, weights, candidates))
            order = np.lexsort((self._doc_keys[top_docs], -scores))[
                : min(top_k, np.count_nonzero(scores))
            ]
            top_docs, scores = top_docs[order], scores[order]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            threshold = scores[-1] if len(scores) == top_k else 1
        return top_docs, scores
