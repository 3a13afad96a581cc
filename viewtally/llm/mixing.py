"""Logistic context mixing (Mahoney, 2005) over arrays of n-grams.

An n-gram is a byte and its preceding context, packed into one integer with the newest byte least significant.
Each of that byte's eight bits is predicted once per context order from hashed counts. The predictions are
combined as a weighted sum of log odds, with a gate selecting the weights from the counts of the two longest
contexts. An adaptive probability map then refines the result, indexed by its quantized value and the byte's preceding bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from viewtally.llm.arrays import spread

# Maximum context length in bytes. The mixer takes one prediction per order, plus a bias input.
MODEL_ORDER = 5
NUM_INPUTS = MODEL_ORDER + 1

# The number of short contexts is bounded by the alphabet size; the number of long ones grows with the corpus.
SHORT_ORDERS = range(1, 3)
LONG_ORDERS = range(3, MODEL_ORDER + 1)

# Code lengths are fixed-point multiples of 1 / UNITS_PER_BIT, so their sum does not depend on summation order.
UNITS_PER_BIT = 1 << 20

# The thresholds are the minimum context counts for each successive confidence level.
_CONFIDENCE_BY_COUNT = np.searchsorted(
    [1, 2, 4, 16, 128], np.arange(129), "right"
).astype(np.int16)
_NUM_CONFIDENCE_LEVELS = int(_CONFIDENCE_BY_COUNT[-1]) + 1
NUM_GATES = _NUM_CONFIDENCE_LEVELS**2

_MAX_LOG_ODDS = 12
_NUM_LOG_ODDS_BINS = 2 * _MAX_LOG_ODDS + 1
NUM_REFINEMENT_CELLS = 256 * _NUM_LOG_ODDS_BINS

_PRIOR_PRECISION = 4.0
_BATCH_GRAMS = 1 << 11
_BIT_SHIFTS = np.arange(7, -1, -1)


def _bits_and_nodes(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight bits of each n-gram's last byte and their bit-tree nodes (the preceding bits prefixed with a 1)."""
    prefixed_bytes = ((ngrams & 0xFF) | 0x100)[:, None]
    return ((prefixed_bytes >> _BIT_SHIFTS) & 1).ravel(), (
        prefixed_bytes >> (_BIT_SHIFTS + 1)
    ).ravel()


def _slot_indices(
    ngrams: np.ndarray, nodes: np.ndarray, orders: range, table: np.ndarray
) -> np.ndarray:
    """Return the count table slot for each context order and bit."""
    indices = np.empty((len(orders), len(nodes)), np.int64)
    for order, row in zip(orders, indices):
        # A leading 1 bit distinguishes a short context from a longer one that starts with zeros.
        context = (ngrams >> 8) & ((1 << 8 * order) - 1) | (1 << 8 * order)
        np.bitwise_xor(
            np.repeat(spread(context, len(table).bit_length() - 1), 8), nodes, out=row
        )
    return indices


def count_bits(
    ngrams: np.ndarray, occurrences: np.ndarray, orders: range, min_slots: int
) -> np.ndarray:
    """Count the zeros and ones following each context of the given orders, in a hash table of at least ``min_slots`` slots."""
    table = np.zeros((1 << max(min_slots - 1, 0xFF).bit_length(), 2))
    for start in range(0, len(ngrams), _BATCH_GRAMS):
        batch = ngrams[start : start + _BATCH_GRAMS]
        sample_weights = (
            occurrences[start : start + _BATCH_GRAMS].astype(np.float64).repeat(8)
        )
        bits, nodes = _bits_and_nodes(batch)
        for slots in _slot_indices(batch, nodes, orders, table):
            np.add.at(table.reshape(-1), 2 * slots + bits, sample_weights)
    return table.astype(np.float32)


@dataclass(frozen=True)
class ContextPredictors:
    """Count tables for all short contexts and for one shard of the long contexts."""

    short: np.ndarray
    long: np.ndarray

    def seen(self, ngrams: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        tables = (self.short, SHORT_ORDERS), (self.long, LONG_ORDERS)
        return np.concatenate(
            [
                table.take(_slot_indices(ngrams, nodes, orders, table), axis=0)
                for table, orders in tables
            ]
        )


def _build_mixer_inputs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert counts of zeros and ones into mixer inputs (each predictor's log odds plus a bias) and gate indices."""
    zeros, ones = counts[..., 0], counts[..., 1]
    inputs = np.ones((NUM_INPUTS, counts.shape[1]), np.float32)
    np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)), out=inputs[:-1])
    confidence_levels = _CONFIDENCE_BY_COUNT[
        np.minimum(zeros[-2:] + ones[-2:], len(_CONFIDENCE_BY_COUNT) - 1).astype(
            np.int16
        )
    ]
    return inputs, confidence_levels[0] * _NUM_CONFIDENCE_LEVELS + confidence_levels[1]


def _mix(inputs: np.ndarray, gates: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum(
        "ib,bi->b", inputs, weights.astype(np.float32).take(gates, axis=0)
    ).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def _refinement_cell_indices(nodes: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    return nodes * _NUM_LOG_ODDS_BINS + np.rint(log_odds + _MAX_LOG_ODDS).astype(
        np.int64
    )


def _initial_weights() -> np.ndarray:
    return np.tile([1 / MODEL_ORDER] * MODEL_ORDER + [0.0], (NUM_GATES, 1))


def _prior_precision() -> np.ndarray:
    return np.tile(_PRIOR_PRECISION * np.eye(NUM_INPUTS), (NUM_GATES, 1, 1))


def _errors_and_curvatures(
    bits: np.ndarray, log_odds: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the error and curvature of each prediction, weighted by its occurrence count."""
    probs = 1 / (1 + np.exp(-log_odds))
    # A confidently wrong prediction has almost no curvature; flooring it based on the error limits the step size.
    return sample_weights * (bits - probs), sample_weights * np.maximum(
        probs * (1 - probs), np.abs(bits - probs) / 4
    )


class OnlineLearner:
    """Trains the mixer and the refinement map online: both predict a batch, then each takes a Newton step on its error."""

    def __init__(self, predictors: ContextPredictors):
        self._predictors = predictors
        self._weights = _initial_weights()
        self._precision = _prior_precision()
        self._refinements = np.zeros(NUM_REFINEMENT_CELLS)
        self._cell_precision = np.full(NUM_REFINEMENT_CELLS, _PRIOR_PRECISION)

    def learn(self, ngrams: np.ndarray, occurrences: np.ndarray) -> None:
        for start in range(0, len(ngrams), _BATCH_GRAMS):
            self._step(
                ngrams[start : start + _BATCH_GRAMS],
                occurrences[start : start + _BATCH_GRAMS],
            )

    def _step(self, ngrams: np.ndarray, occurrences: np.ndarray) -> None:
        bits, nodes = _bits_and_nodes(ngrams)
        counts = self._predictors.seen(ngrams, nodes)
        # Leave-one-out: the counts already include these bits, so subtract each one to simulate unseen text.
        counts[..., 0] -= 1 - bits
        counts[..., 1] -= bits
        inputs, gates = _build_mixer_inputs(counts.clip(0))
        log_odds = _mix(inputs, gates, self._weights).astype(np.float64)
        cells = _refinement_cell_indices(nodes, log_odds)
        sample_weights = np.repeat(occurrences, 8)
        errors, curvatures = _errors_and_curvatures(
            bits, log_odds + self._refinements[cells], sample_weights
        )
        self._cell_precision += np.bincount(cells, curvatures, NUM_REFINEMENT_CELLS)
        self._refinements += (
            np.bincount(cells, errors, NUM_REFINEMENT_CELLS) / self._cell_precision
        )

        errors, curvatures = _errors_and_curvatures(bits, log_odds, sample_weights)
        sort_order = np.argsort(gates, kind="stable")
        for gate, indices in enumerate(
            np.split(
                sort_order, np.cumsum(np.bincount(gates, minlength=NUM_GATES))[:-1]
            )
        ):
            gate_inputs = inputs[:, indices].astype(np.float64)
            self._precision[gate] += (gate_inputs * curvatures[indices]) @ gate_inputs.T
            self._weights[gate] += np.linalg.solve(
                self._precision[gate], gate_inputs @ errors[indices]
            )

    def evidence(self) -> np.ndarray:
        """Return the learned state as statistics that can be summed across learners trained on different n-grams."""
        precision_delta = self._precision - _prior_precision()
        scaled_weight_delta = np.einsum(
            "gij,gj->gi", self._precision, self._weights - _initial_weights()
        )
        cell_stats = (
            self._cell_precision - _PRIOR_PRECISION,
            self._cell_precision * self._refinements,
        )
        return np.concatenate(
            [precision_delta.ravel(), scaled_weight_delta.ravel(), *cell_stats]
        )


EVIDENCE_SIZES = (
    NUM_GATES * NUM_INPUTS * NUM_INPUTS,
    NUM_GATES * NUM_INPUTS,
    NUM_REFINEMENT_CELLS,
    NUM_REFINEMENT_CELLS,
)


@dataclass(frozen=True)
class Mixer:
    """A trained mixer: the weights for each gate and the log-odds correction for each refinement cell."""

    weights: np.ndarray
    refinements: np.ndarray

    @classmethod
    def from_evidence(cls, evidence: np.ndarray) -> Mixer:
        """Build a mixer from the precision-weighted average of the learners' weights and refinements."""
        (
            precision_delta,
            scaled_weight_delta,
            cell_precision_delta,
            scaled_refinements,
        ) = np.split(evidence, np.cumsum(EVIDENCE_SIZES)[:-1])
        precision = _prior_precision() + precision_delta.reshape(
            NUM_GATES, NUM_INPUTS, NUM_INPUTS
        )
        weights = (
            _initial_weights()
            + np.linalg.solve(
                precision, scaled_weight_delta.reshape(NUM_GATES, NUM_INPUTS, 1)
            )[..., 0]
        )
        refinements = scaled_refinements / (cell_precision_delta + _PRIOR_PRECISION)
        return cls(weights, refinements.astype(np.float32))

    def lengths(self, predictors: ContextPredictors, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte."""
        byte_losses = np.empty(len(ngrams))
        for start in range(0, len(ngrams), _BATCH_GRAMS):
            batch = ngrams[start : start + _BATCH_GRAMS]
            bits, nodes = _bits_and_nodes(batch)
            log_odds = _mix(
                *_build_mixer_inputs(predictors.seen(batch, nodes)), self.weights
            )
            log_odds += self.refinements[_refinement_cell_indices(nodes, log_odds)]
            bit_losses = np.log1p(np.exp(np.where(bits, -log_odds, log_odds)))
            byte_losses[start : start + _BATCH_GRAMS] = bit_losses.reshape(-1, 8).sum(
                axis=1, dtype=np.float64
            )
        return np.rint(byte_losses * (UNITS_PER_BIT / np.log(2))).astype(np.int32)


class CodeLengthTable:
    """Hash table of code lengths. N-grams that collide with an earlier one go to a sorted overflow array for binary search."""

    def __init__(self, ngrams: np.ndarray, lengths: np.ndarray):
        self._bits = max(len(ngrams) - 1, 1).bit_length()
        self._grams, self._lengths = np.full(1 << self._bits, -1), np.zeros(
            1 << self._bits, np.int32
        )
        slots, first_indices = np.unique(spread(ngrams, self._bits), return_index=True)
        self._grams[slots], self._lengths[slots] = (
            ngrams[first_indices],
            lengths[first_indices],
        )
        overflow_indices = np.delete(np.arange(len(ngrams)), first_indices)
        overflow_indices = overflow_indices[np.argsort(ngrams[overflow_indices])]
        self._other_grams = np.append(ngrams[overflow_indices], np.iinfo(np.int64).max)
        self._other_lengths = np.append(lengths[overflow_indices], -1)

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram, or -1 if it is not in the table."""
        slots = spread(ngrams, self._bits)
        lengths = self._lengths.take(slots)
        misses = np.flatnonzero(self._grams.take(slots) != ngrams)
        overflow_indices = np.searchsorted(self._other_grams, ngrams[misses])
        lengths[misses] = np.where(
            self._other_grams[overflow_indices] == ngrams[misses],
            self._other_lengths[overflow_indices],
            -1,
        )
        return lengths
