"""Bit-by-bit reference implementation of the context-mixing model, using plain dictionaries and loops."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
from xxhash import xxh64_intdigest

from viewtally.llm.recall import (
    CONTEXT_BYTES,
    PRIOR_ODDS,
    HASH_MULTIPLIERS,
    STREAK_THRESHOLDS,
)

FIRST_WEIGHTS = np.array([0.2] * 5 + [0.0])
PRIOR = 4.0


def model_bytes(text):
    return (
        b"".join(word + b" " for word in (text or "").encode().lower().split()) + b"\n"
    )


def extract_ngrams(text):
    padded = bytes(5) + model_bytes(text)
    return [padded[pos : pos + 6] for pos in range(len(padded) - 5)]


def byte_bits_with_prefixes(byte):
    """Return (prefix, bit) pairs, most significant bit first. The prefix is a leading 1 followed by the preceding bits."""
    return [
        ((byte | 256) >> shift + 1, byte >> shift & 1) for shift in range(7, -1, -1)
    ]


def spark_hash(value):
    unsigned = xxh64_intdigest(int.from_bytes(value, "big").to_bytes(8, "little"), 42)
    return unsigned - (unsigned >> 63 << 64)


def sigmoid(logit):
    return 1 / (1 + math.exp(-logit))


class ReferenceModel:
    def __init__(self, texts, shards, batch_grams):
        self.shards = shards
        self.counts = Counter()
        ngram_counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text)
        )
        self.sizes = Counter(map(self.shard_of, ngram_counts)) + Counter(
            short=len({ngram[3:] for ngram in ngram_counts})
        )
        for ngram, count in ngram_counts.items():
            for node, bit in byte_bits_with_prefixes(ngram[-1]):
                for slot in self.slots(ngram, node):
                    self.counts[slot, bit] += count

        precision = np.tile(PRIOR * np.eye(6), (36, 1, 1))
        weighted_deltas = np.zeros((36, 6))
        cell_precision = defaultdict(lambda: PRIOR)
        cell_weighted_deltas = Counter()
        for shard in range(shards):
            shard_ngrams = [
                (ngram, ngram_counts[ngram])
                for ngram in sorted(ngram_counts, key=spark_hash)
                if self.shard_of(ngram) == shard
            ]
            precision_by_gate, precision_by_cell = self.learn(
                [
                    shard_ngrams[i : i + batch_grams]
                    for i in range(0, len(shard_ngrams), batch_grams)
                ]
            )
            for gate, gate_precision in enumerate(precision_by_gate):
                precision[gate] += gate_precision - PRIOR * np.eye(6)
                weighted_deltas[gate] += gate_precision @ (
                    self.weights[gate] - FIRST_WEIGHTS
                )
            for cell, shard_precision in precision_by_cell.items():
                cell_precision[cell] += shard_precision - PRIOR
                cell_weighted_deltas[cell] += shard_precision * self.refinements[cell]
        self.weights = FIRST_WEIGHTS + np.array(
            [*map(np.linalg.solve, precision, weighted_deltas)]
        )
        self.refinements = Counter(
            {
                cell: cell_weighted_deltas[cell] / cell_precision[cell]
                for cell in cell_weighted_deltas
            }
        )

    def shard_of(self, ngram):
        return spark_hash(ngram[2:5]) % self.shards

    def slots(self, ngram, node):
        for order in range(1, 6):
            table = "short" if order < 3 else self.shard_of(ngram)
            context = int.from_bytes(b"\1" + ngram[5 - order : 5], "big")
            index_bits = (16 * self.sizes[table] - 1).bit_length()
            yield table, (
                context * 0x9E3779B97F4A7C15 % 2**64 >> 64 - index_bits
            ) ^ node

    def predict(self, ngram, node, left_out=None):
        """Return the mixer inputs, gate and refinement cell for one bit, and P(bit = 1) before and after refinement."""
        bit_counts = [
            [self.counts[slot, bit] - (bit == left_out) for bit in (0, 1)]
            for slot in self.slots(ngram, node)
        ]
        inputs = np.array(
            [*(math.log((ones + 0.4) / (zeros + 0.4)) for zeros, ones in bit_counts), 1]
        )
        order4_bucket, order5_bucket = (
            bisect_right([1, 2, 4, 16, 128], sum(counts)) for counts in bit_counts[3:]
        )
        logit = min(
            max(self.weights[6 * order4_bucket + order5_bucket] @ inputs, -12), 12
        )
        cell = node, round(logit)
        return (
            inputs,
            6 * order4_bucket + order5_bucket,
            cell,
            sigmoid(logit),
            sigmoid(logit + self.refinements[cell]),
        )

    def learn(self, batches):
        self.weights, self.refinements = np.tile(FIRST_WEIGHTS, (36, 1)), Counter()
        precision = np.tile(PRIOR * np.eye(6), (36, 1, 1))
        cell_precision = defaultdict(lambda: PRIOR)
        for batch in batches:
            gradients = np.zeros((36, 6))
            cell_gradients = Counter()
            for ngram, count in batch:
                for node, bit in byte_bits_with_prefixes(ngram[-1]):
                    inputs, gate, cell, p_mixed, p_refined = self.predict(
                        ngram, node, left_out=bit
                    )
                    gradients[gate] += count * (bit - p_mixed) * inputs
                    precision[gate] += (
                        count
                        * max(p_mixed * (1 - p_mixed), abs(bit - p_mixed) / 4)
                        * np.outer(inputs, inputs)
                    )
                    cell_gradients[cell] += count * (bit - p_refined)
                    cell_precision[cell] += count * max(
                        p_refined * (1 - p_refined), abs(bit - p_refined) / 4
                    )
            self.weights += np.array([*map(np.linalg.solve, precision, gradients)])
            for cell, gradient in cell_gradients.items():
                self.refinements[cell] += gradient / cell_precision[cell]
        return precision, cell_precision

    def bits(self, text):
        data = model_bytes(text)
        next_byte_by_context = {}
        outcomes = Counter()
        streak = 0
        total_bits = 0.0
        for pos, ngram in enumerate(extract_ngrams(text)):
            context_words = (
                int.from_bytes(data[pos - offset : pos - offset + 8], "little")
                for offset in (16, 8)
            )
            context_hash = (
                sum(map(math.prod, zip(context_words, HASH_MULTIPLIERS))) % 2**64 >> 32
            )
            predicted_byte = next_byte_by_context.get(context_hash)
            level = bisect_right(STREAK_THRESHOLDS, streak)
            odds = (
                0
                if predicted_byte is None
                else (outcomes[level, True] + PRIOR_ODDS[level])
                / (outcomes[level, False] + 1)
            )
            match_weight = odds / (1 + odds)
            for (node, bit), (_, predicted_bit) in zip(
                byte_bits_with_prefixes(data[pos]),
                byte_bits_with_prefixes(predicted_byte or 0),
            ):
                p_one = self.predict(ngram, node)[-1]
                p_bit = (1 - match_weight) * (
                    p_one if bit else 1 - p_one
                ) + match_weight * (bit == predicted_bit)
                total_bits = total_bits - math.log2(p_bit)
                match_weight = match_weight * (bit == predicted_bit) / p_bit
            outcomes[level, predicted_byte == data[pos]] += predicted_byte is not None
            streak = streak + 1 if predicted_byte == data[pos] else 0
            if pos >= CONTEXT_BYTES:
                next_byte_by_context[context_hash] = data[pos]
        return total_bits
