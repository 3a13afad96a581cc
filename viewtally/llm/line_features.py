"""Language-agnostic per-line features for the quality classifier, covering surface form and repetition."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtally.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    factorize,
    offsets_to_segment_ids,
    split_words,
    segment_sums,
)

# Each byte class yields one feature, based on its fraction of the line's bytes.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b""".,;:'"-()""",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_LOOKUP = np.select(
    [np.isin(range(256), list(byte_class)) for byte_class in _BYTE_CLASSES.values()],
    range(6),
    -1,
).astype(np.int8)

_SHORT_WORD_BYTES = 3

FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "words_said_twice",
    "words_seen_in_line",
    "phrases_seen_in_text",
    "line_seen_in_text",
    "starts_in_upper_case",
    "ends_a_sentence",
    "log_words",
    "log_word_length",
)


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts. ``offsets`` delimit each text's lines; ``sizes`` count word bytes."""

    offsets: np.ndarray
    sizes: np.ndarray
    features: np.ndarray


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair of integers as a single code, assigned in order of first occurrence."""
    return factorize(first.astype(np.int64) << 32 | second)[0]


def _is_repeat(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _previous_word_codes(codes: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    """Return the code of the previous word for each word, or 0 at the start of a line."""
    prev_codes = np.roll(codes, 1)
    prev_codes[line_starts] = 0
    return prev_codes


def extract_line_features(texts: pa.Array) -> tuple[LineFeatures, np.ndarray]:
    """Return the features of each non-blank line and its 1-based line number within its text, counting blank lines."""
    data, offsets = flatten_to_bytes(texts)
    line_boundaries = np.union1d(offsets, np.flatnonzero(data == 0x0A) + 1)
    words, word_offsets = split_words(binary_array(data, line_boundaries))
    nonblank_lines = np.flatnonzero(np.diff(word_offsets))
    first_lines = np.searchsorted(line_boundaries, offsets)
    word_offsets, line_offsets = np.append(
        word_offsets[nonblank_lines], len(words)
    ), np.searchsorted(nonblank_lines, first_lines)
    word_bytes, word_byte_offsets = flatten_to_bytes(words)
    line_byte_offsets = word_byte_offsets[word_offsets]
    sizes = np.diff(line_byte_offsets)
    word_counts = np.diff(word_offsets)
    byte_class_ids = _BYTE_CLASS_LOOKUP[word_bytes]

    text_ids = offsets_to_segment_ids(line_offsets)
    line_ids = offsets_to_segment_ids(word_offsets)
    word_codes = factorize(words)[0] + 1
    prev_codes = _previous_word_codes(word_codes, word_offsets[:-1])
    bigram_codes = _factorize_pairs(
        _factorize_pairs(text_ids[line_ids], word_codes), prev_codes
    )
    word_masks = (
        np.diff(word_byte_offsets) <= _SHORT_WORD_BYTES,
        word_codes == prev_codes,
        _is_repeat(_factorize_pairs(line_ids, word_codes)),
        _is_repeat(bigram_codes),
    )
    features = [
        # The square root lets a few unusual bytes register while keeping large fractions from dominating.
        *(
            np.sqrt(segment_sums(byte_class_ids == class_id, line_byte_offsets) / sizes)
            for class_id in range(len(_BYTE_CLASSES))
        ),
        *(segment_sums(mask, word_offsets) / word_counts for mask in word_masks),
        _is_repeat(
            _factorize_pairs(
                text_ids, factorize(binary_array(word_bytes, line_byte_offsets))[0]
            )
        ),
        np.isin(word_bytes[line_byte_offsets[:-1]], list(_BYTE_CLASSES["upper_case"])),
        np.isin(word_bytes[line_byte_offsets[1:] - 1], list(b".!?")),
        np.log(word_counts),
        np.log(sizes / word_counts),
    ]
    lines = LineFeatures(
        line_offsets, sizes, np.stack(features, axis=1).astype(np.float32)
    )
    return lines, nonblank_lines - first_lines[text_ids] + 1
