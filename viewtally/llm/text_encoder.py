"""Encode arrays of texts with a tokenizer from the ``tokenizers`` library.

A byte-level BPE tokenizer splits text into pre-tokens with a fixed regex and encodes each one
independently. Texts are split here wherever that regex is guaranteed to split, so each distinct word
is encoded only once. Words known to be a single pre-token go directly to the library's BPE model.
"""

from __future__ import annotations

import json
import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from viewtally.llm.arrays import (
    WordCache,
    flatten_to_bytes,
    to_token_id_array,
    list_array,
    lengths_to_offsets,
)

# An optional space followed by Latin and Cyrillic letters, or by ASCII punctuation other than the apostrophe.
_SINGLE_PRETOKEN_PATTERN = r"^ ?(?:[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+|[!-&(-/:-@\[-`{-~]+)$"

_NON_PLAIN_BPE_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _build_byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
# UTF-8 leading bytes that never start a whitespace character.
_IS_VISIBLE = _build_byte_mask(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def _build_byte_alphabet() -> np.ndarray:
    """Build the byte-to-Unicode table: printable bytes map to themselves, the rest to code points from U+0100."""
    printable = _build_byte_mask(
        [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    )
    return np.where(printable, np.arange(256), 0xFF + np.cumsum(~printable)).astype(
        "<u2"
    )


def _uses_regex_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and "merges" in model
        and not any(map(model.get, _NON_PLAIN_BPE_OPTIONS))
        and all(
            chr(code_point) in model["vocab"] for code_point in _build_byte_alphabet()
        )
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where the regex starts a new pre-token regardless of the rest of the text."""
    split_mask = np.zeros(len(data), bool)
    # Only whitespace and punctuation are candidate boundaries; each is checked against its two neighbours.
    candidates = np.flatnonzero(data[1:-1] < 0x30) + 1
    prev_byte = data[candidates - 1]
    current_byte = data[candidates]
    next_byte = data[candidates + 1]
    split_mask[
        candidates[
            (current_byte == 0x20) & _IS_VISIBLE[next_byte] | _IS_LETTER[prev_byte]
        ]
    ] = True
    single_newlines = candidates[
        (current_byte == 0x0A)
        & (prev_byte > 0x20)
        & (prev_byte < 0x7F)
        & _IS_VISIBLE[next_byte]
    ]
    split_mask[single_newlines] = split_mask[single_newlines + 1] = True
    # Discard splits derived from a text's first or last byte, whose neighbour belongs to another text.
    split_mask[offsets[offsets > 0] - 1] = split_mask[
        offsets[offsets < len(data) - 1] + 1
    ] = False
    return split_mask


class TextEncoder:
    """Produces the same token ids as the library, without adding special tokens.

    Tokenizers other than plain byte-level BPE fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Disable the library's parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._cache = None
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        if _uses_regex_pretokenizer(config):
            vocabulary = config["model"]["vocab"]
            merges = config["model"]["merges"]
            merge_pairs = [
                tuple(merge.split(" ") if isinstance(merge, str) else merge)
                for merge in merges
            ]
            self._tokenizer.model = BPE(vocabulary, merge_pairs, cache_capacity=0)
            self._model_only = Tokenizer(self._tokenizer.model)
            self._alphabet = _build_byte_alphabet()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
            self._added = "|".join(
                re.escape(token["content"]) for token in config.get("added_tokens", [])
            )
            self._cache = WordCache(self._encode_words)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return to_token_id_array([encoding.ids for encoding in encodings])

    def _encode_parts(self, pretokens: pa.Array) -> pa.Array:
        """Encode many pre-tokens in a single call.

        Every byte belongs to exactly one token, so byte offsets map the ids back to their pre-tokens.
        """
        data, offsets = flatten_to_bytes(pretokens)
        byte_level_words = (
            np.insert(self._alphabet[data], offsets[1:], 0x20)
            .tobytes()
            .decode("utf-16-le")
            .split(" ")[:-1]
        )
        [encoding] = self._model_only.encode_batch_fast(
            [byte_level_words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        if not self._added:
            return np.zeros(len(texts), bool)
        return pc.match_substring_regex(texts, self._added).to_numpy(
            zero_copy_only=False
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_pretoken = pc.match_substring_regex(
            words, _SINGLE_PRETOKEN_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_pretoken = is_pretoken & ~self._holds_added_token(words)
        id_arrays = [
            self._encode_whole(words.filter(~is_pretoken)),
            self._encode_parts(words.filter(is_pretoken)),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(is_pretoken, kind="stable"))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if not self._cache:
            return self._encode_whole(texts)
        data, offsets = flatten_to_bytes(texts)
        split_mask = _find_safe_split_points(data, offsets)
        # The library extracts added tokens before pre-tokenizing, so texts that contain one must not be split.
        for row in np.flatnonzero(self._holds_added_token(texts)):
            split_mask[offsets[row] : offsets[row + 1]] = False
        return self._cache.encode(data, offsets, split_mask)
