"""NumPy views of Arrow columns, for processing within a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment values[offsets[i]:offsets[i + 1]]. The segments must cover all values."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices holding about ``target_bytes`` of ``column``. Larger values are kept whole."""
    if batch.num_rows:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        slice_bytes = ends[-1] // max(ends[-1] // target_bytes, 1) + 1
        split_points = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
        for start, stop in pairwise([0, *split_points, batch.num_rows]):
            yield batch.slice(start, stop - start)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words and the per-text offsets into them."""
    data, offsets = flatten_to_bytes(texts)
    return extract_byte_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def extract_byte_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the maximal runs of bytes selected by ``mask`` within each text, and the per-text offsets into them."""
    is_run_start = mask.copy()
    is_run_start[1:] &= ~mask[:-1]
    text_starts = offsets[offsets < len(data)]
    is_run_start[text_starts] = mask[text_starts]
    packed = data[mask]
    runs = binary_array(
        packed, np.append(np.flatnonzero(is_run_start[mask]), len(packed))
    )
    return runs, np.searchsorted(np.flatnonzero(is_run_start), offsets)


def factorize(values) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning their integer codes and the distinct values in code order."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def rolling_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every window of ``width`` values by repeatedly doubling the window."""
    values = values.astype(np.uint64)
    multiplier = _HASH_MULTIPLIER + 8 * seed
    if len(values) < width:
        return values[:0]
    hashes, window_size = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-window_size] * np.uint64(pow(multiplier, window_size, 1 << 64))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(multiplier) + values[window_size:]
            window_size += 1
    return hashes * np.uint64(multiplier)


def spread(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash each 64-bit key to ``num_bits`` bits."""
    return (
        keys.view(np.uint64) * np.uint64(_HASH_MULTIPLIER) >> np.uint64(64 - num_bits)
    ).view(np.int64)


class IntMap:
    """Immutable hash map from distinct, non-negative 64-bit keys to 32-bit values, with vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self._bits = (4 * len(keys) + 1).bit_length()
        order, ranks = np.argsort(slots := spread(keys, self._bits)), np.arange(
            len(keys)
        )
        # Resolve collisions by linear probing: each key takes its hash slot or the next free one.
        positions = np.maximum.accumulate(slots[order] - ranks) + ranks
        size = positions.max(initial=1 << self._bits) + 2
        self._keys = np.full(size, -1)
        self._values = np.full(size, missing, np.int32)
        self._keys[positions], self._values[positions] = keys[order], values[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        query_keys = keys.ravel()
        stored_keys = self._keys.take(slots := spread(query_keys, self._bits))
        pending = np.flatnonzero((stored_keys != query_keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._keys.take(slots[pending])
            pending = pending[(stored_keys != query_keys[pending]) & (stored_keys >= 0)]
        return self._values.take(slots).reshape(keys.shape)


def to_token_id_array(encoded: list[list[int]]) -> pa.Array:
    return list_array(
        np.fromiter(chain.from_iterable(encoded), np.int32),
        lengths_to_offsets([*map(len, encoded)]),
    )


class _SegmentBuffer:
    """Variable-length segments, appended in place to a single buffer that grows by doubling."""

    def __init__(self, dtype):
        self.values = np.empty(1 << 16, dtype)
        self.offsets = np.zeros(1 << 16, np.int32)

    def put(self, count: int, values: np.ndarray, offsets: np.ndarray) -> None:
        """Keep the first ``count`` segments and append the new ones after them."""
        used = self.offsets[count]
        self.values = self._written(self.values, used, values)
        self.offsets = self._written(self.offsets, count, used + offsets)

    @staticmethod
    def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
        if start + len(values) > len(buffer):
            buffer, prefix = (
                np.empty(2 * (start + len(values)), buffer.dtype),
                buffer[:start],
            )
            buffer[:start] = prefix
        buffer[start : start + len(values)] = values
        return buffer


class WordCache:
    """Cache of token ids per distinct word, for tokenizers that can encode each word independently."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.Array],
        capacity: int = 12 << 20,
        words_at_once: int = 4096,
    ):
        self._encode = encode
        self._capacity = capacity
        self._words_at_once = words_at_once
        self._count = 0
        self._words = _SegmentBuffer(np.uint8)
        self._ids = _SegmentBuffer(np.int32)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return a list of token ids per text. The byte mask ``is_word_start`` is modified in place."""
        is_word_start[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(is_word_start)
        codes, words = factorize(binary_array(data, np.append(starts, len(data))))
        ids = self._ids_of(words).take(codes)
        return list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while self._words.offsets[self._count] > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._count = self._count * 3 // 4
        buffers = [
            None,
            pa.py_buffer(self._words.offsets),
            pa.py_buffer(self._words.values),
        ]
        word_indices = pc.index_in(
            pa.Array.from_buffers(pa.binary(), self._count, buffers),
            words.cast(pa.binary()),
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        missing = np.flatnonzero(cache_indices < 0)
        cache_indices[missing] = self._count + np.arange(len(missing))
        for start in range(0, len(missing), self._words_at_once):
            new_words = words.take(missing[start : start + self._words_at_once])
            ids = self._encode(new_words.cast(pa.large_string()))
            self._words.put(self._count, *flatten_to_bytes(new_words))
            self._ids.put(self._count, ids.values.to_numpy(), ids.offsets.to_numpy())
            self._count += len(new_words)
        return list_array(self._ids.values, self._ids.offsets[: self._count + 1]).take(
            cache_indices
        )
