"""Near-duplicate detection using SimHash with deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment
differs in at most one bit. Masking each bit of a segment in turn produces signatures on which such
segments match. Segments are twice as long as with the standard pigeonhole scheme, so far fewer
unrelated fingerprints become candidate pairs.

Each stage deduplicates its data: documents are reduced to distinct fingerprints, fingerprints to
distinct segment values, and each task's verified edges to a spanning forest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewtally.llm.arrays import concat_ranges
from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    arrow_schema,
    make_record_batch,
    select_keyed_rows,
    select_keyed_texts,
    map_texts,
    split_by_key_bitmap,
    without,
)
from viewtally.operators.graph import connected_components
from viewtally.operators.skew import salted_join, with_group_totals
from viewtally.workspace import ScratchSpace, materialize

SEED = 42

# Fingerprints that share a segment value are verified in blocks of roughly this size.
BLOCK_SIZE = 512

_CHUNK_BYTES = 1 << 18
_WHITESPACE = re.compile(rb"\s")


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield a text's shingles in bounded chunks. A text shorter than ``shingle_words`` words is one shingle."""
    words, start, has_yielded = [], 0, False
    while start < len(text):
        boundary = _WHITESPACE.search(text, start + _CHUNK_BYTES)
        stop = boundary.end() if boundary else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= shingle_words:
            yield list(
                map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
            )
            words, has_yielded = words[len(words) - shingle_words + 1 :], True
        start = stop
    if words and not has_yielded:
        yield [b" ".join(words)]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed 64-bit integer: the bits set in over half of the shingles' XXH64 hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
        n_shingles += len(shingles)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _split_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint segment with its bit offset, width and masked (unshifted) value."""
    n_segments = max_distance // 2 + 1
    segments = []
    for low, high in pairwise(64 * i // n_segments for i in range(n_segments + 1)):
        mask = np.array((1 << high) - (1 << low), np.uint64).view(np.int64).item()
        value = F.col("fingerprint").bitwiseAND(F.lit(mask))
        segments.append(
            F.struct(
                F.lit(low).alias("low"),
                F.lit(high - low).alias("width"),
                value.alias("value"),
            )
        )
    return fingerprints.select("fingerprint", F.inline(F.array(*segments)))


def _find_adjacent_values(values: DataFrame) -> DataFrame:
    """Find pairs of segment values that differ in one bit by joining on the value with that bit masked.

    At most two distinct values can share a signature, so this join has no hot keys.
    """
    variants = values.select(
        "value", F.explode(F.expr("sequence(low, low + width - 1)")).alias("bit"), "low"
    )
    signature = F.expr("value & ~shiftleft(1L, bit)").alias("signature")
    bit_unset = variants.filter("getbit(value, bit) = 0").select(
        "low", "bit", signature
    )
    bit_set = variants.filter("getbit(value, bit) = 1").select("low", "bit", signature)
    return bit_unset.join(
        bit_set.hint("shuffle_hash"), ["low", "bit", "signature"]
    ).selectExpr(
        "low", "signature AS value", "signature | shiftleft(1L, bit) AS other_value"
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the pairs of blocks whose segment values are equal or differ in one bit."""
    values = blocks.select("low", "width", "value", "size").distinct()
    equal_pairs = values.filter("size > 1").selectExpr(
        "low", "value", "value AS other_value"
    )
    other_blocks = blocks.selectExpr(
        "low", "value AS other_value", "block AS other_block", "members AS others"
    )
    return (
        equal_pairs.unionByName(_find_adjacent_values(values))
        .join(blocks, ["low", "value"])
        .join(other_blocks, ["low", "other_value"])
        .filter("value <> other_value OR block <= other_block")
        .select("members", "others")
    )


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges (a, b) to one edge from each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, roots = endpoints[: len(a)], endpoints[len(a) :], np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _iter_close_pairs(
    left_blocks: pa.Array, right_blocks: pa.Array, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs within ``max_distance`` from a batch of block pairs, about a million comparisons at a time."""
    left = left_blocks.flatten().to_numpy()
    right = right_blocks.flatten().to_numpy()
    right_sizes = right_blocks.value_lengths().to_numpy()
    left_sizes = left_blocks.value_lengths().to_numpy()
    right_starts = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
    right_sizes = np.repeat(right_sizes, left_sizes)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(right_sizes, dtype=np.int64) >> 20)) + 1
    )
    for chunk in map(slice, [0, *split_points], [*split_points, len(left)]):
        a = np.repeat(left[chunk], right_sizes[chunk])
        b = right[concat_ranges(right_starts[chunk], right_sizes[chunk])]
        is_close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        yield a[is_close], b[is_close]


def build_fingerprint_edges(
    fingerprints: DataFrame, scratch: ScratchSpace, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    schema = arrow_schema("a long, b long")

    def verify_candidates(batches):
        for batch in batches:
            forest = np.empty(0, np.int64), np.empty(0, np.int64)
            for pairs in _iter_close_pairs(
                batch["members"], batch["others"], max_distance
            ):
                forest = spanning_forest(*map(np.concatenate, zip(forest, pairs)))
            yield make_record_batch(schema, forest)

    aggregations = {"size": ("sum", F.lit(1))}
    segments = with_group_totals(
        _split_fingerprints(fingerprints, max_distance),
        ["low", "value"],
        ["fingerprint"],
        aggregations,
    )
    blocks = (
        segments.withColumn(
            "block",
            F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / block_size)),
        )
        .groupBy("low", "width", "value", "size", "block")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return _build_block_pairs(scratch.save(blocks)).mapInArrow(
        verify_candidates, "a long, b long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each input row's ``fingerprint``, ``component_id`` and whether it ``is_first`` in its component.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``. ``component_id``
    is the minimum ``doc_id`` in the connected component, and is null only if all its ids are null.
    Texts with no words, including null and empty texts, have fingerprint zero and are matched like any
    other. Ties between different texts with the minimum id are broken by text hash. Long texts are
    processed in bounded chunks, and every shingle contributes to the fingerprint.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 63"
        )

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprinted = scratch.save(
            map_texts(
                select_keyed_texts(docs), compute_fingerprints, "fingerprint long"
            )
        )
        distinct_fingerprints = scratch.save(
            fingerprinted.groupBy("fingerprint").agg(
                F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("own")
            )
        )
        edges = build_fingerprint_edges(
            distinct_fingerprints.select("fingerprint"),
            scratch,
            max_distance,
            block_size,
        )
        components = connected_components(edges, scratch, always_salted=True).toDF(
            "fingerprint", "component"
        )
        clustered = distinct_fingerprints.join(
            components, "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
        representatives = with_group_totals(
            clustered, ["component"], ["fingerprint"], {"first": ("min", F.col("own"))}
        )
        result = salted_join(
            fingerprinted,
            scratch.save(representatives.select("fingerprint", "first")),
            ["fingerprint"],
            DOC_KEY_COLUMNS,
        )
        is_first = F.expr(
            "first.doc_key = doc_key AND first.text_key = text_key"
        ).alias("is_first")
        return materialize(
            result.select(
                *fingerprinted.columns,
                F.col("first.doc_id").alias("component_id"),
                is_first,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unmodified row per ``find_near_duplicates`` component: that of its first document.

    If that document has several rows, keep the one whose JSON representation sorts first.
    """
    clustered = find_near_duplicates(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        clustered.filter("is_first")
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
        .filter("count > 1")
        .select(*DOC_KEY_COLUMNS)
    )
    unique_rows = without(
        docs,
        clustered.filter("NOT is_first").select(*DOC_KEY_COLUMNS).union(duplicate_keys),
    )
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = split_by_key_bitmap(select_keyed_rows(docs), duplicate_keys)[
        1
    ].join(duplicate_keys, list(DOC_KEY_COLUMNS), "semi")
    return unique_rows.union(
        duplicate_rows.groupBy(*DOC_KEY_COLUMNS)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
