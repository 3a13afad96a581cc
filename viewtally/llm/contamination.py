"""Detect benchmark contamination by fuzzy matching, in a single scan of the documents for any benchmark size.

Benchmark items are normalized and split into bounded-length segments. If the segments are small enough, their
q-gram index is broadcast and each task searches its own texts. Otherwise they remain a DataFrame, indexed
by seeds: pairs of q-grams, at least one of which is preserved in every match.

1. A bitmap filter of the benchmark's seeds selects the candidate passages.
2. The passages' seeds are joined to the index, salting frequent seeds to handle skew.
3. Passages are paired with the segments they share a seed with. Their common q-grams are counted in
   diagonal bands, and regions that reach the q-gram lemma's threshold are aligned.

The broadcast and join strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import list_array, lengths_to_offsets, offsets_to_segment_ids
from viewtally.llm.bitmaps import choose_bitmap_bits, collect_bitmap, might_contain
from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    map_slices,
    cache_per_worker,
    sanitize_text,
    without,
)
from viewtally.llm.probes import NormalizedTexts, FuzzyMatcher, SearchConfig, fold_item
from viewtally.llm.seeds import (
    SeedShape,
    iter_item_seeds,
    get_seed_shapes,
    iter_text_seeds,
)
from viewtally.operators.skew import salted_join
from viewtally.workspace import ScratchSpace, materialize

# Broadcast a benchmark only if the measured character count of its segments is within this limit.
MAX_BROADCAST_CHARS = 1 << 21

_SEGMENT_PROBES = 128
_PASSAGE_CHARS = 1 << 8
_CELLS_PER_BATCH = 1 << 9
_BITMAP_BITS = 28

_DOC_KEY_SCHEMA = "doc_id long, doc_key long, text_key long"
_MATCH_SCHEMA = (
    f"{_DOC_KEY_SCHEMA}, item_id long, item_chars long, edits int, start long, end long"
)


def _split_into_segments(benchmark: DataFrame, config: SearchConfig) -> DataFrame:
    """Split the normalized items into overlapping segments that together contain all of their probes."""
    step = _SEGMENT_PROBES * config.stride

    def split_batch(batch: pa.RecordBatch) -> list:
        items = [*map(fold_item, batch["text"].to_pylist())]
        starts = [
            range(0, max(len(item) - config.probe_chars, bool(item)), step)
            for item in items
        ]
        texts = [
            item[start : start + step + config.probe_chars]
            for item, item_starts in zip(items, starts)
            for start in item_starts
        ]
        row_indices = offsets_to_segment_ids(lengths_to_offsets([*map(len, starts)]))
        return [
            batch["item_id"].take(row_indices),
            np.array([*map(len, items)])[row_indices],
            texts,
        ]

    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    segments = map_slices(
        items, split_batch, "item_id long, item_chars long, text string"
    )
    return segments.withColumn("segment", F.monotonically_increasing_id())


def _match_by_broadcast(
    docs: DataFrame, segments: DataFrame, config: SearchConfig
) -> DataFrame:
    def build_matcher(table: pa.Table):
        item_columns = [
            table[name].combine_chunks() for name in ("item_id", "item_chars")
        ]
        return item_columns, FuzzyMatcher(table["text"].to_pylist(), config)

    get_matcher = cache_per_worker(
        docs.sparkSession,
        build_matcher,
        segments.select("item_id", "item_chars", "text").toArrow(),
    )

    def match_batch(batch: pa.RecordBatch) -> list:
        item_columns, matcher = get_matcher()
        row_indices, segment_indices, *match_columns = matcher.matches(
            batch["text"].to_pylist()
        )
        return [
            *batch.drop_columns("text").take(row_indices).columns,
            *(column.take(segment_indices) for column in item_columns),
            *match_columns,
        ]

    return map_slices(select_keyed_texts(docs), match_batch, _MATCH_SCHEMA)


def _build_seed_index(segments: DataFrame, config: SearchConfig) -> DataFrame:
    def extract_seeds(batch: pa.RecordBatch) -> list:
        row_indices, *hashes = map(
            np.concatenate, zip(*iter_item_seeds(batch["text"].to_pylist(), config))
        )
        distinct_indices = _distinct_seed_indices(row_indices, hashes[0])
        return [
            batch["segment"].take(row_indices[distinct_indices]),
            *(column[distinct_indices].view(np.int64) for column in hashes),
        ]

    return map_slices(
        segments,
        extract_seeds,
        "segment long, seed long, first_piece long, second_piece long",
    )


def _distinct_seed_indices(group_ids: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return one index per distinct (group, seed) pair, ordered by group."""
    order = np.lexsort((seeds, group_ids))
    return order[
        (np.diff(group_ids[order], prepend=-1) != 0)
        | (seeds[order] != np.roll(seeds[order], 1))
    ]


def _iter_seeded_cells(
    normalized: NormalizedTexts,
    shapes: set[SeedShape],
    bitmap: np.ndarray,
    size: int,
    margin: int,
) -> Iterator:
    """Group seeds into cells of ``size`` characters, yielding first and last positions, counts and distinct seeds."""
    batch_chars = _CELLS_PER_BATCH * size
    for start in range(0, len(normalized.points), batch_chars):
        seed_hits = iter_text_seeds(
            normalized.points[start : start + batch_chars + margin], shapes, bitmap
        )
        positions, seeds = map(np.concatenate, zip(*seed_hits))
        order = np.argsort(positions)[: np.count_nonzero(positions < batch_chars)]
        positions = start + positions[order]
        seeds = seeds[order]
        cell_ids = (
            positions
            - (positions - normalized.starts[normalized.rows(positions)]).clip(0) % size
        )
        _, first_indices, cell_ids, counts = np.unique(
            cell_ids, return_index=True, return_inverse=True, return_counts=True
        )
        distinct_indices = _distinct_seed_indices(cell_ids, seeds)
        yield positions[first_indices], positions[
            first_indices + counts - 1
        ], np.bincount(cell_ids[distinct_indices]), seeds[distinct_indices]


def _extract_candidate_passages(
    docs: DataFrame, get_bitmap: Callable, shapes: set[SeedShape], config: SearchConfig
) -> DataFrame:
    """Extract bounded-length passages and their ``offset``. Each match is fully contained in a passage with its seed."""

    def extract_passages(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        normalized = NormalizedTexts(texts, config)
        cells = _iter_seeded_cells(
            normalized, shapes, get_bitmap(), _PASSAGE_CHARS, config.margin
        )
        first_positions, last_positions, counts, seeds = map(
            np.concatenate, zip(*cells)
        )
        row_indices = normalized.rows(first_positions)
        starts, ends = normalized.spans(
            row_indices, first_positions - config.margin, last_positions + config.margin
        )
        passage_texts = [
            texts[row][start:end] for row, start, end in zip(row_indices, starts, ends)
        ]
        return [
            *batch.drop_columns("text").take(row_indices).columns,
            starts,
            passage_texts,
            list_array(seeds, lengths_to_offsets(counts)),
        ]

    passages = map_slices(
        select_keyed_texts(docs),
        extract_passages,
        f"{_DOC_KEY_SCHEMA}, offset long, text string, seeds array<long>",
    )
    return passages.withColumn("passage", F.monotonically_increasing_id())


def _verify_candidates(pairs: DataFrame, config: SearchConfig) -> DataFrame:
    """Match each passage against its segment. Range partitioning reuses a segment's index while splitting hot keys."""

    def match_segment(group: pa.RecordBatch) -> list:
        row_indices, _, *match_columns = FuzzyMatcher(
            [group["segment_text"][0].as_py()], config
        ).matches(group["text"].to_pylist())
        return [group["row"].to_numpy()[row_indices], *match_columns]

    def verify_batch(batch: pa.RecordBatch) -> list:
        _, first_indices, counts = np.unique(
            batch["segment"].to_numpy(), return_index=True, return_counts=True
        )
        groups = map(
            batch.append_column("row", pa.array(range(batch.num_rows))).slice,
            first_indices,
            counts,
        )
        row_indices, edits, *span = map(
            np.concatenate, zip(*map(match_segment, groups))
        )
        *metadata_columns, offsets = (
            batch.select(
                ["doc_id", *DOC_KEY_COLUMNS, "item_id", "item_chars", "offset"]
            )
            .take(row_indices)
            .columns
        )
        return [
            *metadata_columns,
            edits,
            *(position + offsets.to_numpy() for position in span),
        ]

    # Pairs are small but slow to align, so set an explicit partition count to stop AQE from coalescing by size.
    spark = pairs.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    partitioned_pairs = pairs.repartitionByRange(
        num_partitions, "segment", "passage"
    ).sortWithinPartitions("segment")
    return map_slices(partitioned_pairs, verify_batch, _MATCH_SCHEMA)


def _match_by_join(
    docs: DataFrame,
    segments: DataFrame,
    chars: int,
    config: SearchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    lengths = (
        segments.select(F.least(F.length("text"), F.lit(config.probe_chars)))
        .distinct()
        .collect()
    )
    shapes = {
        shape for (length,) in lengths for shape in get_seed_shapes(length, config)
    }
    index = scratch.save(_build_seed_index(segments, config))
    hashes = index.select(
        F.explode(F.array("seed", "first_piece", "second_piece")).alias("hash")
    )
    bitmap = collect_bitmap(
        hashes, F.col("hash"), choose_bitmap_bits(chars, _BITMAP_BITS)
    )
    passages = scratch.save(
        _extract_candidate_passages(
            docs,
            cache_per_worker(docs.sparkSession, np.asarray, bitmap),
            shapes,
            config,
        )
    )
    seeds = passages.select("passage", F.explode("seeds").alias("seed"))
    pairs = scratch.save(
        salted_join(seeds, index, ["seed"], ["passage"])
        .select("passage", "segment")
        .distinct()
    )
    pairs = scratch.save(
        salted_join(pairs, passages.drop("seeds"), ["passage"], ["segment"])
    )
    pairs = salted_join(
        pairs,
        segments.withColumnRenamed("text", "segment_text"),
        ["segment"],
        ["passage"],
    )
    return _verify_candidates(scratch.save(pairs), config)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    broadcast_chars: int = MAX_BROADCAST_CHARS,
) -> DataFrame:
    """Return one row per document and ``item_id`` with a matching probe, ignoring case and whitespace type.

    Every non-blank item is searched. ``item_chars`` is the item's length, which helps callers distinguish
    a leak from a common word, and ``edits`` is the minimum edit distance over the matching probes. ``start``
    and ``end`` span all matching probes, in code points and accurate to within the edits. Null, empty and
    blank texts and items match nothing, and duplicate rows on either side produce a single row. Texts and
    items of any length are searched in full, in bounded chunks.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        segments = scratch.save(_split_into_segments(benchmark, config))
        chars = segments.agg(F.sum(F.length("text"))).first()[0] or 0
        if chars <= max(broadcast_chars, 0):
            matches = _match_by_broadcast(docs, segments, config)
        else:
            matches = _match_by_join(docs, segments, chars, config, scratch)
        agg_funcs = {"item_chars": F.max, "edits": F.min, "start": F.min, "end": F.max}
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        return materialize(
            matches.groupBy("doc_id", *DOC_KEY_COLUMNS, "item_id").agg(*agg_exprs)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_benchmark_matches`` does not match, unchanged.

    Very short items such as "yes" match most texts. Exclude them from ``benchmark`` unless that is intended.
    """
    return without(docs, find_benchmark_matches(docs, benchmark, config))
