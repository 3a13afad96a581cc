"""Ranked lexical search: find the top documents by BM25 score for each query item in a table.

Texts are read once into bounded-size inverted index shards, which keep only terms that may occur in an item.
Corpus statistics are aggregated over those shards. Items are hash-partitioned into bounded-size blocks,
every block is searched against every shard using term presence masks, and the per-shard results are merged.
All arithmetic except the logarithm uses integers, so rankings do not depend on partitioning.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewtally.llm.arrays import (
    flatten_to_bytes,
    list_array,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    extract_byte_runs,
    slices,
)
from viewtally.llm.bitmaps import choose_bitmap_bits, collect_bitmap, might_contain
from viewtally.llm.documents import (
    NULL_ID_SENTINEL,
    arrow_schema,
    make_record_batch,
    cache_per_worker,
    select_texts,
    sanitize_text,
)
from viewtally.llm.term_masks import MAX_DOCUMENTS, IndexShard
from viewtally.operators.skew import BROADCAST_BYTES, lookup_join, salted_join
from viewtally.workspace import ScratchSpace, materialize

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

_SPARK_HASH_SEED = 42
_BITMAP_BITS = 27
_SLICE_BYTES = 1 << 20

_SHARDS_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, n_documents long, n_terms long, "
    "terms array<string>, sizes array<int>, documents binary, counts binary"
)
_HITS_SCHEMA = "item_id long, item_key long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters (Robertson and Zaragoza, 2009): k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    def damping(
        self, doc_lengths: list[int], n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return k1 times each document's length normalization factor, in thousandths."""
        scaled_lengths = (
            self.b_percent * length * n_documents // n_terms for length in doc_lengths
        )
        return self.k1_tenths * (
            100 - self.b_percent + np.fromiter(scaled_lengths, np.int64)
        )


@dataclass(frozen=True)
class ShardLayout:
    """Limits on how much of the corpus and items a task holds at once. These do not affect results."""

    shard_documents: int = 1 << 14
    shard_postings: int = 1 << 20
    block_terms: int = 1 << 15
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self):
        if (
            min(self.shard_postings, self.block_terms) < 1
            or not 1 <= self.shard_documents <= MAX_DOCUMENTS // 2
        ):
            raise ValueError(
                f"sizes must be positive, and a shard has at most {MAX_DOCUMENTS // 2} documents"
            )


class _Postings(NamedTuple):
    """Per-document frequencies of the ``vocabulary`` terms for a small batch of documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    documents: np.ndarray
    counts: np.ndarray


def _postings(batch: pa.RecordBatch, bitmap: np.ndarray) -> _Postings:
    data, offsets = flatten_to_bytes(pc.ascii_lower(batch["text"]))
    terms, offsets = extract_byte_runs(data, offsets, _IS_TERM_BYTE[data])
    codes, unique_terms = factorize(terms)
    hashes = map(
        xxh64_intdigest,
        unique_terms.to_numpy(zero_copy_only=False),
        repeat(_SPARK_HASH_SEED),
    )
    in_bitmap = might_contain(bitmap, np.fromiter(hashes, np.uint64, len(unique_terms)))
    term_doc_pairs = (np.cumsum(in_bitmap) - 1)[
        codes
    ] * batch.num_rows + offsets_to_segment_ids(offsets)
    term_doc_pairs, counts = np.unique(
        term_doc_pairs[in_bitmap[codes]], return_counts=True
    )
    return _Postings(
        batch["doc_id"],
        np.diff(offsets),
        unique_terms.filter(in_bitmap),
        *divmod(term_doc_pairs, batch.num_rows),
        counts,
    )


def _build_shard_row(chunks: list[_Postings]) -> list:
    codes, vocabulary = factorize(
        pa.concat_arrays([chunk.vocabulary for chunk in chunks])
    )
    term_offsets = lengths_to_offsets([len(chunk.vocabulary) for chunk in chunks])
    doc_offsets = lengths_to_offsets([len(chunk.lengths) for chunk in chunks])
    terms = codes[
        np.concatenate(
            [offset + chunk.terms for offset, chunk in zip(term_offsets, chunks)]
        )
    ]
    documents = np.concatenate(
        [offset + chunk.documents for offset, chunk in zip(doc_offsets, chunks)]
    )
    counts = np.concatenate([chunk.counts for chunk in chunks])
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    order = np.argsort(terms, kind="stable")

    def wrap_in_list(values) -> pa.Array:
        return list_array(values, [0, len(values)])

    return [
        wrap_in_list(pa.concat_arrays([chunk.doc_ids for chunk in chunks])),
        wrap_in_list(lengths),
        [np.count_nonzero(lengths)],
        [lengths.sum()],
        wrap_in_list(vocabulary),
        wrap_in_list(np.bincount(terms)),
        *([values[order].astype("<i4").tobytes()] for values in (documents, counts)),
    ]


def _group_into_shards(
    chunks: Iterable[_Postings], layout: ShardLayout
) -> Iterator[list[_Postings]]:
    buffer, n_documents, n_postings = [], 0, 0
    for chunk in chunks:
        # Copy the ids so that the source batch, including its texts, can be freed.
        buffer.append(chunk._replace(doc_ids=pa.concat_arrays([chunk.doc_ids])))
        n_documents = n_documents + len(chunk.lengths)
        n_postings = n_postings + len(chunk.counts)
        if n_documents >= layout.shard_documents or n_postings >= layout.shard_postings:
            yield buffer
            buffer, n_documents, n_postings = [], 0, 0
    if buffer:
        yield buffer


def _build_index_shards(
    docs: DataFrame, bitmap: np.ndarray, layout: ShardLayout
) -> DataFrame:
    """Build one row per shard, with the posting lists of the terms that pass the bitmap filter."""
    get_bitmap = cache_per_worker(docs.sparkSession, np.asarray, bitmap)
    schema = arrow_schema(_SHARDS_SCHEMA)

    def index_partition(batches):
        max_rows = layout.shard_documents
        bounded_batches = (
            batch.slice(start, max_rows)
            for batch in batches
            for start in range(0, batch.num_rows, max_rows)
        )
        chunks = chain.from_iterable(
            slices(rows, "text", _SLICE_BYTES) for rows in bounded_batches
        )
        for shard in _group_into_shards(
            (_postings(chunk, get_bitmap()) for chunk in chunks), layout
        ):
            yield make_record_batch(schema, _build_shard_row(shard))

    return select_texts(docs).mapInArrow(index_partition, _SHARDS_SCHEMA)


def _count_item_terms(items: DataFrame) -> DataFrame:
    distinct_items = items.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    terms = F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(TERM_PATTERN),
        0,
    )
    tokenized = distinct_items.select(
        "item_id", F.xxhash64("text").alias("item_key"), terms.alias("terms")
    )
    exploded = tokenized.select("item_id", "item_key", F.explode("terms").alias("term"))
    return exploded.groupBy(*exploded.columns).agg(F.count("*").alias("repeats"))


def _build_item_blocks(
    item_terms: DataFrame, shards: DataFrame, n_documents: int, n_blocks: int
) -> DataFrame:
    """Build one row per block of ``items``. Each item lists its indexed terms with positive IDF, and their weights."""
    doc_freqs = shards.select(F.inline(F.arrays_zip("terms", "sizes"))).toDF(
        "term", "size"
    )
    idf = F.floor(1000 * F.log((2 * n_documents + 2) / (2 * F.sum("size") + 1))).alias(
        "rarity"
    )
    term_idfs = doc_freqs.groupBy("term").agg(idf).filter("rarity > 0")
    weighted_terms = F.collect_list(
        F.struct("term", F.expr("rarity * repeats AS weight"))
    ).alias("terms")
    by_item = salted_join(
        item_terms, term_idfs, ["term"], ["item_id", "item_key"]
    ).groupBy("item_id", "item_key")
    block_id = (
        F.pmod(F.xxhash64("item_id", "item_key"), F.lit(n_blocks))
        .cast("int")
        .alias("block")
    )
    item_struct = F.struct("item_id", "item_key", "terms")
    return (
        by_item.agg(weighted_terms)
        .groupBy(block_id)
        .agg(F.collect_list(item_struct).alias("items"))
    )


def _search_tile(tile: pa.StructScalar, length_norms: np.ndarray, top: int) -> list:
    """Return the top documents for each item in a tile (one shard paired with one block of items)."""
    documents, counts = (
        np.frombuffer(tile[name].as_buffer(), "<i4").astype(int)
        for name in ("documents", "counts")
    )
    saturated_tfs = 10**9 * counts // (1000 * counts + length_norms[documents])
    doc_ids = tile["doc_ids"].values
    items = tile["items"].values
    shard = IndexShard(
        doc_ids.fill_null(NULL_ID_SENTINEL).to_numpy(),
        tile["sizes"].values.to_numpy(),
        documents,
        saturated_tfs,
    )

    query_terms = items.field("terms").flatten()
    term_ids = (
        pc.index_in(query_terms.field("term"), tile["terms"].values)
        .fill_null(-1)
        .to_numpy()
        .astype(int)
    )
    matched = np.flatnonzero(term_ids >= 0)
    term_ids, weights = (
        term_ids[matched],
        query_terms.field("weight").to_numpy()[matched],
    )
    offsets = np.searchsorted(
        matched, lengths_to_offsets(items.field("terms").value_lengths().to_numpy())
    )
    top_docs, scores = zip(
        *(
            shard.best(term_ids[start:stop], weights[start:stop], top)
            for start, stop in pairwise(offsets)
        )
    )
    rows = offsets_to_segment_ids(lengths_to_offsets([*map(len, top_docs)]))
    hits = doc_ids.take(np.concatenate(top_docs)), np.concatenate(scores)
    return [
        items.field("item_id").take(rows),
        items.field("item_key").take(rows),
        *hits,
    ]


def search_top_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    bm25: Bm25Params = Bm25Params(),
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each (``item_id``, ``text``) in ``items``.

    Only A to Z are lowercased. A term's IDF is floor(1000 ln((2N + 2) / (2df + 1))), where df is its
    document frequency and N is the number of documents with at least one term. Each occurrence of a term
    in the item adds its IDF times the document's saturated term frequency, in millionths. Documents that
    score zero are omitted, so null and empty texts on either side produce no rows. Ties are broken by
    ``doc_id``, nulls last.

    Every row of ``docs`` counts as a document, including duplicates. Rows of ``items`` are deduplicated,
    and different texts with the same id are ranked separately. Texts and items are never truncated.
    """
    if top < 1:
        raise ValueError("top must be positive")
    schema = arrow_schema(_HITS_SCHEMA)
    with ScratchSpace(docs.sparkSession) as scratch:
        item_terms, n_item_terms = scratch.save_counting(_count_item_terms(items))
        bitmap = collect_bitmap(
            item_terms,
            F.xxhash64("term"),
            choose_bitmap_bits(n_item_terms, _BITMAP_BITS),
        )
        shards = scratch.save(_build_index_shards(docs, bitmap, layout))
        n_documents, n_terms = (
            shards.agg(F.sum("n_documents"), F.sum("n_terms")).fillna(0).first()
        )

        def search_partition(batches):
            for tile in chain.from_iterable(
                batch.to_struct_array() for batch in batches
            ):
                length_norms = bm25.damping(
                    tile["lengths"].values.to_numpy().tolist(), n_documents, n_terms
                )
                yield make_record_batch(schema, _search_tile(tile, length_norms, top))

        n_blocks = n_item_terms // layout.block_terms + 1
        replicated_shards = shards.filter(F.size("terms") > 0).withColumn(
            "block", F.expr(f"explode(sequence(0, {n_blocks - 1}))")
        )
        item_blocks = _build_item_blocks(item_terms, shards, n_documents, n_blocks)
        tiles = lookup_join(
            replicated_shards,
            item_blocks,
            ["block"],
            ["doc_ids", "lengths"],
            "inner",
            layout.broadcast_bytes,
        )
        rank_window = Window.partitionBy("item_id", "item_key").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        ranked = tiles.mapInArrow(search_partition, _HITS_SCHEMA).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return materialize(
            ranked.filter(F.col("rank") <= top).select(
                "item_id", "rank", "doc_id", "score"
            )
        )
