"""Distributed SentencePiece encoding and decoding that segments oversized documents across tasks.

Long texts are split into chunks at fixed offsets, regardless of content. Each chunk yields a transfer
matrix between the states at its two boundaries. Max-plus products of these matrices are associative,
so a tree reduction resolves the state at every boundary, and each chunk is then backtracked
independently. A short text is a single chunk with known boundary states. All ids come from the
lattice and match those the model produces for the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import getitem

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    arrow_schema,
    make_record_batch,
    select_keyed_texts,
    map_slices,
    map_texts,
    cache_per_worker,
)
from viewtally.llm.piece_lattice import PieceLattice
from viewtally.llm.piece_model import PieceModel
from viewtally.workspace import ScratchSpace, materialize

CHUNK_CHARS = 1 << 14

_CHUNK_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "chunk"]
_CHUNK_SCHEMA = "doc_id long, doc_key long, text_key long, chunk int, begin int, end int, text string"
_TRANSFER_SCHEMA = (
    "matrix array<array<double>>, entry_starts array<int>, exit_starts array<int>"
)
_SLICE_BYTES = 1 << 22


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def resolve_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the state at every boundary of one best path, using a tree reduction and top-down backtracking.

    Each state is chosen given the states on both sides, so ties cannot mix two different paths.
    """
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        levels.append(
            [*map(max_plus, level[0::2], level[1::2]), *level[len(level) // 2 * 2 :]]
        )
    states = list(np.unravel_index(level[0].argmax(), level[0].shape))
    for level in reversed(levels[:-1]):
        child_states = []
        for i, (entry_state, exit_state) in enumerate(zip(states, states[1:])):
            child_states.append(entry_state)
            if 2 * i + 1 < len(level):
                child_states.append(
                    (
                        level[2 * i][entry_state] + level[2 * i + 1][:, exit_state]
                    ).argmax()
                )
        states = [*child_states, states[-1]]
    return [int(state) for state in states]


def _split_into_chunks(
    oversized_df: DataFrame, get_lattice: Callable[[], PieceLattice], chunk_chars: int
) -> DataFrame:
    """Normalise and chunk texts, with enough overlap around [begin, end) to contain any piece crossing a boundary."""

    def split_batch(batch: pa.RecordBatch) -> list:
        overlap, chunks = get_lattice().model.longest, []
        for row_idx, text in enumerate(
            get_lattice().model.normalize(batch["text"].to_pylist()).to_pylist()
        ):
            for chunk_idx, start in enumerate(range(0, len(text) or 1, chunk_chars)):
                left = max(start - overlap, 0)
                stop = min(start + chunk_chars, len(text))
                chunks.append(
                    (
                        row_idx,
                        chunk_idx,
                        start - left,
                        stop - left,
                        text[left : stop + overlap],
                    )
                )
        row_indices, *columns = zip(*chunks)
        return [*batch.drop_columns("text").take(list(row_indices)).columns, *columns]

    return map_slices(oversized_df, split_batch, _CHUNK_SCHEMA)


def _encode_oversized_docs(
    oversized_df: DataFrame, get_lattice: Callable[[], PieceLattice], chunk_chars: int
) -> DataFrame:
    """Return one row per distinct document, with its ids and its occurrence count in ``copies``."""
    bounds_ddl = "doc_key long, text_key long, chunk int, first int, stop int"
    bounds_schema = arrow_schema(bounds_ddl)

    def add_transfers(batch: pa.RecordBatch) -> list:
        chunks = list(zip(*batch.select(["text", "begin", "end"]).to_pydict().values()))
        distinct_chunks = list(dict.fromkeys(chunks))
        transfers = dict(zip(distinct_chunks, get_lattice().transfers(distinct_chunks)))
        return [
            *batch.columns,
            *zip(
                *([values.tolist() for values in transfers[chunk]] for chunk in chunks)
            ),
        ]

    def resolve_chunk_bounds(doc_chunks: pa.Table) -> pa.Table:
        """Align each boundary to the start of its best-path piece, so chunks can be encoded independently."""
        doc_chunks = doc_chunks.sort_by("chunk").to_pydict()
        states = resolve_boundary_states(
            [np.array(matrix) for matrix in doc_chunks["matrix"]]
        )
        starts = map(getitem, doc_chunks["entry_starts"], states)
        stops = map(getitem, doc_chunks["exit_starts"], states[1:])
        return pa.Table.from_batches(
            [
                make_record_batch(
                    bounds_schema,
                    [*map(doc_chunks.get, _CHUNK_KEY_COLUMNS), [*starts], [*stops]],
                )
            ]
        )

    with ScratchSpace(oversized_df.sparkSession) as scratch:
        chunks_df = _split_into_chunks(oversized_df, get_lattice, chunk_chars)
        deduped_df = chunks_df.groupBy(*chunks_df.columns).count()
        chunks_df = scratch.save(
            map_slices(
                deduped_df,
                add_transfers,
                f"{_CHUNK_SCHEMA}, copies long, {_TRANSFER_SCHEMA}",
            )
        )
        # Set the partition count explicitly: the matrices are so small that Spark would coalesce them into one task.
        matrices_df = chunks_df.drop("text").repartition(
            len(chunks_df.inputFiles()) + 1, *DOC_KEY_COLUMNS
        )
        bounds_df = scratch.save(
            matrices_df.groupBy(*DOC_KEY_COLUMNS).applyInArrow(
                resolve_chunk_bounds, bounds_ddl
            )
        )
        aligned_text = F.expr("substring(text, first + 1, stop - first) AS text")
        aligned_df = chunks_df.join(bounds_df, _CHUNK_KEY_COLUMNS).select(
            "doc_id", *_CHUNK_KEY_COLUMNS, "copies", aligned_text
        )
        encoded_df = map_texts(
            aligned_df,
            lambda texts: [get_lattice().encode_closed(texts)],
            "ids array<int>",
            _SLICE_BYTES,
        )
        encoded_df = materialize(encoded_df)
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return encoded_df.groupBy("doc_id", *DOC_KEY_COLUMNS, "copies").agg(
        F.count("*").cast("int").alias("n_chunks"),
        F.flatten(sorted_chunks["ids"]).alias("ids"),
    )


def _decode(df: DataFrame, get_lattice: Callable[[], PieceLattice]) -> DataFrame:
    spark_schema = StructType(
        [*df.schema.toNullable(), *StructType.fromDDL("decoded binary")]
    )
    batch_schema = arrow_schema(spark_schema)

    def decode_batches(batches):
        for batch in batches:
            for offset in range(0, batch.num_rows, 256):
                batch_slice = batch.slice(offset, 256)
                yield make_record_batch(
                    batch_schema,
                    [
                        *batch_slice.columns,
                        get_lattice().model.decode(batch_slice["ids"]),
                    ],
                )

    return df.mapInArrow(decode_batches, spark_schema)


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null or empty lists decode to an empty string, null ids are skipped, and invalid UTF-8 from byte pieces
    becomes U+FFFD. Out-of-vocabulary ids raise an error. Lists are decoded whole, regardless of length.
    """
    ids_df = df.select(
        "doc_id", F.array_compact(F.col("ids").cast("array<int>")).alias("ids")
    )
    decoded_df = _decode(ids_df, cache_per_worker(df.sparkSession, PieceLattice, model))
    return decoded_df.select(
        "doc_id", F.make_valid_utf8(F.col("decoded").cast("string")).alias("text")
    )


def encode(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Tokenize each input row, returning its ``ids``, ``n_chunks`` and whether decoding restores the text (``round_trip``).

    ``model`` is a serialised unigram or BPE model with byte fallback and no user-defined pieces. Null
    and empty texts produce no ids. Texts of up to ``chunk_chars`` characters are encoded as one chunk
    without a shuffle; longer texts are distributed across tasks and take linear time regardless of
    content. Ties between paths are broken deterministically. The round trip fails only when the
    model's normalisation is lossy, for example on a literal U+2581.
    """
    if chunk_chars < PieceModel(model).longest:
        raise ValueError(
            "a chunk must be at least as long as the model's longest piece"
        )
    get_lattice = cache_per_worker(docs.sparkSession, PieceLattice, model)

    def encode_unchunked(texts: pa.Array) -> list:
        ids = get_lattice().encode_closed(
            get_lattice().model.normalize(texts.to_pylist())
        )
        return [np.ones(len(ids), np.int32), ids, get_lattice().model.decode(ids)]

    keyed_df = select_keyed_texts(docs)
    is_oversized = F.length("text") > chunk_chars
    unchunked_df = map_texts(
        keyed_df.filter(~is_oversized),
        encode_unchunked,
        "n_chunks int, ids array<int>, decoded binary",
        _SLICE_BYTES,
    )
    oversized_df = _decode(
        _encode_oversized_docs(keyed_df.filter(is_oversized), get_lattice, chunk_chars),
        get_lattice,
    )
    oversized_df = oversized_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copy", "copies")
    round_trip = (F.xxhash64("decoded") == F.col("text_key")).alias("round_trip")
    return unchunked_df.unionByName(oversized_df).select(
        "doc_id", "n_chunks", "ids", round_trip
    )
