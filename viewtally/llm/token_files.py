"""Read and write token ids as ORC files sorted by ``doc_id``.

ORC stores the token ids of all documents in a stripe as one run-length encoded integer stream. Stripes
are read in parallel, and the row index and a Bloom filter on ``doc_id`` let lookups skip row groups
that cannot contain the requested documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally import storage
from viewtally.llm.arrays import list_array, slices
from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    arrow_schema,
    make_record_batch,
    select_keyed_texts,
    cache_per_worker,
)
from viewtally.llm.text_encoder import TextEncoder
from viewtally.operators.skew import lookup_join

TOKEN_FILE_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: bytes,
    end_id: int = 0,
    stripe_bytes: int = 16 << 20,
    group_rows: int = 1000,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new folder of ORC files in ascending ``doc_id`` order.

    ``tokenizer`` is the content of the tokenizer's JSON file. A null or empty text produces only
    ``end_id``. Rows with the same ``doc_id`` are ordered by text hash, duplicate rows are preserved, and
    null ids sort last. Each text is encoded into a single row regardless of length, and texts are
    shuffled once. Each file under ``tokens`` covers a ``doc_id`` range, which the ``files`` table
    records along with the file's token offset.
    """
    get_encoder = cache_per_worker(docs.sparkSession, TextEncoder, tokenizer)
    schema = arrow_schema(TOKEN_FILE_SCHEMA)

    def encode_partition(batches):
        tokens_written = 0
        for chunk in chain.from_iterable(
            slices(batch, "text", 1 << 22) for batch in batches
        ):
            token_ids = get_encoder().encode(chunk["text"])
            offsets = token_ids.offsets.to_numpy()
            values = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = [
                tokens_written + offsets[:-1],
                np.diff(offsets),
                list_array(values, offsets),
            ]
            yield make_record_batch(schema, [chunk["doc_id"], chunk["part"], *columns])
            tokens_written += len(values)

    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
    )
    options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.size.check.ratio": 1,
        "orc.rows.between.memory.checks": group_rows,
        "orc.row.index.stride": group_rows,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with_partition_id = sorted_docs.select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    )
    with_partition_id.mapInArrow(encode_partition, TOKEN_FILE_SCHEMA).write.options(
        **options
    ).orc(storage.join(path, "tokens"))
    # Write the file index last so that its presence marks the output as complete.
    _build_file_index(_read(docs.sparkSession, path)).write.parquet(
        storage.join(path, "files")
    )


def _read(
    spark: SparkSession, path: str, file_names: Sequence[str] = ("",)
) -> DataFrame:
    return spark.read.schema(TOKEN_FILE_SCHEMA).orc(
        [storage.literal(storage.join(path, "tokens", name)) for name in file_names]
    )


def _build_file_index(rows: DataFrame) -> DataFrame:
    """Return each file's ``doc_id`` range and its partition's token offset, without reading the ``ids`` column."""
    aggregations = (
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    file_stats = rows.groupBy(F.col("_metadata.file_name").alias("name"), "part").agg(
        *aggregations
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    )
    return file_stats.withColumn("part_start", F.coalesce(preceding_tokens, F.lit(0)))


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for ``doc_ids``, or for all documents.

    A lookup opens only the files whose range covers a requested id, and reads only the row groups that
    may contain one. Unknown ids return no rows, and each document is a single row regardless of length.
    """
    file_index = spark.read.parquet(storage.literal(storage.join(path, "files")))
    if doc_ids is None:
        rows = _read(spark, path)
    else:
        requested_ids = F.lit(np.array(doc_ids, np.int64))
        file_index = file_index.filter(
            F.exists(
                requested_ids,
                lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")),
            )
        )
        rows = _read(spark, path, [file.name for file in file_index.collect()]).filter(
            F.col("doc_id").isin(list(doc_ids))
        )
    with_offsets = lookup_join(
        rows,
        file_index.select("part", "part_start").distinct(),
        ["part"],
        ["start_in_part"],
    )
    return with_offsets.selectExpr(
        "doc_id", "part_start + start_in_part AS start", "n_tokens", "ids"
    )
