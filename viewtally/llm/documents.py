"""Shared helpers for keying documents, running Python functions over their texts and filtering by key."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtally import storage
from viewtally.llm.arrays import slices
from viewtally.llm.bitmaps import split_by_bitmap

# Composite key that identifies a document even if its id is null or shared with another text.
DOC_KEY_COLUMNS = ("doc_key", "text_key")

# Small enough that arrays with one element per byte of a slice still fit in the CPU cache.
SLICE_BYTES = 1 << 18

NULL_ID_SENTINEL = (1 << 63) - 1

# An 8 MB bitmap, with a false positive rate of about 1 in 7 at ten million keys.
_KEY_BITMAP_BITS = 26

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def key_columns() -> list[Column]:
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), F.xxhash64(sanitize_text()).alias("text_key")]


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_columns
    )


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return select_texts(docs, *key_columns(), *extra_columns)


def select_keyed_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the key columns and the original row, nested in a ``row`` struct to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *key_columns(), *extra_columns)


def split_by_key_bitmap(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split keyed rows into those definitely not in ``lookup_df`` and possible matches. Only the latter need a shuffle join."""
    return split_by_bitmap(
        df, lookup_df, F.xxhash64(*DOC_KEY_COLUMNS), _KEY_BITMAP_BITS
    )


def without(docs: DataFrame, rejected_df: DataFrame, *extra_keys: Column) -> DataFrame:
    """Anti-join ``docs`` against ``rejected_df`` on the document key and any extra key columns."""
    unmatched_df, candidate_df = split_by_key_bitmap(
        select_keyed_rows(docs, *extra_keys), rejected_df
    )
    join_keys = candidate_df.drop("row").columns
    return unmatched_df.unionByName(
        candidate_df.join(rejected_df.select(join_keys), join_keys, "anti")
    ).select("row.*")


def arrow_schema(spark_schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )


def make_record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting each to its field's type."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a limit is already configured.

    With Spark's default, every task grows several buffers to 64 MB in both the JVM and Python. The
    limit does not affect results, and no operator sets it, so call this during job setup.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "3m")


def map_slices(
    df: DataFrame,
    func: Callable,
    output_schema: str | StructType,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices of about ``size`` bytes of ``text``, producing rows with ``output_schema``."""
    batch_schema = arrow_schema(output_schema)

    def process_batches(batches):
        for batch in batches:
            for batch_slice in slices(batch, "text", size):
                yield make_record_batch(batch_schema, func(batch_slice))

    return df.mapInArrow(process_batches, output_schema)


def map_texts(
    df: DataFrame, func: Callable, result_schema: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes from an array of texts, one output row per input row."""
    passthrough_schema = df.drop("text").schema
    passthrough_names = passthrough_schema.names
    output_schema = StructType(
        [*passthrough_schema.toNullable(), *StructType.fromDDL(result_schema)]
    )
    return map_slices(
        df,
        lambda batch: [*batch.select(passthrough_names).columns, *func(batch["text"])],
        output_schema,
        size=size,
    )


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter for use in tasks that computes ``factory(*args)`` once per Python worker and caches it.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def read_tokenizer_file(
    spark: SparkSession, filename: str, directory: str | None = None
) -> bytes:
    """Read a vocabulary file from any file system. ``directory`` defaults to the local path in ``TOKENIZER_DIR``."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return storage.read_bytes(
        spark,
        storage.join(
            directory if ":" in directory else f"file:{os.path.abspath(directory)}",
            filename,
        ),
    )
