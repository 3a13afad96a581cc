"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

Each shard holds the documents whose hash starts with its prefix. A bucket is split on its next bit
only when it exceeds the size limit. A document's shard can therefore be found from its id and a small
directory, and adding data never moves documents out of a shard that is still within the limit.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtally import storage
from viewtally.llm.documents import sanitize_text
from viewtally.operators.ranking import assign_range_slices, with_running_totals
from viewtally.operators.skew import BROADCAST_BYTES, lookup_join
from viewtally.workspace import ScratchSpace, materialize, write_table

HASH_BITS = 62

# Number of directory prefix bits resolved by each pass over the row sizes.
_PASS_BITS = 12
_ENTRY_BYTES = 64


def _id_hash(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("long")), 64 - HASH_BITS)


def _row_hash() -> Column:
    text_hash = F.shiftrightunsigned(F.xxhash64(sanitize_text()), 64 - HASH_BITS)
    return (
        F.when(F.col("doc_id").isNull(), text_hash)
        .otherwise(_id_hash(F.col("doc_id")))
        .alias("hash")
    )


def _bucket_id(depth: str, hash_col: str = "hash") -> Column:
    """Return the bucket id: the hash prefix with a leading 1 bit, so bucket n has children 2n and 2n + 1."""
    return F.expr(
        f"shiftright({hash_col} | shiftleft(1L, {HASH_BITS}), {HASH_BITS} - ({depth}))"
    )


def _compute_bucket_sizes(row_sizes: DataFrame, first: int, last: int) -> DataFrame:
    """Aggregate the size and hash range of every non-empty bucket at depths ``first`` through ``last``."""
    aggregations = [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    rows = row_sizes.selectExpr(
        "hash", "1L AS n_rows", "n_bytes", "hash AS low", "hash AS high"
    )
    deepest_buckets = rows.groupBy(_bucket_id(str(last)).alias("cell")).agg(
        *aggregations
    )
    levels = deepest_buckets.withColumn(
        "depth", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    return levels.groupBy("depth", _bucket_id("depth", "low").alias("shard")).agg(
        *aggregations
    )


def build_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per non-empty shard with its ``shard`` id, ``depth``, ``prefix`` bits, ``n_rows`` and ``n_bytes``.

    Sizes are measured in UTF-8 bytes of text. Rows with the same id share a hash and cannot be split,
    so if they alone exceed the limit they get a dedicated shard flagged as ``oversized``.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    with ScratchSpace(docs.sparkSession) as scratch:
        row_sizes, leaf_buckets = (
            scratch.save(
                docs.select(
                    _row_hash(), F.octet_length(sanitize_text()).alias("n_bytes")
                )
            ),
            [],
        )
        for first in range(0, HASH_BITS + 1, _PASS_BITS):
            last = min(first + _PASS_BITS - 1, HASH_BITS)
            needs_split = (F.col("n_bytes") > max_bytes) & (
                F.col("low") < F.col("high")
            )
            buckets = _compute_bucket_sizes(row_sizes, first, last).withColumn(
                "splits", needs_split
            )
            buckets, n_pending = scratch.save_counting(
                buckets, f"splits AND depth = {last}"
            )
            children = buckets.filter("splits").selectExpr(
                "explode(array(2 * shard, 2 * shard + 1)) AS shard"
            )
            reachable = buckets.filter(F.col("depth") == first).unionByName(
                buckets.join(children, "shard", "semi")
            )
            leaf_buckets.append(reachable.filter("NOT splits"))
            if not n_pending:
                break
            pending_buckets = scratch.save(
                buckets.filter(f"splits AND depth = {last}").select("shard")
            )
            pending_rows = lookup_join(
                row_sizes.withColumn("shard", _bucket_id(str(last))),
                pending_buckets,
                ["shard"],
                ["hash"],
                "semi",
            )
            row_sizes = scratch.save(pending_rows.drop("shard"))
        prefix = F.expr("substr(bin(shard), 2) AS prefix")
        oversized = F.col("n_bytes") > max_bytes
        shards = reduce(DataFrame.union, leaf_buckets)
        return materialize(
            shards.select(
                "shard",
                "depth",
                prefix,
                "n_rows",
                "n_bytes",
                oversized.alias("oversized"),
            )
        )


def _assign_shards(
    rows: DataFrame, directory: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Join each row to its directory entry by trying the bucket for its ``hash`` at every depth in use."""
    n_entries, depths = directory.agg(F.count("*"), F.collect_set("depth")).first()
    candidate_buckets = F.explode(
        F.array(*(_bucket_id(str(depth)) for depth in sorted(depths) or [0]))
    )
    if n_entries * _ENTRY_BYTES <= broadcast_bytes:
        return rows.withColumn("shard", candidate_buckets).join(
            F.broadcast(directory), "shard"
        )
    return rows.join(
        rows.select("hash")
        .distinct()
        .withColumn("shard", candidate_buckets)
        .join(directory, "shard"),
        "hash",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = 64 << 20,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Write ``docs`` to a new folder, with one task and Parquet file per shard, and return the shard directory.

    Each row is stored as the struct ``row`` under ``shards/shard=<number>``, and the shard directory
    under ``directory``. Rows with the same id, including duplicates, share a shard; if that shard is
    oversized, its distinct texts overflow into additional files. Rows with a null id are sharded by
    text hash, and null texts count as zero bytes. Texts are never split: one that exceeds the limit
    goes in an oversized shard.
    """
    directory = build_directory(docs, max_bytes)
    with ScratchSpace(docs.sparkSession) as scratch:
        page_count = F.greatest(F.ceil(F.col("n_bytes") / max_bytes), F.lit(1)).alias(
            "pages"
        )
        sliced = assign_range_slices(
            directory.select("shard", "depth", page_count), ["shard"], scratch=scratch
        )
        page_offsets = scratch.save(
            with_running_totals(sliced, [], ["shard"], {"pages": F.col("pages")})
        )
        n_tasks = page_offsets.agg(F.max("pages_total")).first()[0] or 1
        rows = docs.select(
            F.struct("*").alias("row"),
            _row_hash(),
            F.xxhash64(sanitize_text()).alias("text_hash"),
        )
        task_id = (
            (F.col("pages_before") + F.pmod("text_hash", "pages"))
            .cast("int")
            .alias("task")
        )
        partitioned = (
            _assign_shards(rows, page_offsets, broadcast_bytes)
            .select("row", "shard", task_id)
            .repartitionById(n_tasks, "task")
        )
        partitioned.drop("task").write.partitionBy("shard").parquet(
            storage.join(path, "shards"), compression="zstd"
        )
    storage.write_text(
        docs.sparkSession, path, "schema.json", partitioned.drop("task").schema.json()
    )
    # Write the shard directory last so that its presence marks the output as complete.
    return write_table(directory, storage.join(path, "directory"))


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(storage.literal(storage.join(path, "directory")))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read every stored ``row`` and its ``shard``, preserving the schema even if no rows were written."""
    schema = StructType.fromJson(
        json.loads(storage.read_text(spark, storage.join(path, "schema.json")))
    )
    return spark.read.schema(schema).parquet(
        storage.literal(storage.join(path, "shards"))
    )


def find_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """Return the rows stored for ``doc_id``, reading only the shard that can contain them."""
    directory = read_directory(spark, path).withColumn("hash", _id_hash(F.lit(doc_id)))
    shard_ids = [
        row.shard
        for row in directory.filter(F.col("shard") == _bucket_id("depth")).collect()
    ]
    return (
        read_shards(spark, path)
        .filter(F.col("shard").isin(shard_ids) & (F.col("row.doc_id") == doc_id))
        .select("row.*")
    )
