"""Restore archived tables as input files, for reruns and backfills.

Rows are never modified, added or dropped; only their storage layout changes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import storage
from viewtally.sources.log_folder import LogFolder
from viewtally.sources.tables import read_table
from viewtally.workspace import ScratchSpace

# A log keeps its partition prefix and escaped name if the name is empty, would allow path traversal, looks like
# a checksum file (which some file systems do not list), or could be mistaken for an escaped name.
_ESCAPED = "file_name="
_EMPTY = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_NAME = re.compile(rf"(?s){_EMPTY}|\.\.?|.*/.*|\..*\.crc|{_ESCAPED}.*")


def restore_log_folder(
    lines_df: DataFrame, path: str, order_by: str | None = None
) -> LogFolder:
    """Write a table of file_name and line_text to a new log folder.

    Each task writes its own part files, so no log has to go through a single task. There is no shuffle
    unless ``order_by`` is set, in which case reading the parts in name order gives lines sorted by that column.
    """
    spark = lines_df.sparkSession
    if order_by:
        lines_df = lines_df.repartitionByRange(
            "file_name", order_by
        ).sortWithinPartitions("file_name", order_by)
    lines_df.select("file_name", "line_text").write.partitionBy("file_name").text(path)
    log_names = {
        partition: unquote(partition.removeprefix(_ESCAPED))
        for partition in storage.list_names(spark, path)
    }
    safe_renames = {
        old: new for old, new in log_names.items() if not _UNSAFE_NAME.fullmatch(new)
    }
    storage.move(
        spark,
        {
            storage.join(path, old): storage.join(path, new)
            for old, new in safe_renames.items()
        },
    )
    return LogFolder(spark, path)


def to_original_file_name(log_name: Column) -> Column:
    """Map the name of a log in a restored folder back to its original file_name."""
    escaped = F.substring(log_name, len(_ESCAPED) + 1, F.length(log_name))
    decoded = F.when(escaped == _EMPTY, "").otherwise(
        F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    )
    return F.when(log_name.startswith(_ESCAPED), decoded).otherwise(log_name)


@contextmanager
def restored_logs(
    spark: SparkSession, data_dir: str, names: Iterable[str] | None = None
) -> Iterator[LogFolder]:
    """Yield a temporary log folder restored from the log_lines table, optionally limited to the named files."""
    lines_df = read_table(spark, data_dir, "log_lines")
    if names is not None:
        lines_df = lines_df.filter(F.col("file_name").isin(list(names)))
    with ScratchSpace(spark) as scratch:
        yield restore_log_folder(lines_df, scratch.path("logs"))


class StagedDeliveries:
    """Simulates an upstream feed by moving staged input folders into an inbox in batches."""

    def __init__(self, spark: SparkSession, staging_dir: str, inbox: str):
        self.spark = spark
        self.inbox = inbox
        self._waiting = staging_dir
        storage.make_folder(spark, inbox)

    def in_instalments(self, num_batches: int = 2) -> Iterator[None]:
        """Move the staged folders into the inbox in name order, yielding after each batch."""
        names = storage.list_names(self.spark, self._waiting)
        for i in range(num_batches):
            batch = names[
                len(names) * i // num_batches : len(names) * (i + 1) // num_batches
            ]
            moves = {
                storage.join(self._waiting, name): storage.join(self.inbox, name)
                for name in batch
            }
            storage.move(self.spark, moves)
            yield


@contextmanager
def log_deliveries(spark: SparkSession, data_dir: str) -> Iterator[StagedDeliveries]:
    """Stage the files of the log_lines table for incremental delivery to a log folder."""
    with ScratchSpace(spark) as scratch:
        staging_folder = restore_log_folder(
            read_table(spark, data_dir, "log_lines"), scratch.path("waiting")
        )
        yield StagedDeliveries(spark, staging_folder.path, scratch.path("inbox"))


@contextmanager
def table_deliveries(
    rows: DataFrame, delivery: Column
) -> Iterator[tuple[StagedDeliveries, DataFrame]]:
    """Stage rows as Parquet partitioned by ``delivery``, and yield the deliveries and a stream that reads them."""
    spark = rows.sparkSession
    with ScratchSpace(spark) as scratch:
        rows.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
            scratch.path("waiting")
        )
        deliveries = StagedDeliveries(
            spark, scratch.path("waiting"), scratch.path("inbox")
        )
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        yield deliveries, reader.parquet(storage.literal(deliveries.inbox))
