"""Streaming deduplication that emits each record once, no matter how late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sinks.batch_table import BatchTable
from viewtally.streaming.job import LARGE_STATE_CONF, StreamJob, replay_archive
from viewtally.workspace import create_output_folder


class DeduplicationStream(StreamJob):
    """Appends the first occurrence of each record to a table. Records without an id are never deduplicated.

    Streaming ``dropDuplicates`` shuffles all duplicates of a record to one task, which a record resent
    in a loop would overwhelm. An aggregation collapses duplicates within each task first. A record is new
    if the earliest and latest batches that contained it are the same.
    """

    settings = LARGE_STATE_CONF

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "record_id string, log_date date, contract string, mac string, app_name string, total_duration bigint"
        self.table = BatchTable(spark, self.table_path("records"), schema)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        columns = self.table.columns
        records_df = stream_df.withColumnRenamed("duration", "total_duration").select(
            *columns
        )
        has_id = F.col("record_id").isNotNull()
        # In a stream, current_timestamp() is the batch start time and stays the same when a batch is retried.
        timestamped_df = records_df.filter(has_id).withColumn(
            "batch_time", F.current_timestamp()
        )
        deduped_df = timestamped_df.groupBy(*columns).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        return (
            deduped_df.filter("is_new")
            .drop("is_new")
            .unionByName(records_df.filter(~has_id))
        )

    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.append(batch_df, [batch_name])


def stream_deduplicate_records(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Replay the archive as a stream, with one restart, and return its deduplicated records."""
    return replay_archive(
        DeduplicationStream,
        spark,
        data_dir,
        path or create_output_folder(spark, "live-records"),
    )
