"""Shared streaming job infrastructure: checkpoint and table locations, and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtally import storage
from viewtally.functions.days import month_received
from viewtally.sinks.batch_table import BatchTable, KeyedTable
from viewtally.sources.replay import StagedDeliveries, table_deliveries
from viewtally.sources.tables import read_archive
from viewtally.workspace import session_settings

RECORD_STREAM_SCHEMA = (
    "record_id string, log_date date, received_at timestamp_ntz, "
    "contract string, mac string, app_name string, duration bigint"
)

# For state that grows with the data and so must be kept off the heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For state with only a few rows. Use few partitions, since each one is committed on every batch, even if empty.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored together under ``path``.

    Spark replays a batch if the query stopped before committing it. Table writes are idempotent
    per batch, so a new job instance on the same path resumes where the previous one stopped.
    """

    # The job's main table. It is written last, so any batch committed to it is complete.
    table: BatchTable | KeyedTable
    # Spark configuration overrides applied on top of the session's when the query starts.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table_path(self, name: str) -> str:
        return storage.join(self.path, name)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations; the new and updated rows make up each micro-batch.

        Filters and projections belong here, because those in ``write_batch`` are not pushed down to the source.
        """
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch to the job's tables."""

    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.table_path("checkpoint"))
            .foreachBatch(self._take_batch)
        )
        with session_settings(self.spark, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch {batch_id}"
        if self.table.has(batch_name):
            # The batch is already written, but it must still be computed for the query's state to advance.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.write_batch(batch_df, batch_name)


def replay_with_restart(
    job_class: type[StreamJob],
    path: str,
    deliveries: StagedDeliveries,
    stream_df: DataFrame,
) -> DataFrame:
    """Run a job on half the deliveries, then process the rest with a new instance resumed from ``path``."""
    for _ in deliveries.in_instalments():
        job = job_class(deliveries.spark, path)
        job.catch_up(stream_df)
    return job.result()


def replay_archive(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, path: str
) -> DataFrame:
    """Replay the archived records through a job, ordered by the month in which they were received."""
    with table_deliveries(read_archive(spark, data_dir), month_received()) as (
        deliveries,
        stream_df,
    ):
        return replay_with_restart(job_class, path, deliveries, stream_df)
