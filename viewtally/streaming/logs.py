"""Structured Streaming jobs over raw log lines with columns file_name and line_text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.durations import total_duration
from viewtally.operators.profiles import build_profiles
from viewtally.plans.profile_run import viewing_records
from viewtally.plans.stored import profile_table
from viewtally.sinks.batch_table import BatchTable
from viewtally.sources.json_lines import (
    TYPED_RECORD_COLUMNS,
    TYPED_RECORD_SCHEMA,
    parse_typed_lines,
)
from viewtally.sources.log_folder import LogFolder
from viewtally.sources.replay import log_deliveries, table_deliveries
from viewtally.sources.tables import read_lines
from viewtally.streaming.job import LARGE_STATE_CONF, StreamJob, replay_with_restart
from viewtally.workspace import cached, create_output_folder


class ProfileStream(StreamJob):
    """Maintains the contract profile table, upserting only the contracts updated in each micro-batch.

    The state store holds raw sums, so a "NaN" permanently invalidates its total, as it does in batch mode.
    """

    settings = LARGE_STATE_CONF

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = profile_table(spark, self.table_path("profiles"))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return build_profiles(viewing_records(stream_df))

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df, batch_id)


class IngestStream(StreamJob):
    """Routes each non-blank line to the typed records table or, if invalid, to quarantine with its raw text."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = BatchTable(
            spark,
            self.table_path("records"),
            f"file_name string, {TYPED_RECORD_SCHEMA}",
        )
        self.quarantine = BatchTable(
            spark,
            self.table_path("quarantine"),
            "file_name string, outcome string, line_text string, duration double",
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_typed_lines(stream_df).withColumnRenamed("defect", "outcome")
        rejected_text = F.when(F.col("outcome").isNotNull(), F.col("line_text")).alias(
            "line_text"
        )
        return parsed_df.select(
            "file_name", "outcome", rejected_text, *TYPED_RECORD_COLUMNS
        )

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        is_accepted = F.isnull("outcome")
        with cached(batch_df):
            self.quarantine.append(batch_df.filter(~is_accepted), [batch_id])
            self.table.append(batch_df.filter(is_accepted), [batch_id])

    def result(self) -> DataFrame:
        """Return the line count and total duration per file and outcome, across the records and quarantine tables."""
        accepted_df = self.table.read().select(
            "file_name", F.lit("accepted").alias("outcome"), "duration"
        )
        lines_df = accepted_df.unionByName(self.quarantine.read().drop("line_text"))
        return lines_df.groupBy("file_name", "outcome").agg(
            F.count("*").alias("line_count"), total_duration().alias("total_duration")
        )


def stream_file_profiles(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Update the profile table as daily log files arrive in a folder, across a query restart."""
    with log_deliveries(spark, data_dir) as deliveries:
        stream_df = LogFolder(spark, deliveries.inbox).stream_daily_lines()
        return replay_with_restart(
            ProfileStream,
            path or create_output_folder(spark, "live-profiles"),
            deliveries,
            stream_df,
        )


def stream_ingest_with_quarantine(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest or quarantine each line exactly once, across a query restart, and count the outcomes per file."""
    lines_df = read_lines(spark, data_dir).select("file_name", "line_text")
    with table_deliveries(lines_df, F.pmod(F.xxhash64("file_name"), F.lit(2))) as (
        deliveries,
        stream_df,
    ):
        return replay_with_restart(
            IngestStream,
            path or create_output_folder(spark, "live-ingest"),
            deliveries,
            stream_df,
        )
