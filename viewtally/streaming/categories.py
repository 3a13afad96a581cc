"""Streaming metrics per category. State is a few rows per day, regardless of audience size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.days import delivery_delay_days
from viewtally.functions.durations import total_duration
from viewtally.functions.sketches import distinct_sketch, estimate_union_cardinality
from viewtally.operators.profiles import sum_columns, drop_null_contracts
from viewtally.operators.steps import with_category
from viewtally.sinks.batch_table import BatchTable, KeyedTable
from viewtally.streaming.job import (
    RECORD_STREAM_SCHEMA,
    SMALL_STATE_CONF,
    StreamJob,
    replay_archive,
)
from viewtally.workspace import create_output_folder

_DAY_AND_CATEGORY = ["log_date", "category"]


class DailyTotalsStream(StreamJob):
    """Maintains daily totals per category and quarantines records that arrive more than a week late.

    Lateness depends only on a record's own dates. With a watermark, it would depend on what else has arrived.
    """

    accepted_delay_days = 7

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "log_date date, category string, records bigint, total_duration double, too_late bigint"
        self.table = KeyedTable(
            spark, self.table_path("totals"), schema, keys=_DAY_AND_CATEGORY
        )
        self.too_late = BatchTable(
            spark, self.table_path("too_late"), RECORD_STREAM_SCHEMA
        )

    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        is_too_late = delivery_delay_days() > self.accepted_delay_days
        self.too_late.append(batch_df.filter(is_too_late), [batch_name])
        batch_totals_df = (
            with_category(batch_df)
            .groupBy(*_DAY_AND_CATEGORY)
            .agg(
                F.count_if(~is_too_late).alias("records"),
                total_duration(F.when(~is_too_late, F.col("duration"))).alias(
                    "total_duration"
                ),
                F.count_if(is_too_late).alias("too_late"),
            )
        )
        grouped = (
            self.table.read().unionByName(batch_totals_df).groupBy(*_DAY_AND_CATEGORY)
        )
        self.table.upsert(
            grouped.agg(*sum_columns(["records", "total_duration", "too_late"])),
            batch_name,
        )


class SlidingReachStream(StreamJob):
    """Estimates the number of distinct contracts per category over a seven-day sliding window.

    A record updates only the sketch for its own day; each window is the union of seven daily sketches.
    """

    settings = SMALL_STATE_CONF
    window_days = 7

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "log_date date, category string, records bigint, contracts binary"
        self.table = KeyedTable(
            spark, self.table_path("sketches"), schema, keys=_DAY_AND_CATEGORY
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        grouped = with_category(drop_null_contracts(stream_df)).groupBy(
            *_DAY_AND_CATEGORY
        )
        return grouped.agg(
            F.count("*").alias("records"),
            distinct_sketch("contract").alias("contracts"),
        )

    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(batch_df, batch_name)

    def result(self) -> DataFrame:
        window_starts = F.sequence(
            F.date_sub("log_date", self.window_days - 1), "log_date"
        )
        windows_df = self.table.read().withColumn(
            "window_start", F.explode(window_starts)
        )
        return windows_df.groupBy("window_start", "category").agg(
            F.sum("records").alias("records"),
            estimate_union_cardinality("contracts").alias("approx_contracts"),
        )


def stream_daily_category_totals(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Replay the archive as a stream, with one restart, and return daily totals per category."""
    return replay_archive(
        DailyTotalsStream,
        spark,
        data_dir,
        path or create_output_folder(spark, "live-totals"),
    )


def stream_sliding_reach(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Replay the archive as a stream, with one restart, and return estimated sliding seven-day reach per category."""
    return replay_archive(
        SlidingReachStream,
        spark,
        data_dir,
        path or create_output_folder(spark, "live-reach"),
    )
