"""Stateful per-contract streaming jobs, in which a late record can revise earlier output.

Each task pre-aggregates its partition of a batch, so a hot contract sends few rows through the shuffle.
Those rows update the contract's state, which Spark's state store reads by bucket, and only changed rows
are written. A batch reads state only for the buckets that it touches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.operators.profiles import drop_null_contracts
from viewtally.operators.skew import NUM_SALTS, salted_join
from viewtally.sinks.batch_table import KeyedTable
from viewtally.streaming.job import LARGE_STATE_CONF, StreamJob, replay_archive
from viewtally.streaming.keyed_state import (
    DEVICE_STATE_SCHEMA,
    SESSION_STATE_SCHEMA,
    SESSION_SCHEMA,
    pre_aggregate_partitions,
    update_devices,
    update_spells,
)
from viewtally.workspace import cached, create_output_folder

# Output mode and state timeout. State never expires, so arbitrarily late records can still update it.
_UPDATE_MODE_NO_TIMEOUT = "update", "NoTimeout"


class ContractStream(StreamJob):
    """Base class for jobs that hash per-contract state into ``buckets`` state keys.

    More buckets reduce reads for small batches, while fewer speed up large ones; a few hundred contracts
    per bucket suits both. The bucket count does not affect results, but must not change for a given ``path``.
    """

    buckets = 1 << 14
    settings = LARGE_STATE_CONF

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("contract"), F.lit(self.buckets))


class SessionizationStream(ContractStream):
    """Groups each contract's viewing into sessions whose successive active days are at most three days apart.

    A contract's sessions (at most one per four days) are stored in a single row, in the ``spells``
    column, because a late record can merge two sessions into one.
    """

    longest_step = 3

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        session_type = "struct<first_day: date, last_day: date, records: bigint, total_duration: double>"
        schema = f"contract string, spells array<{session_type}>"
        self.table = KeyedTable(
            spark, self.table_path("spells"), schema, keys=["contract"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        records_df = drop_null_contracts(stream_df).selectExpr(
            "contract",
            "unix_date(log_date) AS day",
            "1L AS records",
            "coalesce(double(duration), 0D) AS duration",
        )
        daily_df = pre_aggregate_partitions(
            records_df, ["contract", "day"], {"records": "sum", "duration": "sum"}
        )
        grouped = (
            daily_df.withColumn("bucket", self.bucket()).drop("place").groupBy("bucket")
        )
        update_fn = partial(update_spells, self.longest_step)
        updated_df = grouped.applyInPandasWithState(
            update_fn, SESSION_SCHEMA, SESSION_STATE_SCHEMA, *_UPDATE_MODE_NO_TIMEOUT
        )
        date_cols = (
            F.transform(f"{name}s", F.date_from_unix_date).alias(name)
            for name in ("first_day", "last_day")
        )
        sessions = F.arrays_zip(
            *date_cols, "records", F.col("durations").alias("total_duration")
        )
        return updated_df.select("contract", sessions.alias("spells"))

    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(batch_df, batch_name)

    def result(self) -> DataFrame:
        return self.table.read().select("contract", F.inline("spells"))


def with_known_devices(devices_df: DataFrame) -> DataFrame:
    """Add known_devices: the number of the contract's devices with a strictly earlier first_day.

    The window runs over a contract's daily counts, never over its individual devices.
    """
    keys = ["contract", "first_day"]
    earlier_days = (
        Window.partitionBy("contract")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known_devices = F.coalesce(F.sum("count").over(earlier_days), F.lit(0)).alias(
        "known_devices"
    )
    return salted_join(
        devices_df,
        devices_df.groupBy(*keys).count().select(*keys, known_devices),
        keys,
        spread_by=["mac"],
    )


class NewDeviceStream(ContractStream):
    """Emits an alert when a contract that already has devices appears on a new one.

    A late record can move a first_day earlier, which updates or retracts that contract's alerts; retracted
    alerts stay in the table with known_devices = 0. A contract with more than ``max_devices`` devices, such
    as a placeholder, is a hot key too large for one state entry. Its devices and alerts move to the
    ``crowded`` overflow table, into which batches touching such contracts are merged in parallel.
    """

    max_devices = 256

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "contract string, mac string, first_day date, known_devices bigint"
        keys = ["contract", "mac"]
        self.table = KeyedTable(spark, self.table_path("alerts"), schema, keys)
        self.crowded = KeyedTable(spark, self.table_path("crowded"), schema, keys)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.dropna(subset=["contract", "mac"]).withColumn(
            "day", F.unix_date("log_date")
        )
        devices_df = pre_aggregate_partitions(
            events_df, ["contract", "mac"], {"day": "min"}
        )
        # Each task sends a contract's state (salt 0) only enough devices to detect a hot key, and salts the rest.
        salt = F.when(
            F.col("place") > self.max_devices,
            1 + F.pmod(F.xxhash64("mac"), F.lit(NUM_SALTS)),
        ).otherwise(0)
        output_schema = "contract string, mac string, day int, known_devices long"
        grouped = (
            devices_df.withColumns({"bucket": self.bucket(), "lane": salt})
            .drop("place")
            .groupBy("bucket", "lane")
        )
        update_fn = partial(update_devices, self.max_devices)
        updated_df = grouped.applyInPandasWithState(
            update_fn, output_schema, DEVICE_STATE_SCHEMA, *_UPDATE_MODE_NO_TIMEOUT
        )
        return updated_df.withColumn("first_day", F.date_from_unix_date("day")).select(
            *self.table.columns
        )

    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        is_overflow = F.isnull("known_devices")
        with cached(batch_df):
            if batch_df.where(is_overflow).count():
                self._merge_crowded(batch_df.where(is_overflow), batch_name)
            self.table.upsert(batch_df.where(~is_overflow), batch_name)

    def _merge_crowded(self, overflow_df: DataFrame, batch_name: str) -> None:
        stored_df = self.crowded.rows_of(overflow_df).selectExpr(
            "*", "first_day AS stored_day", "known_devices AS stored_known"
        )
        grouped = stored_df.unionByName(overflow_df, allowMissingColumns=True).groupBy(
            "contract", "mac"
        )
        merged_df = grouped.agg(
            *(
                F.min(column).alias(column)
                for column in ("first_day", "stored_day", "stored_known")
            )
        )
        with cached(merged_df) as devices_df:
            is_unchanged = F.expr(
                "first_day <=> stored_day AND known_devices <=> stored_known"
            )
            self.crowded.upsert(
                with_known_devices(devices_df)
                .where(~is_unchanged)
                .select(*self.crowded.columns),
                batch_name,
            )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .union(self.crowded.read())
            .where(F.col("known_devices") > 0)
        )


def stream_viewing_spells(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Replay the archive as a stream, with one restart, and return each contract's viewing sessions."""
    return replay_archive(
        SessionizationStream,
        spark,
        data_dir,
        path or create_output_folder(spark, "live-spells"),
    )


def stream_new_devices(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Replay the archive as a stream, with one restart, and return the active new-device alerts."""
    return replay_archive(
        NewDeviceStream,
        spark,
        data_dir,
        path or create_output_folder(spark, "live-devices"),
    )
