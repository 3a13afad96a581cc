"""Reports on device usage and device sharing between contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.days import to_epoch_day
from viewtally.functions.identifiers import (
    canonical_mac,
    is_valid_contract,
    is_valid_mac,
)
from viewtally.functions.sketches import distinct_sketch, estimate_union_cardinality
from viewtally.operators.profiles import (
    category_sums,
    drop_null_contracts,
    with_labels,
    fill_missing_totals,
)
from viewtally.sinks.day_table import overwrite_day_partitions
from viewtally.sources.tables import read_archive
from viewtally.workspace import create_output_folder


def build_device_profiles(records: DataFrame) -> DataFrame:
    """Build one viewing profile per device, grouping by normalized MAC address."""
    normalized = records.withColumn("mac", canonical_mac()).filter(F.col("mac") != "")
    totals = normalized.groupBy("mac").agg(
        *category_sums(F.col("duration").cast("double")),
        F.count("*").alias("records"),
        F.count_distinct("contract").alias("contracts"),
    )
    return with_labels(fill_missing_totals(totals))


def find_multi_contract_devices(records: DataFrame) -> DataFrame:
    """Return the devices used by two or more contracts, with their main and most recent contract.

    Grouping sets produce a row per (device, contract) and a row per (device, day) in a single scan.
    The null grouping column distinguishes them in the final aggregation, which avoids a join.
    """
    daily_counts = (
        records.dropna(subset=["contract", "mac"])
        .groupBy("mac", "contract", "log_date")
        .count()
    )
    grouped = (
        daily_counts.withColumn("day", to_epoch_day())
        .groupingSets(
            [["mac", "contract"], ["mac", "log_date"]], "mac", "contract", "log_date"
        )
        .agg(
            F.sum("count").alias("records"),
            F.max("day").alias("last_day"),
            F.count("*").alias("parts"),
        )
    )
    is_contract_row = F.col("contract").isNotNull()

    def top_contract_by(column: str) -> Column:
        return F.min(F.when(is_contract_row, F.struct(-F.col(column), "contract")))[
            "contract"
        ]

    filtered = grouped.filter(is_contract_row | (F.col("parts") > 1))
    devices = filtered.groupBy("mac").agg(
        F.count("contract").alias("contracts"),
        F.sum(F.when(is_contract_row, F.col("records"))).alias("records"),
        top_contract_by("records").alias("main_contract"),
        top_contract_by("last_day").alias("latest_contract"),
        F.count("log_date").cast("int").alias("overlap_days"),
    )
    return devices.filter(F.col("contracts") > 1)


def find_multi_device_contracts(records: DataFrame, min_devices: int = 4) -> DataFrame:
    """Return the contracts used on at least ``min_devices`` distinct devices in a single day."""
    usage = drop_null_contracts(records).select(
        "contract", "log_date", canonical_mac().alias("mac")
    )
    grouped = (
        usage.filter(is_valid_mac(F.col("mac")))
        .distinct()
        .groupingSets(
            [["contract", "log_date"], ["contract", "mac"]],
            "contract",
            "log_date",
            "mac",
        )
        .agg(F.count("*").alias("parts"))
    )
    is_day_row = F.col("log_date").isNotNull()
    device_count = F.col("parts")
    filtered = grouped.filter(~is_day_row | (device_count >= min_devices))
    contracts = filtered.groupBy("contract").agg(
        F.count("log_date").cast("int").alias("crowded_days"),
        F.max(F.when(is_day_row, device_count)).alias("peak_devices"),
        F.min_by(
            "log_date", F.when(is_day_row, F.struct(-device_count, "log_date"))
        ).alias("peak_day"),
        F.count("mac").alias("distinct_devices"),
    )
    return contracts.filter(F.col("crowded_days") > 0)


def detect_handovers(records: DataFrame) -> DataFrame:
    """Return the days on which a device changed owner and never returned to the previous one.

    A device's owner for a day is the valid contract with the most records on it, with ties going to
    the smallest contract. ``idle_days`` counts the unused days between the two owners.
    """
    valid_records = records.filter(
        is_valid_contract(F.col("contract")) & is_valid_mac(F.col("mac"))
    )
    owner = F.min_by("contract", F.struct(-F.col("count"), "contract")).alias(
        "contract"
    )
    daily_owners = (
        valid_records.groupBy("mac", "log_date", "contract")
        .count()
        .groupBy("mac", "log_date")
        .agg(owner)
    )
    device_window = Window.partitionBy("mac").orderBy("log_date")
    with_next_owner = daily_owners.withColumns(
        {
            "handover_day": F.lead("log_date").over(device_window),
            "to_contract": F.lead("contract").over(device_window),
            "last_day": F.max("log_date").over(Window.partitionBy("mac", "contract")),
        }
    )
    return with_next_owner.filter(
        "log_date = last_day AND handover_day IS NOT NULL"
    ).selectExpr(
        "mac",
        "handover_day",
        "contract AS from_contract",
        "to_contract",
        "datediff(handover_day, last_day) - 1 AS idle_days",
    )


def build_daily_device_sketches(records: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of the devices used per contract and day."""
    return (
        drop_null_contracts(records)
        .groupBy("log_date", "contract")
        .agg(distinct_sketch("mac").alias("devices"))
    )


def merge_device_sketches(sketches: DataFrame) -> DataFrame:
    """Return each contract's active days and approximate distinct devices, counting duplicate days once.

    ``collect_set`` is safe here because its size is bounded by the number of calendar days.
    """
    return sketches.groupBy("contract").agg(
        F.size(F.collect_set("log_date")).alias("active_days"),
        estimate_union_cardinality("devices").alias("approx_devices"),
    )


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build viewing profiles per device rather than per contract."""
    return build_device_profiles(read_archive(spark, data_dir))


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices used by several contracts, with their main and most recent contract."""
    return find_multi_contract_devices(read_archive(spark, data_dir))


def account_sharing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts used on four or more devices in one day, a sign of account sharing."""
    return find_multi_device_contracts(read_archive(spark, data_dir))


def device_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect permanent ownership changes, to distinguish resold or returned devices from shared ones."""
    return detect_handovers(read_archive(spark, data_dir))


def merged_distinct_devices(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write daily device sketches and merge them to estimate each contract's distinct devices."""
    sketches = build_daily_device_sketches(read_archive(spark, data_dir))
    return merge_device_sketches(
        overwrite_day_partitions(
            sketches, path or create_output_folder(spark, "device-sketches")
        )
    )
