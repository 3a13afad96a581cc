"""Volume checks: anomalous and late deliveries, device days over 24 hours and heavy-hitter keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.categories import first_matching_label
from viewtally.functions.days import MAX_ON_TIME_DELAY_DAYS, delivery_delay_days
from viewtally.functions.durations import SECONDS_PER_DAY, total_duration
from viewtally.operators.calendar import trailing_days_window, fill_missing_days
from viewtally.sources.tables import read_archive

# Frequent-item sketches are pre-merged in this many tasks, so no single task receives all of them.
_SKETCH_MERGE_PARTITIONS = 256


def detect_volume_anomalies(
    records: DataFrame, low_ratio: float = 0.5, high_ratio: float = 1.5
) -> DataFrame:
    """Classify each calendar day's record count against the median of the previous seven days."""
    daily = fill_missing_days(
        records.groupBy("log_date").agg(F.count("*").alias("records")), ["records"]
    )
    prior_week_counts = F.sort_array(
        F.collect_list("records").over(trailing_days_window(7, 1))
    )
    volume = F.col("records")
    baseline = F.col("baseline")
    status = first_matching_label(
        [
            (volume == 0, "missing"),
            (baseline.isNull(), "unknown"),
            (volume < baseline * low_ratio, "low"),
            (volume > baseline * high_ratio, "high"),
        ],
        fallback="normal",
    )
    with_baseline = daily.withColumn(
        "baseline", F.when(F.size(prior_week_counts) == 7, F.get(prior_week_counts, 3))
    )
    return with_baseline.withColumn("status", status)


def compute_completeness(records: DataFrame) -> DataFrame:
    """Compute each day's share of on-time records and the days taken to reach 99% and 100% completeness."""
    delays = records.groupBy("log_date", delivery_delay_days().alias("delay")).count()
    day_window = Window.partitionBy("log_date")
    record_count = F.sum("count")
    delay = F.col("delay")
    nearly_complete = 100 * record_count.over(
        day_window.orderBy("delay")
    ) >= 99 * record_count.over(day_window)
    return (
        delays.withColumn("nearly_complete", nearly_complete)
        .groupBy("log_date")
        .agg(
            record_count.alias("records"),
            (
                F.sum(
                    F.when(delay <= MAX_ON_TIME_DELAY_DAYS, F.col("count")).otherwise(0)
                )
                / record_count
            ).alias("on_time_share"),
            F.min(F.when(F.col("nearly_complete"), delay)).alias("days_to_99pct"),
            F.max(delay).alias("days_to_last"),
        )
    )


def find_overlong_days(records: DataFrame) -> DataFrame:
    """Return the days on which a device reports more than 24 hours of viewing."""
    watched = records.filter(F.col("mac").isNotNull() & (F.col("duration") > 0))
    device_days = watched.groupBy("log_date", "mac").agg(
        total_duration().alias("total_duration"),
        F.count("*").alias("records"),
        F.max("duration").alias("longest"),
        F.count_distinct("contract").alias("contracts"),
    )
    return device_days.filter(F.col("total_duration") > SECONDS_PER_DAY)


def find_heavy_hitters(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the contracts and devices that account for at least ``min_share`` of their field's non-null values.

    Values below half that share are never returned. Each task keeps a frequent-items sketch, so
    shuffle size does not grow with cardinality. A sketch of m items has an error of at most 4/m of
    the records, here an eighth of ``min_share``. The reporting threshold is three quarters of
    ``min_share``, which leaves a margin of twice that error on either side.
    """
    sketch_size = int(32 / min_share)
    top_k = int(2 / min_share) + 1
    field_map = F.create_map(
        F.lit("Contract"), F.col("contract"), F.lit("Mac"), F.col("mac")
    )
    values = records.select(F.explode(field_map).alias("field_name", "value")).filter(
        F.col("value").isNotNull()
    )
    sketches = values.groupBy(
        "field_name",
        (F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger"),
    ).agg(
        F.expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
        F.count("*").alias("records"),
    )
    frequent_items = sketches.groupBy("field_name").agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k})"
        ).alias("items"),
        F.sum("records").alias("records"),
    )
    return (
        frequent_items.select("field_name", "records", F.inline("items"))
        .filter(F.col("count") >= F.col("records") * (0.75 * min_share))
        .select(
            "field_name",
            F.col("item").alias("field_value"),
            F.col("count").alias("approx_records"),
        )
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archive days that are missing or have unusually low or high volume relative to the prior week."""
    return detect_volume_anomalies(read_archive(spark, data_dir))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery latency per day, to help decide how long to wait before publishing a day."""
    return compute_completeness(read_archive(spark, data_dir))


def overlong_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device days with over 24 hours of viewing, a sign of stuck counters or cloned MAC addresses."""
    return find_overlong_days(read_archive(spark, data_dir))


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disproportionately frequent contracts and MAC addresses in the archive, such as placeholders."""
    return find_heavy_hitters(read_archive(spark, data_dir))
