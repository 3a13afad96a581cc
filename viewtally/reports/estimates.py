"""Approximate dashboard metrics based on sketches, which shuffle a few kilobytes per task instead of every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.days import month_start, week_start
from viewtally.functions.sketches import distinct_sketch, estimate_union_cardinality
from viewtally.operators.steps import with_category
from viewtally.reports.segments import ALL
from viewtally.sources.tables import read_archive

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4_000


def estimate_category_reach(records: DataFrame) -> DataFrame:
    """Estimate distinct contracts and devices per week and category, merging the weekly sketches for subtotals."""
    weekly = (
        with_category(records)
        .groupBy(week_start().alias("week"), "category")
        .agg(
            F.count("*").alias("records"),
            distinct_sketch("contract").alias("contracts"),
            distinct_sketch("mac").alias("devices"),
        )
        .withColumn("week_start", F.col("week").cast("string"))
    )
    reach = weekly.cube("week_start", "category").agg(
        F.sum("records").alias("records"),
        estimate_union_cardinality("contracts").alias("approx_contracts"),
        estimate_union_cardinality("devices").alias("approx_devices"),
    )
    return reach.fillna(ALL, ["week_start", "category"])


def estimate_duration_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of non-null durations per month and category."""
    quantiles = F.percentile_approx(
        "duration", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    monthly = (
        with_category(records.dropna(subset=["duration"]))
        .groupBy(month_start().alias("month_start"), "category")
        .agg(F.count("*").alias("records"), quantiles.alias("quantiles"))
    )
    return monthly.withColumns(
        {name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)}
    ).drop("quantiles")


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's weekly and overall reach in distinct contracts and devices."""
    return estimate_category_reach(read_archive(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of record durations, for setting outlier thresholds."""
    return estimate_duration_quantiles(read_archive(spark, data_dir))
