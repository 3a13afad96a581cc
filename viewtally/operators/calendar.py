"""Date operators for finding each contract's active days and filling gaps in daily time series.

A series has one row per day, so its size does not grow with the number of log records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from viewtally.functions.days import to_epoch_day


def build_activity_bitmaps(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per contract and 64-day ``period``, with a bitmap of active days in ``days``.

    This reduces downstream shuffles to one row per period instead of one per active day.
    """
    period = F.expr("shiftright(unix_date(log_date), 6)")
    day_mask = F.expr("shiftleft(1L, unix_date(log_date) & 63)")
    return records.groupBy("contract", period.alias("period")).agg(
        F.bit_or(day_mask).alias("days"), *aggregates
    )


def active_days(records: DataFrame) -> DataFrame:
    """Return the distinct (contract, log_date) pairs, already partitioned by contract for window functions."""
    bitmaps = build_activity_bitmaps(records).repartition("contract")
    active_bits = bitmaps.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    ).filter("getbit(days, bit) = 1")
    return active_bits.selectExpr(
        "contract", "date_from_unix_date(period * 64 + bit) AS log_date"
    )


def fill_missing_days(
    series: DataFrame, count_columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Insert a row of zero counts for every missing log_date between the first and last date of each series."""
    next_date = F.lead("log_date").over(Window.partitionBy(*per).orderBy("log_date"))
    date_ranges = series.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), "log_date")
    )
    exploded = date_ranges.withColumn("day", F.explode(F.sequence("log_date", "until")))
    is_original_row = F.col("day") == F.col("log_date")
    return exploded.select(
        *per,
        F.col("day").alias("log_date"),
        *(
            F.when(is_original_row, F.col(column)).otherwise(0).alias(column)
            for column in count_columns
        ),
    )


def trailing_days_window(
    start_days_ago: int, end_days_ago: int, per: Sequence[str] = ()
) -> WindowSpec:
    """Return a range window from ``start_days_ago`` to ``end_days_ago`` calendar days before each row's log_date."""
    return (
        Window.partitionBy(*per)
        .orderBy(to_epoch_day())
        .rangeBetween(-start_days_ago, -end_days_ago)
    )
