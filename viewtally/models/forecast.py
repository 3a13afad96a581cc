"""Forecast daily record counts per category for capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from viewtally.operators.steps import with_category
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD

# A day is an outlier (an outage or event) if its volume differs by more than a factor of _ORDINARY
# from the median for the same weekday over _NEARBY_WEEKS weeks on either side.
_ORDINARY, _NEARBY_WEEKS = 1.4, 4


def forecast_volume(
    records: DataFrame,
    last_known: date,
    horizon_days: int = 14,
    seasonal_half_life: float = 28,
    level_half_life: float = 7,
) -> DataFrame:
    """Forecast the days after ``last_known`` from the exponentially weighted history up to that date.

    Each forecast is the category's weekday mean (seasonality), scaled by the ratio of recent volumes
    to those means (level). The half-lives, in days, set the decay rate of each component. Missing
    days, outages and one-off spikes are excluded from both.
    """

    def weighted_sum(value: Column, half_life: float, window: WindowSpec) -> Column:
        return F.sum(
            value * F.pow(0.5, F.datediff(F.lit(last_known), "log_date") / half_life)
        ).over(window)

    history = records.filter(F.col("log_date") <= last_known)
    labels = F.lit(STANDARD.all_labels)
    daily_volumes = (
        with_category(history)
        .groupBy("log_date")
        .agg(
            F.count("*").alias("whole"),
            F.array(
                *(
                    F.count_if(F.col("category") == label)
                    for label in STANDARD.all_labels
                )
            ).alias("volumes"),
        )
        .withColumn("weekday", F.weekday("log_date"))
    )
    median_window = (
        Window.partitionBy("weekday")
        .orderBy("log_date")
        .rowsBetween(-_NEARBY_WEEKS, _NEARBY_WEEKS)
    )
    with_ratio = daily_volumes.withColumn(
        "ratio", F.col("whole") / F.percentile("whole", 0.5).over(median_window)
    )
    inliers = with_ratio.filter(
        F.col("ratio").between(1 / _ORDINARY, _ORDINARY)
    ).select(
        "log_date",
        "weekday",
        F.explode(F.map_from_arrays(labels, "volumes")).alias("category", "volume"),
    )
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", "weekday")
    weekday_mean = F.try_divide(
        *(
            weighted_sum(value, seasonal_half_life, weekday_window)
            for value in (F.col("volume"), F.lit(1))
        )
    )
    with_weekday_mean = inliers.withColumn("usual", weekday_mean)
    level = F.try_divide(
        *(
            weighted_sum(F.col(column), level_half_life, category_window)
            for column in ("volume", "usual")
        )
    )
    weekday_forecasts = (
        with_weekday_mean.withColumn("level", F.coalesce(level, F.lit(1.0)))
        .groupBy("category", "weekday")
        .agg(F.max(F.col("usual") * F.col("level")).alias("forecast"))
    )

    future_dates = records.sparkSession.range(
        1, horizon_days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(last_known), F.col("id").cast("int")).alias("log_date"),
        F.explode(labels).alias("category"),
    )
    daily_forecasts = future_dates.withColumn("weekday", F.weekday("log_date")).join(
        weekday_forecasts, ["category", "weekday"], "left"
    )
    # For a weekday with no history, fall back to the mean of the others, or to 0 if there is no history at all.
    forecast = F.coalesce(
        "forecast", F.avg("forecast").over(category_window), F.lit(0.0)
    )
    return daily_forecasts.select(
        "log_date", "category", F.round(forecast, 3).alias("forecast")
    )


def daily_viewing_forecast(
    spark: SparkSession, data_dir: str, last_known: date = date(2022, 3, 17)
) -> DataFrame:
    """Forecast two weeks of daily record counts for each category, including unmapped apps."""
    return forecast_volume(read_archive(spark, data_dir), last_known)
