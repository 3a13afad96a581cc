"""Engagement reports: activity streaks, active users, cohort retention, lifecycle stages and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.categories import sum_columns, first_matching_label
from viewtally.functions.days import to_epoch_day, week_start
from viewtally.functions.durations import total_duration
from viewtally.operators.calendar import (
    active_days,
    build_activity_bitmaps,
    fill_missing_days,
)
from viewtally.operators.profiles import drop_null_contracts
from viewtally.operators.ranking import ceil_div, value_at, compute_value_distribution
from viewtally.sources.tables import read_archive, read_table
from viewtally.workspace import materialize, self_contained

_ACTIVE_WINDOWS = (1, 7, 28)
_STAGE_PERIOD_DAYS = 28


def compute_activity_metrics(records: DataFrame) -> DataFrame:
    """Compute each contract's active day count, longest activity streak and longest gap between active days."""
    contract_window = Window.partitionBy("contract").orderBy("log_date")
    days = active_days(drop_null_contracts(records))
    with_gaps = days.withColumn(
        "pause", F.datediff("log_date", F.lag("log_date").over(contract_window)) - 1
    )
    is_streak_start = F.col("pause").isNull() | (F.col("pause") > 0)
    streaks = with_gaps.withColumn(
        "start", F.max(F.when(is_streak_start, F.col("log_date"))).over(contract_window)
    )
    streak_length = F.datediff("log_date", "start") + 1
    return streaks.groupBy("contract").agg(
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        F.count("*").cast("int").alias("active_days"),
        F.max(streak_length).alias("longest_streak"),
        F.min_by("start", F.struct(-streak_length, "start")).alias("streak_start"),
        F.coalesce(F.max("pause"), F.lit(0)).alias("longest_pause"),
    )


def count_rolling_actives(records: DataFrame) -> DataFrame:
    """Compute exact active contract counts over trailing 1-, 7- and 28-day windows for each calendar day.

    A contract is counted through its most recent active day, so each active day only contributes
    until the contract's next one. Active days are aggregated by that span before being exploded
    over the calendar, which replicates a few rows per day instead of every contract 28 times.
    """
    max_window_days = max(_ACTIVE_WINDOWS)
    next_day = F.lead("log_date").over(
        Window.partitionBy("contract").orderBy("log_date")
    )
    # Records with a null contract are not counted, but they still extend the date range.
    spans = (
        active_days(records)
        .withColumn(
            "span", F.least(F.datediff(next_day, "log_date"), F.lit(max_window_days))
        )
        .groupBy("log_date", "span")
        .agg(F.count("contract").alias("contracts"))
    )
    last_day = F.max("log_date").over(Window.partitionBy())
    max_age = F.least(F.col("span") - 1, F.datediff(last_day, "log_date"))
    exploded = spans.withColumn("reach", max_age).withColumn(
        "age", F.explode(F.sequence(F.lit(0), "reach"))
    )
    counts = {
        f"active_{days}d": F.sum(
            F.when(F.col("age") < days, F.col("contracts")).otherwise(0)
        )
        for days in _ACTIVE_WINDOWS
    }
    daily = exploded.groupBy(F.date_add("log_date", "age").alias("log_date")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return fill_missing_days(daily, list(counts)).withColumn(
        "stickiness", F.try_divide("active_1d", "active_28d")
    )


def compute_cohort_retention(records: DataFrame) -> DataFrame:
    """Group contracts into cohorts by first active week and compute each cohort's weekly retention rate."""
    contract_weeks = records.select("contract", week_start().alias("week")).distinct()
    weekly_actives = (
        contract_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("contract"))
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("contract").alias("contracts"))
        .withColumn("last_week", F.max("week").over(Window.partitionBy()))
        .filter(F.col("contracts") > 0)
    )
    cohorts = weekly_actives.groupBy("cohort_week", "last_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "contracts"))).alias(
            "active_in"
        )
    )
    week_range = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    cohort_weeks = cohorts.select(
        "cohort_week", "active_in", F.posexplode(week_range).alias("week_no", "week")
    )
    cohort_size = F.try_element_at("active_in", "cohort_week")
    retained_count = F.coalesce(F.try_element_at("active_in", "week"), F.lit(0))
    return cohort_weeks.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        retained_count.alias("active_contracts"),
        (retained_count / cohort_size).alias("retention"),
    )


def assign_lifecycle_stages(
    records: DataFrame, known_contracts: DataFrame
) -> DataFrame:
    """Assign lifecycle stages from the last two 28-day periods; ``known_contracts`` lists contracts seen earlier."""
    latest_date = records.agg(F.max("log_date")).scalar()
    activity = records.select(
        "contract", "log_date", F.datediff(latest_date, "log_date").alias("age")
    ).unionByName(known_contracts.select("contract"), allowMissingColumns=True)
    age, period = F.col("age"), _STAGE_PERIOD_DAYS
    history = (
        drop_null_contracts(activity)
        .groupBy("contract")
        .agg(
            F.max("log_date").alias("last_day"),
            F.min(age).alias("idle_days"),
            F.bool_or(age.between(period, 2 * period - 1)).alias("in_prior_period"),
            F.bool_or(age.isNull() | (age >= 2 * period)).alias("seen_earlier"),
        )
    )
    stage = first_matching_label(
        [
            (F.isnull("last_day"), "dormant"),
            (F.col("idle_days") >= period, "lapsed"),
            (F.col("in_prior_period"), "steady"),
            (F.col("seen_earlier"), "returned"),
        ],
        fallback="new",
    )
    return history.select("contract", stage.alias("stage"), "last_day", "idle_days")


def compute_engagement_scores(records: DataFrame, levels: int = 5) -> DataFrame:
    """Score recency, frequency and duration from 1 to ``levels`` by the share of contracts with a strictly lower value.

    A score increases by one for each quantile cutoff that the value exceeds. Only those few cutoffs
    are collected to the driver, so scoring needs neither a global sort nor a join on heavily tied values.
    """
    bitmaps = build_activity_bitmaps(
        drop_null_contracts(records),
        F.max("log_date").alias("day"),
        total_duration().alias("seconds"),
    )
    usage = materialize(
        bitmaps.groupBy("contract").agg(
            F.max("day").alias("last_day"),
            F.sum(F.bit_count("days")).cast("int").alias("active_days"),
            F.sum("seconds").alias("total_duration"),
        )
    )
    metrics = {
        "recency_score": to_epoch_day("last_day"),
        "frequency_score": F.col("active_days"),
        "duration_score": F.col("total_duration"),
    }
    metric_map = F.create_map(
        *(
            col
            for name, value in metrics.items()
            for col in (F.lit(name), value.cast("double"))
        )
    )
    distribution = compute_value_distribution(
        usage.select(F.explode(metric_map).alias("score", "value")), ["score"], "value"
    )
    ranks = (
        ceil_div(F.col("rows_total") * level, levels) for level in range(1, levels)
    )
    cutoffs = dict(
        distribution.groupBy("score")
        .agg(F.array(*(value_at(rank, "value") for rank in ranks)))
        .collect()
    )
    return usage.withColumns(
        {
            name: sum_columns(
                [
                    F.lit(1),
                    *((value > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
                ]
            )
            for name, value in metrics.items()
        }
    )


def contract_activeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contract's active days, longest streak and longest inactivity gap."""
    return compute_activity_metrics(read_archive(spark, data_dir))


def rolling_active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, 7-day and 28-day active contract counts and the stickiness ratio."""
    return count_rolling_actives(read_archive(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retention rate by week for each weekly cohort of new contracts."""
    return compute_cohort_retention(read_archive(spark, data_dir))


def contract_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contract in the archive or stored profiles as new, steady, returned, lapsed or dormant."""
    return assign_lifecycle_stages(
        read_archive(spark, data_dir), read_table(spark, data_dir, "stored_profiles")
    )


@self_contained
def engagement_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each contract from 1 to 5 on recency, frequency and viewing duration."""
    return compute_engagement_scores(read_archive(spark, data_dir))
