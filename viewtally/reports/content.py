"""Content reports: category trends, the monthly rollup, top viewers and viewing concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.categories import is_mapped
from viewtally.functions.days import month_start
from viewtally.functions.durations import total_duration
from viewtally.operators.calendar import trailing_days_window
from viewtally.operators.profiles import sum_columns, drop_null_contracts
from viewtally.operators.ranking import ceil_div, compute_value_distribution
from viewtally.operators.steps import with_category
from viewtally.sources.tables import read_archive
from viewtally.workspace import self_contained


def compute_category_trend(records: DataFrame) -> DataFrame:
    """Compute each category's daily duration, audience, share, 7-day average and week-over-week change."""
    daily = (
        with_category(records)
        .groupBy("log_date", "category")
        .agg(
            total_duration().alias("total_duration"),
            F.count_distinct("contract").alias("contracts"),
        )
    )
    seconds = F.col("total_duration")
    return daily.withColumns(
        {
            "day_share": F.try_divide(
                seconds, F.sum(seconds).over(Window.partitionBy("log_date"))
            ),
            "avg_7d": F.sum(seconds).over(trailing_days_window(6, 0, per=["category"]))
            / 7,
            "week_change": seconds
            - F.max(seconds).over(trailing_days_window(7, 7, per=["category"])),
        }
    )


def build_content_rollup(records: DataFrame) -> DataFrame:
    """Roll up duration and exact reach (distinct contracts and devices) by app, category, month and overall.

    Each record is exploded into two members: its contract and its device. Each member is aggregated
    to one row per month and app, and its rows are sorted so that only the first in a group counts
    toward that group's reach. This makes the distinct counts additive, so only the small set of
    totals per month and app is replicated across the four grains.
    """
    members = F.create_map(F.lit(True), F.col("contract"), F.lit(False), F.col("mac"))
    per_member = (
        records.select(
            month_start().alias("month_start"),
            "app_name",
            "duration",
            F.explode(members),
        )
        .groupBy(
            "month_start",
            "app_name",
            F.col("key").alias("is_contract"),
            F.col("value").alias("member"),
        )
        .agg(F.count("*").alias("records"), total_duration().alias("seconds"))
    )
    keys = ["month_start", "category", "app_name"]
    grains = F.lit(["all", "month", "category", "app"])
    member_window = Window.partitionBy("member", "is_contract").orderBy(*keys)
    change_flags = [
        F.row_number().over(member_window) == 1,
        *(~F.lag(key).over(member_window).eqNullSafe(F.col(key)) for key in keys),
    ]
    # The coarsest grain at which this row is the member's first occurrence. It is also first at all finer grains.
    first_depth = F.coalesce(
        *(F.when(changed, depth) for depth, changed in enumerate(change_flags))
    )
    per_app = (
        with_category(per_member)
        .withColumn("first_from", first_depth)
        .groupBy(*keys, "is_contract", "first_from")
        .agg(F.count("member").alias("members"), *sum_columns(["records", "seconds"]))
    )
    per_grain = per_app.select("*", F.posexplode(grains).alias("depth", "grain"))
    grain_keys = (
        F.when(F.col("depth") > level, F.col(key)).alias(key)
        for level, key in enumerate(keys)
    )
    is_contract = F.col("is_contract")
    is_first = F.col("first_from") <= F.col("depth")
    return per_grain.groupBy("grain", *grain_keys).agg(
        F.sum(F.when(is_contract, F.col("records"))).alias("records"),
        F.sum(F.when(is_contract, F.col("seconds"))).alias("total_duration"),
        F.sum(F.when(is_contract & is_first, F.col("members")).otherwise(0)).alias(
            "contracts"
        ),
        F.sum(F.when(~is_contract & is_first, F.col("members")).otherwise(0)).alias(
            "devices"
        ),
    )


def _positive_totals(records: DataFrame, *group_cols: Column) -> DataFrame:
    """Sum duration by ``group_cols``, category and contract, keeping only positive totals."""
    mapped = with_category(drop_null_contracts(records).filter(is_mapped()))
    totals = mapped.groupBy(*group_cols, "category", "contract").agg(
        total_duration().alias("total_duration")
    )
    return totals.filter(F.col("total_duration") > 0)


def rank_top_viewers(records: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top contracts per category and month, with their share of its total duration.

    Spark applies the row number limit in each task before the shuffle, so no single task receives
    all of a category's viewers.
    """
    group_cols = ["month_start", "category"]
    totals = _positive_totals(records, month_start().alias("month_start"))
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("total_duration"), "contract")
    )
    top_viewers = totals.withColumn("place", rank).filter(F.col("place") <= top_n)
    category_totals = totals.groupBy(*group_cols).agg(
        F.sum("total_duration").alias("whole")
    )
    share = F.col("total_duration") / F.col("whole")
    return top_viewers.join(category_totals, group_cols).select(
        *group_cols,
        "place",
        "contract",
        "total_duration",
        share.alias("category_share"),
    )


def compute_concentration(records: DataFrame) -> DataFrame:
    """Compute each category's Gini coefficient, top 1% share and contracts needed to reach 80% of viewing.

    Contracts with equal totals occupy consecutive ranks, so each metric has a closed form per group of ties.
    """
    distribution = compute_value_distribution(
        _positive_totals(records), ["category"], "total_duration"
    )
    seconds = F.col("total_duration")
    tie_count = F.col("occurrences")
    contracts_below = F.col("rows_before")
    total_contracts = F.col("rows_total")
    total_seconds = F.col("sum_total")

    def clamp_to_tie_count(count: Column) -> Column:
        return F.least(F.greatest(count, F.lit(0)), tie_count)

    contracts_above = total_contracts - contracts_below - tie_count
    seconds_above = total_seconds - F.col("sum_before") - seconds * tie_count
    top_1pct_count = clamp_to_tie_count(
        ceil_div(total_contracts, 100) - contracts_above
    )
    count_for_80pct = clamp_to_tie_count(
        F.ceil((4 * total_seconds - 5 * seconds_above) / (5 * seconds))
    )
    return distribution.groupBy("category").agg(
        F.sum(tie_count).alias("contracts"),
        (
            F.sum(seconds * tie_count * (contracts_below - contracts_above))
            / F.max(total_seconds * total_contracts)
        ).alias("gini"),
        (F.sum(seconds * top_1pct_count) / F.max(total_seconds)).alias(
            "top_1pct_share"
        ),
        F.sum(count_for_80pct).alias("contracts_for_80pct"),
    )


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily viewing, audience, share and week-over-week change of every category."""
    return compute_category_trend(read_archive(spark, data_dir))


def category_app_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly content report: duration and reach by app, category, month and overall."""
    return build_content_rollup(read_archive(spark, data_dir))


def top_contracts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 contracts by viewing time for each category and month."""
    return rank_top_viewers(read_archive(spark, data_dir))


@self_contained
def viewing_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each category's viewing is among its heaviest viewers."""
    return compute_concentration(read_archive(spark, data_dir))
