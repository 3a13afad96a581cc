"""Day-partitioned profiles: daily partial aggregates, late-data restatement and trailing-window snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import mapped_duration
from viewtally.functions.days import MAX_ON_TIME_DELAY_DAYS, delivery_delay_days
from viewtally.operators.profiles import (
    build_profiles,
    compute_contract_totals,
    merge_profiles,
    profile_measures,
    drop_null_contracts,
    with_labels,
    fill_missing_totals,
)
from viewtally.sinks.day_table import overwrite_day_partitions
from viewtally.sources.tables import read_archive
from viewtally.workspace import (
    cached,
    materialize,
    create_output_folder,
    read_with_schema_of,
)


def publish_daily_profiles(records: DataFrame, path: str) -> DataFrame:
    """Write daily profiles, overwriting only the day partitions present in ``records``, and return the table."""
    return overwrite_day_partitions(build_profiles(records, per=["log_date"]), path)


def restate_late_days(records: DataFrame, path: str) -> DataFrame:
    """Recompute the day partitions with late-arriving records, and report changes for the contracts that sent them.

    Partitions are fully recomputed rather than updated incrementally, so the restatement is idempotent.
    """
    is_late = delivery_delay_days() > MAX_ON_TIME_DELAY_DAYS
    late_days = [
        row.log_date
        for row in drop_null_contracts(records)
        .filter(is_late)
        .select("log_date")
        .distinct()
        .collect()
    ]
    is_late_day = F.col("log_date").isin(late_days)
    grouped = (
        drop_null_contracts(records).filter(is_late_day).groupBy("log_date", "contract")
    )
    recomputed_df = with_labels(
        fill_missing_totals(
            grouped.agg(*profile_measures(), F.count_if(is_late).alias("late_records"))
        )
    )

    with cached(recomputed_df):
        restated_df = recomputed_df.drop("late_records")
        previous_df = (
            read_with_schema_of(restated_df, path)
            .filter(is_late_day)
            .select(
                "log_date",
                "contract",
                mapped_duration().alias("old_duration"),
                F.col("most_watched").alias("old_label"),
            )
        )
        changes_df = recomputed_df.filter(F.col("late_records") > 0).join(
            previous_df, ["log_date", "contract"], "left"
        )
        # Materialize the report before the overwrite, while the table still holds the old values.
        report_df = materialize(
            changes_df.select(
                "log_date",
                "contract",
                "late_records",
                "old_duration",
                mapped_duration().alias("new_duration"),
                "old_label",
                F.col("most_watched").alias("new_label"),
            )
        )
        overwrite_day_partitions(restated_df, path)
    return report_df


def trailing_profiles(
    records: DataFrame, start_date: date, end_date: date, weeks: int = 4
) -> DataFrame:
    """Build profiles over the trailing ``weeks`` weeks for each weekly as_of from ``start_date`` to ``end_date``.

    Records are pre-aggregated by week and repartitioned by contract before being exploded into the
    windows that contain them, so the exploded rows are never shuffled.
    """
    in_range_df = records.filter(
        F.col("log_date").between(start_date - timedelta(7 * weeks - 1), end_date)
    )
    week_end = F.date_add(
        "log_date", F.pmod(F.datediff(F.lit(start_date), "log_date"), 7)
    )
    weekly_df = compute_contract_totals(
        in_range_df, per=[week_end.alias("week_end")]
    ).repartition("contract")
    window_ends = F.array(
        *(F.date_add("week_end", 7 * week_offset) for week_offset in range(weeks))
    )
    windowed_df = weekly_df.withColumn("as_of", F.explode(window_ends)).filter(
        F.col("as_of").between(start_date, end_date)
    )
    return merge_profiles(windowed_df, per=["as_of"])


def daily_partial_profiles(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write daily partial profiles, which can be merged over any period without rescanning the logs."""
    return publish_daily_profiles(
        read_archive(spark, data_dir),
        path or create_output_folder(spark, "daily-profiles"),
    )


def late_delivery_restatement(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish daily profiles from on-time records, restate them with late-arriving ones, and report the changes."""
    records = read_archive(spark, data_dir)
    path = path or create_output_folder(spark, "daily-profiles")
    publish_daily_profiles(
        records.filter(delivery_delay_days() <= MAX_ON_TIME_DELAY_DAYS), path
    )
    return restate_late_days(records, path)


def trailing_window_profile(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 1, 30),
    end_date: date = date(2022, 3, 27),
    path: str | None = None,
) -> DataFrame:
    """Backfill weekly snapshots of trailing 28-day profiles into a table partitioned by as_of."""
    snapshots_df = trailing_profiles(
        read_archive(spark, data_dir), start_date, end_date
    )
    return overwrite_day_partitions(
        snapshots_df,
        path or create_output_folder(spark, "trailing-profiles"),
        day_column="as_of",
    )
