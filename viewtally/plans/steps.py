"""Standalone steps of the profile pipeline, for tracing how a value is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import categories
from viewtally.functions.days import month_start
from viewtally.functions.durations import parse_profile_duration
from viewtally.operators import profiles, steps
from viewtally.sources.json_lines import parse_records
from viewtally.sources.tables import read_archive, read_lines, read_table


def _read_viewing_time(
    spark: SparkSession, data_dir: str, as_double: bool = True
) -> DataFrame:
    return steps.select_viewing_time(
        steps.with_category(read_archive(spark, data_dir)), as_double
    )


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four payload fields of each archived record, dropping the envelope."""
    return read_archive(spark, data_dir).select(
        "contract", "mac", "app_name", "duration"
    )


def categorize_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the app's category to each archived record."""
    return steps.with_category(unwrap_envelope(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project archived records to the columns needed for aggregation: contract, category and total_duration."""
    return _read_viewing_time(spark, data_dir)


def cast_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each log record's duration is parsed: as a number, as NaN (flagged by voids_total) or as null."""
    seconds = parse_profile_duration(F.col("duration_text"))
    records = parse_records(read_lines(spark, data_dir)).withColumn("seconds", seconds)
    is_nan = F.isnan("seconds")
    return records.select(
        "line_id",
        F.when(~is_nan, F.col("seconds")).alias("duration"),
        is_nan.alias("voids_total"),
    )


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum duration per contract and category as a double."""
    return steps.sum_by_category(_read_viewing_time(spark, data_dir)).drop("records")


def category_totals_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum duration per contract and category as integer seconds, the archive's native type."""
    return steps.sum_by_category(
        _read_viewing_time(spark, data_dir, as_double=False)
    ).drop("records")


def device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with a non-null MAC address per contract."""
    records = read_archive(spark, data_dir)
    return records.groupBy("contract").agg(F.count("mac").alias("total_devices"))


def record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records per contract, which the exploratory profile reports as total_devices."""
    records = read_archive(spark, data_dir)
    return records.groupBy("contract").agg(F.count("*").alias("total_devices"))


def pivot_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each contract's duration into the five fixed category columns."""
    return steps.pivot_taxonomy(_read_viewing_time(spark, data_dir))


def pivot_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each contract's integer seconds into one column per observed category, including unmapped time."""
    return steps.pivot_observed_categories(
        _read_viewing_time(spark, data_dir, as_double=False)
    )


def join_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five category totals with the device count to produce unlabeled profiles."""
    return steps.join_on_contract(
        pivot_fixed(spark, data_dir), device_totals(spark, data_dir)
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and NaN measures in the stored profiles with 0, as a merge does."""
    return profiles.fill_missing_totals(read_table(spark, data_dir, "stored_profiles"))


def most_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's category totals and its most-watched category."""
    return pivot_fixed(spark, data_dir).withColumn(
        "most_watched", categories.most_watched()
    )


def customer_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's category totals and its taste label."""
    return pivot_fixed(spark, data_dir).withColumn(
        "customer_taste", categories.customer_taste()
    )


def union_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the partial profiles of all stored runs and archived months without merging them."""
    stored_df = read_table(spark, data_dir, "stored_profiles").withColumnRenamed(
        "run_day", "period"
    )
    monthly_df = profiles.compute_contract_totals(
        read_archive(spark, data_dir), [month_start().alias("period")]
    )
    return profiles.with_labels(
        steps.union_partial_profiles(
            profiles.fill_missing_totals(stored_df), monthly_df
        )
    )


def merge_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the unioned partial profiles into one lifetime profile per contract."""
    return profiles.merge_profiles(union_profiles(spark, data_dir))
