"""Reconcile the results of the two profile methods on the same input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import is_mapped
from viewtally.operators.profiles import drop_null_contracts
from viewtally.operators.steps import with_category
from viewtally.plans.profile_run import viewing_records
from viewtally.sources.replay import restored_logs
from viewtally.workspace import materialize


def find_method_differences(records: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return the category totals that differ between the at-once and file-by-file methods.

    Both totals are derived from the same per-file sums, so the logs are read only once. ``nan_files``
    counts the files whose "NaN" durations cause the difference.
    """
    mapped = with_category(drop_null_contracts(records).filter(is_mapped()))
    per_file = mapped.groupBy("contract", "category", "file_name").agg(
        F.sum("duration").alias("seconds")
    )
    zero = F.lit(0.0)
    totals = per_file.groupBy("contract", "category").agg(
        F.nanvl(F.sum("seconds"), zero).alias("at_once"),
        F.sum(F.nanvl("seconds", zero)).alias("by_file"),
        F.count_if(F.isnan("seconds")).alias("nan_files"),
    )
    return totals.filter(F.abs(F.col("at_once") - F.col("by_file")) > tolerance)


def method_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatched totals between the at-once and file-by-file profiles of the daily files."""
    with restored_logs(spark, data_dir) as folder:
        return materialize(
            find_method_differences(viewing_records(folder.select_daily().lines()))
        )
