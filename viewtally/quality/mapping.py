"""Quality checks on the app-to-category mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import category_of, is_mapped
from viewtally.functions.durations import total_duration
from viewtally.functions.identifiers import normalize_app_name
from viewtally.operators.rules import categorize_by_rules
from viewtally.sources.tables import read_archive, read_table
from viewtally.taxonomy import STANDARD, Taxonomy


def find_unmapped_apps(records: DataFrame, taxonomy: Taxonomy = STANDARD) -> DataFrame:
    """Return app codes missing from the taxonomy, with their viewing totals and likely intended code."""
    unmapped = (
        records.filter(~is_mapped(taxonomy))
        .groupBy("app_name")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("contract").alias("contracts"),
            total_duration().alias("lost_duration"),
            F.min("log_date").alias("first_day"),
            F.max("log_date").alias("last_day"),
        )
    )
    normalized_name = normalize_app_name()
    return unmapped.withColumn(
        "likely_code", F.when(normalized_name.isin(taxonomy.codes), normalized_name)
    )


def compute_category_reassignments(
    records: DataFrame, rules: DataFrame, taxonomy: Taxonomy = STANDARD
) -> DataFrame:
    """Aggregate viewing by current category and the category assigned by ``rules``."""
    recategorized = categorize_by_rules(
        records.select("app_name", "contract", "duration"), rules
    )
    return recategorized.groupBy(
        category_of(taxonomy).alias("old_category"),
        F.col("category").alias("new_category"),
    ).agg(
        F.count("*").alias("records"),
        F.count_distinct("contract").alias("contracts"),
        total_duration().alias("total_duration"),
    )


def unmapped_app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's unmapped app codes and the viewing that the profile excludes for each."""
    return find_unmapped_apps(read_archive(spark, data_dir))


def taxonomy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much viewing would change category if category_rules replaced the built-in mapping."""
    return compute_category_reassignments(
        read_archive(spark, data_dir), read_table(spark, data_dir, "category_rules")
    )
