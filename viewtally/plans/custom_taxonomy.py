"""Profiles built from analyst-defined rules, with categories discovered from the data at runtime."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators import steps
from viewtally.operators.profiles import drop_null_contracts
from viewtally.operators.rules import categorize_by_rules
from viewtally.sources.tables import read_archive, read_table
from viewtally.workspace import create_output_folder, write_table


def build_column_names(categories: Sequence[str]) -> dict[str, str]:
    """Map each category to a column name, appending underscores to avoid case-insensitive collisions."""
    used_names, column_names = {"", "contract"}, {}
    for category in categories:
        name = category
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[category] = name
    return column_names


def write_wide_profiles(records: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Write one row per contract with a column per observed category, and return the table unpivoted."""
    viewing_time_df = steps.select_viewing_time(
        categorize_by_rules(records.select("contract", "app_name", "duration"), rules)
    )
    categories = steps.collect_categories(viewing_time_df)
    wide_df = write_table(
        steps.pivot_categories(
            drop_null_contracts(viewing_time_df), build_column_names(categories)
        ),
        path,
    )

    # Category names can contain any character, so reference the columns by position.
    positional_names = [f"_{index}" for index in range(len(categories))]
    labels = F.array(*map(F.lit, categories)).cast("array<string>")
    duration_by_category = F.map_from_arrays(
        labels, F.array(*positional_names).cast("array<double>")
    )
    return wide_df.toDF("contract", *positional_names).select(
        "contract", F.explode(duration_by_category).alias("category", "total_duration")
    )


def custom_taxonomy_pivot(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the archive's wide profile table using category_rules, and return it in long format."""
    rules = read_table(spark, data_dir, "category_rules")
    return write_wide_profiles(
        read_archive(spark, data_dir),
        rules,
        path or create_output_folder(spark, "custom-profiles"),
    )
