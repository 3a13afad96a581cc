"""Composable profile steps for analysts: long-format totals, pivots and device counts.

The jobs use ``profiles.build_profiles``, which gives the same result as chaining these steps but in
a single aggregation. Unlike that function, these steps keep the null-contract group.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.categories import category_of
from viewtally.taxonomy import STANDARD, Taxonomy


def with_category(records: DataFrame, taxonomy: Taxonomy = STANDARD) -> DataFrame:
    return records.withColumn("category", category_of(taxonomy))


def select_viewing_time(categorized: DataFrame, as_double: bool = True) -> DataFrame:
    """Select contract, category and total_duration, casting the duration to double if ``as_double`` is set."""
    seconds = F.col("duration").try_cast("double") if as_double else F.col("duration")
    return categorized.select("contract", "category", seconds.alias("total_duration"))


def sum_by_category(viewing_time: DataFrame) -> DataFrame:
    """Count records and sum total_duration by contract and category; the sum is null if all durations are null."""
    return viewing_time.groupBy("contract", "category").agg(
        F.count("*").alias("records"), F.sum("total_duration").alias("total_duration")
    )


def count_devices(records: DataFrame) -> DataFrame:
    """Compute three device counts per contract: all records, records with a non-null mac, and distinct devices."""
    return records.groupBy("contract").agg(
        F.count("*").alias("records"),
        F.count("mac").alias("total_devices"),
        F.count_distinct("mac").alias("distinct_devices"),
    )


def collect_categories(viewing_time: DataFrame) -> list[str]:
    """Return the distinct categories in code point order; raise ValueError if they exceed spark.sql.pivotMaxValues."""
    max_pivot_values = int(
        viewing_time.sparkSession.conf.get("spark.sql.pivotMaxValues")
    )
    categories = sorted(
        row.category
        for row in viewing_time.select("category").distinct().take(max_pivot_values + 1)
    )
    if len(categories) > max_pivot_values:
        raise ValueError(
            f"more than {max_pivot_values} categories; raise spark.sql.pivotMaxValues to pivot them"
        )
    return categories


def pivot_categories(
    viewing_time: DataFrame, category_to_column: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per contract and one column per given category, filling null and NaN totals with 0.

    Time in other categories is excluded, but its contracts are kept. Conditional sums need
    one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    if not category_to_column:
        return viewing_time.select("contract").distinct()
    category = F.col("category")
    seconds = F.col("total_duration")
    sums = (
        F.sum(F.when(category == label, seconds)).alias(f"_{index}")
        for index, label in enumerate(category_to_column)
    )
    return (
        viewing_time.groupBy("contract")
        .agg(*sums)
        .fillna(0)
        .toDF("contract", *category_to_column.values())
    )


def pivot_taxonomy(viewing_time: DataFrame, taxonomy: Taxonomy = STANDARD) -> DataFrame:
    """Pivot to exactly the taxonomy's columns, regardless of which categories occur in the data."""
    return pivot_categories(viewing_time, dict(zip(taxonomy.labels, taxonomy.columns)))


def pivot_observed_categories(
    viewing_time: DataFrame, taxonomy: Taxonomy = STANDARD
) -> DataFrame:
    """Pivot to the categories present in the data, naming the fallback category's column ``unmapped``."""
    label_to_column = dict(zip(taxonomy.all_labels, [*taxonomy.columns, "unmapped"]))
    return pivot_categories(
        viewing_time,
        {
            label: label_to_column.get(label, label)
            for label in collect_categories(viewing_time)
        },
    )


def join_on_contract(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner-join two tables with one row per contract, which drops the null-contract group."""
    return totals.join(counts, "contract")


def union_partial_profiles(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union partial profiles by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, others, first)
