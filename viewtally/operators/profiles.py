"""Viewing profiles: time per category, a device count and two labels for each contract.

The input is a DataFrame of viewing records with the columns contract, mac, app_name and duration.
A profile is one aggregation with a conditional sum per category: one scan, one shuffle and no join.
Map-side partial aggregation means that even a heavily skewed contract shuffles only one row
per task.

The input is not cleaned. Duplicate records and negative durations are included, total_devices counts
records with a non-null mac (not distinct devices), and any total that includes a NaN becomes 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.categories import app_in, customer_taste, most_watched
from viewtally.taxonomy import STANDARD, Taxonomy


def totals_schema(taxonomy: Taxonomy = STANDARD) -> str:
    return ", ".join(
        [
            "contract string",
            *(f"{column} double" for column in taxonomy.columns),
            "total_devices bigint",
        ]
    )


def profile_schema(taxonomy: Taxonomy = STANDARD) -> str:
    return f"{totals_schema(taxonomy)}, most_watched string, customer_taste string"


def drop_null_contracts(records: DataFrame) -> DataFrame:
    return records.filter(F.col("contract").isNotNull())


def category_sums(
    seconds: Column, taxonomy: Taxonomy = STANDARD, prefix: str = ""
) -> list[Column]:
    """Return aggregate expressions that sum the seconds per category: null if there are none, NaN if any is NaN."""
    return [
        F.sum(F.when(app_in(c.codes), seconds)).alias(prefix + c.column)
        for c in taxonomy.categories
    ]


@cache
def profile_measures(taxonomy: Taxonomy = STANDARD) -> tuple[Column, ...]:
    """Return aggregate expressions for the profile measures, before null and NaN totals are filled with 0."""
    return (
        *category_sums(F.col("duration").cast("double"), taxonomy),
        F.count("mac").alias("total_devices"),
    )


def sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def fill_missing_totals(totals: DataFrame, taxonomy: Taxonomy = STANDARD) -> DataFrame:
    """Replace null and NaN measures with 0."""
    return totals.fillna(
        0, [measure for measure in taxonomy.measures if measure in totals.columns]
    )


def with_labels(totals: DataFrame, taxonomy: Taxonomy = STANDARD) -> DataFrame:
    return totals.withColumns(
        {
            "most_watched": most_watched(taxonomy),
            "customer_taste": customer_taste(taxonomy),
        }
    )


def compute_contract_totals(
    records: DataFrame, per: Sequence[str | Column] = (), taxonomy: Taxonomy = STANDARD
) -> DataFrame:
    """Aggregate the measures by contract and any additional grouping columns in ``per``.

    Contracts that only used unmapped apps are kept; records with a null contract are dropped.
    """
    return fill_missing_totals(
        drop_null_contracts(records)
        .groupBy(*per, "contract")
        .agg(*profile_measures(taxonomy)),
        taxonomy,
    )


def merge_totals(
    partials: DataFrame, per: Sequence[str | Column] = (), taxonomy: Taxonomy = STANDARD
) -> DataFrame:
    """Sum the partial totals of each contract. The merge is associative and commutative."""
    return (
        fill_missing_totals(drop_null_contracts(partials), taxonomy)
        .groupBy(*per, "contract")
        .agg(*sum_columns(taxonomy.measures))
    )


def build_profiles(
    records: DataFrame, per: Sequence[str | Column] = (), taxonomy: Taxonomy = STANDARD
) -> DataFrame:
    """Build one labelled profile per contract, or per contract and value of ``per``."""
    return with_labels(compute_contract_totals(records, per, taxonomy), taxonomy)


def merge_profiles(
    partials: DataFrame, per: Sequence[str | Column] = (), taxonomy: Taxonomy = STANDARD
) -> DataFrame:
    """Merge partial profiles and recompute the labels from the merged totals."""
    return with_labels(merge_totals(partials, per, taxonomy), taxonomy)


def build_profiles_by_file(
    records: DataFrame, taxonomy: Taxonomy = STANDARD
) -> DataFrame:
    """Aggregate by file_name and then merge, so that a NaN zeroes only its own file's subtotal."""
    return merge_profiles(
        compute_contract_totals(records, ["file_name"], taxonomy), taxonomy=taxonomy
    )
