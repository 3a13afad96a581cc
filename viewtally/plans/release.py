"""Anonymize profiles for external partners by microaggregation: drop contract IDs and release group means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import storage
from viewtally.operators.grouping import similar_groups
from viewtally.operators.profiles import compute_contract_totals
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD, Taxonomy
from viewtally.workspace import (
    ScratchSpace,
    create_output_folder,
    self_contained,
    write_table,
)

MIN_GROUP_SIZE = 10


def release_profiles(
    totals_df: DataFrame,
    path: str,
    min_group_size: int = MIN_GROUP_SIZE,
    taxonomy: Taxonomy = STANDARD,
) -> DataFrame:
    """Write two tables under ``path``, and return each contract joined to its group's released row.

    ``release`` is for partners: one row per group with its size and mean totals, with negative totals
    clamped to 0. ``assignment`` maps contracts to groups and must remain internal. Nothing is written if
    any group is undersized. If there are too few contracts to form a group, both tables are empty.
    """
    with ScratchSpace(totals_df.sparkSession) as scratch:
        clamped_totals = (
            F.greatest(column, F.lit(0.0)).alias(column) for column in taxonomy.columns
        )
        totals_df = scratch.save(totals_df.select("contract", *clamped_totals))
        assignment_df = similar_groups(
            totals_df, "contract", taxonomy.columns, min_group_size
        )
        group_size = F.count_distinct("contract").cast("int").alias("group_size")
        means = (F.avg(column).alias(column) for column in taxonomy.columns)
        groups_df = (
            totals_df.join(assignment_df, "contract")
            .groupBy("group_id")
            .agg(group_size, *means)
        )
        groups_df, undersized_count = scratch.save_counting(
            groups_df, f"group_size < {min_group_size}"
        )
        if undersized_count:
            raise RuntimeError(
                f"{undersized_count} groups have fewer than {min_group_size} members"
            )
        assignment_df = write_table(assignment_df, storage.join(path, "assignment"))
        release_df = write_table(groups_df, storage.join(path, "release"))
    return assignment_df.join(release_df, "group_id").select(
        "contract", *release_df.columns
    )


@self_contained
def anonymous_profile_release(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Release anonymized archive profiles, replacing each with the mean of a group of 10 to 19 similar profiles."""
    return release_profiles(
        compute_contract_totals(read_archive(spark, data_dir)),
        path or create_output_folder(spark, "release"),
    )
