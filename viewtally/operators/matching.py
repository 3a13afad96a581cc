"""Nearest-value join for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.operators.ranking import assign_range_slices
from viewtally.operators.skew import salted_join


def nearest_join(
    df: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a ``match`` struct with the candidate in the row's group that is nearest by ``value_col``, or null if none.

    Ties go to the smallest candidate, compared column by column. Group keys and values must not be
    null. Values are deduplicated, then range-partitioned into sorted slices, and only each slice's
    first and last candidate are compared across slices.
    """
    join_keys = [*group_cols, value_col]
    candidate_structs = candidates.select(
        *join_keys,
        F.struct(value_col, F.struct(*candidates.columns).alias("match")).alias(
            "offer"
        ),
    )
    points = candidate_structs.unionByName(
        df.select(*join_keys), allowMissingColumns=True
    )
    sliced = assign_range_slices(
        points.groupBy(*join_keys).agg(F.min("offer").alias("offer")), join_keys
    )

    def nearest_on_each_side(
        partition_cols: Sequence[str],
        order_col: str,
        below_col: str,
        above_col: str,
        frame_end: int,
    ) -> list[Column]:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return [
            F.max(below_col).over(window.orderBy(order_col)),
            F.min(above_col).over(window.orderBy(F.desc(order_col))),
        ]

    slice_bounds = sliced.groupBy(*group_cols, "slice").agg(
        F.min("offer").alias("lowest"), F.max("offer").alias("highest")
    )
    nearest_across_slices = F.array(
        *nearest_on_each_side(group_cols, "slice", "highest", "lowest", -1)
    ).alias("outside")
    nearest_within_slice = F.array(
        *nearest_on_each_side(
            [*group_cols, "slice"], value_col, "offer", "offer", Window.currentRow
        )
    )
    with_nearest = sliced.join(
        slice_bounds.select(*group_cols, "slice", nearest_across_slices),
        [*group_cols, "slice"],
    ).withColumn("inside", nearest_within_slice)
    distances = F.transform(
        F.array_compact(F.concat("inside", "outside")),
        lambda candidate: F.struct(
            F.abs(candidate[value_col] - F.col(value_col)).alias("distance"),
            candidate["match"].alias("match"),
        ),
    )
    return salted_join(
        df,
        with_nearest.select(*join_keys, F.array_min(distances)["match"].alias("match")),
        join_keys,
        spread_by,
    )
