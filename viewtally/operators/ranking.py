"""Exact ranks, running totals and quantiles for groups that are too large for a single task.

An ordered window sorts a whole group in one task. Here each group is range-partitioned into slices
that are summed independently, and only one subtotal row per slice goes through a group-wide window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from viewtally.workspace import ScratchSpace, materialize


def assign_range_slices(
    df: DataFrame,
    order_cols: Sequence[str],
    slices: int | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Range-partition the rows evenly by ``order_cols`` and add the partition id as ``slice``.

    The range boundaries come from a random sample, so the result is materialized to keep them stable.
    """
    partitioned = (
        df.repartitionByRange(slices, *order_cols)
        if slices
        else df.repartitionByRange(*order_cols)
    )
    return (scratch.save if scratch else materialize)(
        partitioned.withColumn("slice", F.spark_partition_id())
    )


def with_running_totals(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_before`` (the sum over the group's preceding rows) and ``<name>_total`` for each measure.

    ``sliced`` must have a ``slice`` column that is non-decreasing in ``order_cols``. Group keys must not be null.
    """

    def sum_preceding(window: WindowSpec, measure: Column) -> Column:
        return F.coalesce(
            F.sum(measure).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    group_window = Window.partitionBy(*group_cols)
    slice_sums = sliced.groupBy(*group_cols, "slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = slice_sums.select(
        *group_cols,
        "slice",
        *(
            sum_preceding(group_window.orderBy("slice"), F.col(name)).alias(
                f"{name}_before"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before") + sum_preceding(slice_window, measure)
        for name, measure in measures.items()
    }
    return (
        sliced.join(offsets, [*group_cols, "slice"])
        .withColumns(running_totals)
        .drop("slice")
    )


def compute_value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, slices: int | None = None
) -> DataFrame:
    """Compute the cumulative distribution of ``value_col``, with one row per group and distinct value.

    In ascending order, the value occupies ``occurrences`` positions after the first ``rows_before`` of
    ``rows_total`` rows. ``sum_before`` is the sum of the smaller values and ``sum_total`` of all values.
    Duplicate values are aggregated before sorting, so ties cannot skew a slice.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("occurrences")
    )
    measures = {
        "rows": F.col("occurrences"),
        "sum": F.col("occurrences") * F.col(value_col),
    }
    return with_running_totals(
        assign_range_slices(value_counts, [*group_cols, value_col], slices),
        group_cols,
        [value_col],
        measures,
    )


def value_at(position: Column, value_col: str) -> Column:
    """Return an aggregate over ``compute_value_distribution`` output for the value at a 1-based position."""
    return F.min(
        F.when(
            F.col("rows_before") + F.col("occurrences") >= position, F.col(value_col)
        )
    )


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide and round up using integer arithmetic only."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def exact_median(value_col: str) -> Column:
    """Return an aggregate over ``compute_value_distribution`` output for the middle value, or the mean of the middle two."""
    num_rows = F.col("rows_total")
    return (
        value_at(ceil_div(num_rows, 2), value_col)
        + value_at(ceil_div(num_rows + 1, 2), value_col)
    ) / 2
