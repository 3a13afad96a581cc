"""Mondrian partitioning of rows into small groups of similar rows (LeFevre, DeWitt and Ramakrishnan, 2006).

Any group large enough to form two is split at the median of the feature with the highest log-scale
variance. Spark bisects all groups in parallel using exact ranks until each fits in one task, which
then finishes locally. Variances are compared as integers, so both phases make the same splits on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.ranking import assign_range_slices, with_running_totals
from viewtally.operators.skew import lookup_join
from viewtally.workspace import ScratchSpace, materialize

ROWS_PER_TASK = 1 << 16

# Logarithms are quantized to this many steps per unit, so that a task's sum of squares fits in 64 bits.
_QUANTIZATION_STEPS = 10**5
_MAX_MAGNITUDE = 2.0**64


def _bisect_groups(
    points: DataFrame, dimensions: int, min_group_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Split each sufficiently large group n into a lower half 2n and an upper half 2n + 1."""

    def scaled_variance(axis: int):
        level = f"CAST(levels[{axis}] AS DECIMAL(8))"
        return F.expr(
            f"CAST(count(*) AS DECIMAL(11)) * sum({level} * {level}) - sum({level}) * sum({level})"
        )

    variances = points.groupBy("group_id").agg(
        F.array(*map(scaled_variance, range(dimensions))).alias("spreads")
    )
    split_axes = variances.selectExpr(
        "group_id", "int(array_position(spreads, array_max(spreads))) - 1 AS axis"
    )
    projected = lookup_join(points, split_axes, ["group_id"], ["key"]).withColumn(
        "amount", F.expr("amounts[axis]")
    )
    sliced = assign_range_slices(
        projected, ["group_id", "amount", "key"], scratch=scratch
    )
    ranked = with_running_totals(
        sliced, ["group_id"], ["amount", "key"], {"rows": F.lit(1)}
    )
    new_group_id = F.expr(
        f"if(rows_total < {2 * min_group_size}, group_id, 2 * group_id + int(rows_before >= rows_total div 2))"
    )
    return scratch.save(
        ranked.withColumn("group_id", new_group_id).select(*points.columns)
    )


def similar_groups(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    min_group_size: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Assign a ``group_id`` to each unique ``key_col``, in groups of ``min_group_size`` to ``2 * min_group_size - 1`` rows.

    Similarity is measured on ln(1 + feature), so features must be non-null and non-negative. Variance ties
    go to the earlier feature, value ties are ordered by key, and the lower half's size is rounded down.
    The result is empty if there are too few rows for one group. ``rows_per_task`` does not affect the groups.
    """
    if not 1 <= min_group_size <= rows_per_task // 2 <= ROWS_PER_TASK:
        raise ValueError(
            f"least_size must be positive, and task_rows from twice that to {2 * ROWS_PER_TASK}"
        )

    def bisect_locally(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        list_arrays = (table[name].chunk(0) for name in ("amounts", "levels"))
        features, levels = (
            column.flatten().to_numpy().reshape(len(table), -1)
            for column in list_arrays
        )
        group_ids = np.empty(len(table), np.int64)
        pending = [(table["group_id"][0].as_py(), np.arange(len(table)))]
        while pending:
            group_id, members = pending.pop()
            group_ids[members] = group_id
            if len(members) >= 2 * min_group_size:
                sums = zip(
                    levels[members].sum(axis=0).tolist(),
                    (levels[members] ** 2).sum(axis=0).tolist(),
                )
                variances = [
                    len(members) * sum_of_squares - total**2
                    for total, sum_of_squares in sums
                ]
                members = members[
                    np.lexsort(
                        (members, features[members, variances.index(max(variances))])
                    )
                ]
                pending += zip(
                    (2 * group_id, 2 * group_id + 1),
                    np.split(members, [len(members) // 2]),
                )
        return pa.table({"key": table["key"], "group_id": group_ids})

    features = F.array(*feature_cols).cast("array<double>")
    levels = F.transform(
        features,
        lambda value: F.round(
            F.log1p(F.least(value, F.lit(_MAX_MAGNITUDE))) * _QUANTIZATION_STEPS
        ).cast("long"),
    )
    columns = {
        "key": F.col(key_col),
        "amounts": features,
        "levels": levels,
        "group_id": F.lit(1).cast("long"),
    }
    with ScratchSpace(df.sparkSession) as scratch:
        points, num_rows = scratch.save_counting(
            df.withColumns(columns).select(*columns)
        )
        for _ in range((max(num_rows - 1, 0) // rows_per_task).bit_length()):
            points = _bisect_groups(points, len(feature_cols), min_group_size, scratch)
        grouped = points.filter(F.lit(num_rows >= min_group_size)).groupBy("group_id")
        return materialize(
            grouped.applyInArrow(
                bisect_locally, points.select("key", "group_id").schema
            ).toDF(key_col, "group_id")
        )
