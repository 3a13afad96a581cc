"""Approximate distinct counts using HyperLogLog sketches, which have a bounded size and merge losslessly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%. Small sets stay exact.
_LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate function: build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch would silently skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _LOG2_REGISTERS
    )


def estimate_union_cardinality(sketch_col: str) -> Column:
    """Aggregate function: estimate the number of distinct values in the union of a group's sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
