"""Salted joins and group aggregates that stay parallel under heavy key skew.

Rows are salted with a hash of the ``spread_by`` columns, which should vary within a key. The hash
is deterministic, so a retried task sends every row to the same partition as its first attempt.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from viewtally.workspace import ScratchSpace, materialize

NUM_SALTS = 1024

# A table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = 32 * 1024 * 1024


def _salt_column(*spread_by: str) -> Column:
    return F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Salt ``df`` and join it to a lookup table with few rows per key; ``how`` is inner, left, semi or anti.

    Each lookup row is replicated only to the salts in which its key occurs, so rare keys add
    no overhead.
    """
    salted = df.withColumn("salt", _salt_column(*spread_by))
    replicated = (
        salted.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def materialize_with_size(
    df: DataFrame, scratch: ScratchSpace | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its JSON-encoded size in bytes, measured during the write."""
    observation = Observation()
    size_expr = F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("size")
    materialized = (scratch.save if scratch else materialize)(
        df.observe(observation, size_expr)
    )
    return materialized, observation.get["size"] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Broadcast-join a lookup table if it fits in ``broadcast_bytes``, falling back to a salted join otherwise.

    The lookup table is materialized once, and its size is measured during the write.
    """
    lookup_df, size_bytes = materialize_with_size(lookup_df, scratch)
    if size_bytes <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, spread_by, how)


_MERGE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    spread_by: Sequence[str],
    aggregations: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Add per-group aggregates to every row, like a window function but salted to spread each group across tasks.

    ``aggregations`` maps an output column to ("sum" | "min" | "max", expression). Group keys must not be null.
    """
    salted = df.withColumn("salt", _salt_column(*spread_by))
    partial_totals = salted.groupBy(*group_cols, "salt").agg(
        *(
            _MERGE_FUNCTIONS[agg_func](expr).alias(name)
            for name, (agg_func, expr) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    group_totals = partial_totals.withColumns(
        {
            name: _MERGE_FUNCTIONS[agg_func](name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(group_totals, [*group_cols, "salt"]).drop("salt")
