"""Customer segment reports: segment sizes, per-contract category mix and stratified samples for research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.categories import sum_columns, mapped_duration
from viewtally.operators.profiles import build_profiles, compute_contract_totals
from viewtally.operators.ranking import (
    ceil_div,
    exact_median,
    with_running_totals,
    compute_value_distribution,
)
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD
from viewtally.workspace import self_contained

ALL = "ALL"
SHARE_COLUMNS = [f"{column}_share" for column in STANDARD.columns]

# The leading bits of the contract hash split each segment into 4,096 evenly sized buckets.
_SLICE_BITS = 12


def build_segment_cube(profiles: DataFrame) -> DataFrame:
    """Compute the contract count, total duration and exact median duration per label pair, with subtotals under ALL."""
    dimensions = ["most_watched", "customer_taste"]
    cube_rows = profiles.select(*dimensions, mapped_duration().alias("seconds"))
    for dimension in dimensions:
        cube_rows = cube_rows.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(ALL)))
        )
    segments = (
        compute_value_distribution(cube_rows, dimensions, "seconds")
        .groupBy(*dimensions)
        .agg(
            F.max("rows_total").alias("contracts"),
            F.max("sum_total").alias("total_duration"),
            exact_median("seconds").alias("median_duration"),
        )
    )
    share = F.col("contracts") / F.max("contracts").over(Window.partitionBy())
    return segments.select(
        *dimensions,
        "contracts",
        share.alias("contract_share"),
        "total_duration",
        "median_duration",
    )


def compute_category_shares(records: DataFrame) -> DataFrame:
    """Compute category shares of viewing time for contracts with any positive total, clamping negative totals to 0."""
    totals = compute_contract_totals(records).withColumns(
        {c: F.greatest(c, F.lit(0.0)) for c in STANDARD.columns}
    )
    positive_totals = totals.withColumn("whole", mapped_duration()).filter(
        F.col("whole") > 0
    )
    shares = (
        F.try_divide(column, "whole").alias(share)
        for column, share in zip(STANDARD.columns, SHARE_COLUMNS)
    )
    return positive_totals.select("contract", *shares)


def with_entropy(shares: DataFrame) -> DataFrame:
    """Add entropy_bits, the Shannon entropy of a contract's category shares (0 for a single category)."""
    terms = (
        F.when(F.col(share) > 0, -F.col(share) * F.log2(share)).otherwise(0.0)
        for share in SHARE_COLUMNS
    )
    return shares.withColumn("entropy_bits", F.abs(sum_columns(terms)))


def draw_stratified_sample(
    profiles: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly 1 in ``one_in`` contracts (rounded up) from each most-watched segment, with sampling weights.

    The contracts with the smallest hashes are selected, so the sample is deterministic for a given seed.
    """
    hashed = profiles.select(
        "contract",
        "most_watched",
        mapped_duration().alias("total_duration"),
        F.xxhash64("contract", F.lit(seed)).alias("lot"),
    ).withColumn("slice", F.shiftright("lot", 64 - _SLICE_BITS))
    ranked = with_running_totals(
        hashed, ["most_watched"], ["lot", "contract"], {"rows": F.lit(1)}
    )
    sample_size = ceil_div(F.col("rows_total"), one_in)
    return ranked.filter(F.col("rows_before") < sample_size).select(
        "contract",
        "most_watched",
        "total_duration",
        (F.col("rows_total") / sample_size).alias("weight"),
    )


@self_contained
def profile_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report segment metrics for each combination of the two profile labels, with subtotals."""
    return build_segment_cube(build_profiles(read_archive(spark, data_dir)))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contract's shares of the five categories and their entropy."""
    return with_entropy(compute_category_shares(read_archive(spark, data_dir)))


def stratified_profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted 5% sample of the contracts in each most-watched segment."""
    return draw_stratified_sample(build_profiles(read_archive(spark, data_dir)))
