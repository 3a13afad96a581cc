"""Measure weekly profile drift against the stored runs using the population stability index (PSI)."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.models.files import load_json, save_json
from viewtally.operators.profiles import compute_contract_totals
from viewtally.operators.ranking import ceil_div, compute_value_distribution
from viewtally.sources.tables import read_archive, read_table
from viewtally.taxonomy import STANDARD
from viewtally.workspace import create_output_folder, self_contained

_QUANTILES = 10

Baseline = dict[str, dict[str, list[float]]]


def _share(count, total, num_bins: int):
    """Return a bin's share with additive smoothing of 0.5, so empty bins have a finite logarithm."""
    return (count + 0.5) / (total + 0.5 * num_bins)


def fit_baseline(profiles: DataFrame) -> Baseline:
    """Compute the bin ``edges`` (distinct exact deciles) and bin ``shares`` of each non-empty measure.

    A value's bin index is the number of edges below it. Nulls and NaN are excluded.
    """
    measures = profiles.select(
        *(F.col(measure).cast("double") for measure in STANDARD.measures)
    )
    values = measures.unpivot([], list(STANDARD.measures), "measure", "value").dropna()
    cumulative_count = F.col("rows_before") + F.col("occurrences")
    ranks = (
        ceil_div(F.col("rows_total") * decile, _QUANTILES)
        for decile in range(1, _QUANTILES)
    )
    is_edge = reduce(
        operator.or_,
        ((F.col("rows_before") < rank) & (rank <= cumulative_count) for rank in ranks),
    )
    edges = compute_value_distribution(values, ["measure"], "value").filter(is_edge)
    edges_by_measure = edges.groupBy("measure", "rows_total").agg(
        F.sort_array(F.collect_list(F.struct("value", cumulative_count)))
    )
    baseline = {}
    for measure, total, points in edges_by_measure.collect():
        values, edge_ranks = zip(*points)
        bin_counts = map(operator.sub, [*edge_ranks, total], [0, *edge_ranks])
        baseline[measure] = {
            "edges": list(values),
            "shares": [_share(n, total, len(values) + 1) for n in bin_counts],
        }
    return baseline


def _population_stability_index(
    measure: str, edges: list[float], shares: list[float]
) -> Column:
    """Return an aggregate expression for the PSI of ``measure`` over one period's profiles."""
    bin_index = sum((F.col(measure) > edge).cast("int") for edge in edges)
    actual_shares = (
        _share(F.count_if(bin_index == i), F.count("*"), len(shares))
        for i in range(len(shares))
    )
    return sum(
        (actual - expected) * F.ln(actual / expected)
        for actual, expected in zip(actual_shares, shares)
    )


def compute_weekly_drift(records: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute the PSI per baseline measure and ``run_day``, the first Saturday after a record's log date."""
    profiles = compute_contract_totals(
        records, per=[F.next_day("log_date", "Sat").alias("run_day")]
    )
    psi_structs = (
        F.struct(
            F.lit(measure),
            F.lit(len(bins["shares"])),
            _population_stability_index(measure, **bins),
        )
        for measure, bins in baseline.items()
    )
    psi_array = F.array(*psi_structs).cast(
        "array<struct<measure: string, bins: int, psi: double>>"
    )
    weekly = profiles.groupBy("run_day").agg(
        F.count("*").alias("contracts"), psi_array.alias("indexes")
    )
    return weekly.select("run_day", "contracts", F.inline("indexes")).select(
        "run_day", "measure", "contracts", "bins", "psi"
    )


@self_contained
def weekly_profile_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a baseline from the stored runs, then compare every archived week against it."""
    model_dir = model_dir or create_output_folder(spark, "drift")
    save_json(
        spark,
        model_dir,
        "baseline",
        fit_baseline(read_table(spark, data_dir, "stored_profiles")),
    )
    return compute_weekly_drift(
        read_archive(spark, data_dir), load_json(spark, model_dir, "baseline")
    )
