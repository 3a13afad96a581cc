"""Rank contracts with non-household usage patterns for review, such as fraud, public venues and faulty devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import sum_columns, category_of
from viewtally.functions.durations import plausible_duration
from viewtally.functions.identifiers import canonical_mac, is_valid_mac
from viewtally.operators.profiles import drop_null_contracts
from viewtally.operators.ranking import assign_range_slices, with_running_totals
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD
from viewtally.workspace import materialize, self_contained

_APP_CATEGORIES = [*STANDARD.columns, "unmapped"]
# Smooth rates with this many typical pseudo-records per contract, so small samples do not score as outliers.
_SMOOTHING_STRENGTH = 5
# Round means to this many decimal places; further digits vary with task completion order.
_ROUND_DIGITS = 5


def _aggregate_usage(records: DataFrame) -> DataFrame:
    """Aggregate the signal inputs per contract. Durations are integers, so sums are exact and order-independent."""
    device = canonical_mac()
    enriched = drop_null_contracts(records).withColumns(
        {"device": F.when(is_valid_mac(device), device), "category": category_of()}
    )
    valid_duration = plausible_duration()
    return enriched.groupBy("contract").agg(
        F.count("*").alias("records"),
        F.count_distinct("device").alias("devices"),
        F.expr("datediff(max(log_date), min(log_date)) + 1").alias("days"),
        F.coalesce(F.sum(valid_duration), F.lit(0)).alias("seconds"),
        (F.count("duration") - F.count(valid_duration)).alias("impossible"),
        F.when(
            F.min(valid_duration) == F.max(valid_duration), F.count(valid_duration) - 1
        )
        .otherwise(0)
        .alias("repeats"),
        *(
            F.count_if(F.col("category") == label).alias(category)
            for category, label in zip(_APP_CATEGORIES, STANDARD.all_labels)
        ),
    )


def _build_signal_exprs(mean_shares: dict[str, float]) -> dict[str, str]:
    """Return the SQL expression for each signal, keyed by reason. Higher values are more anomalous."""
    smoothed_count = f"(records + {_SMOOTHING_STRENGTH})"
    shares = {
        category: f"({category} + {_SMOOTHING_STRENGTH * mean!r}D) / {smoothed_count}"
        for category, mean in mean_shares.items()
    }
    kl_divergence = " + ".join(
        f"{share} * ln({share} / {mean_shares[category]!r}D)"
        for category, share in shares.items()
    )
    return {
        "many_devices": "log1p(devices)",
        "heavy_viewing": f"log1p(seconds / 3600 / (days + {_SMOOTHING_STRENGTH}))",
        "impossible_durations": f"sqrt(impossible / {smoothed_count})",
        "constant_duration": f"repeats / {smoothed_count}",
        "odd_app_mix": f"sqrt(greatest({kl_divergence}, 0))",
    }


def _compute_mean_shares(usage: DataFrame) -> dict[str, float]:
    """Return each app category's mean share, never 0. All contracts, including placeholders, have equal weight."""
    means = usage.selectExpr(
        *(f"coalesce(avg({category} / records), 0)" for category in _APP_CATEGORIES)
    ).first()
    return {
        category: round(mean, _ROUND_DIGITS) + 10**-_ROUND_DIGITS
        for category, mean in zip(_APP_CATEGORIES, means)
    }


def _standardize_signals(
    raw_signals: DataFrame, signal_columns: Sequence[str]
) -> DataFrame:
    """Convert each signal to a z-score, clipped at 0 because values below the mean are not suspicious."""
    stat_exprs = (
        F.array(
            F.round(F.avg(name), _ROUND_DIGITS),
            F.round(F.stddev_pop(name), _ROUND_DIGITS),
        )
        for name in signal_columns
    )
    z_scores = {
        name: F.round(
            F.greatest(F.try_divide(F.col(name) - mean, F.lit(stddev)), F.lit(0.0)), 4
        )
        for name, (mean, stddev) in zip(
            signal_columns, raw_signals.agg(*stat_exprs).first()
        )
    }
    return raw_signals.withColumns(z_scores)


def rank_outliers(records: DataFrame) -> DataFrame:
    """Return each contract's rank (``place``, 1 is most anomalous), score, main reason and individual signals.

    Signals are z-scores across all contracts, clipped at 0, and the score is their
    Euclidean norm.
    """
    usage = materialize(_aggregate_usage(records))
    signals = _build_signal_exprs(_compute_mean_shares(usage))
    raw_signals = usage.select(
        "contract",
        "records",
        "devices",
        *(F.expr(signals[name]).alias(name) for name in signals),
    )
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("excess"), F.lit(name).alias("reason"))
            for name in signals
        )
    )
    score = F.round(F.sqrt(sum_columns(F.col(name) ** 2 for name in signals)), 4)
    scored = _standardize_signals(raw_signals, list(signals)).withColumns(
        {
            "score": score,
            "strangest_first": -score,
            "main_reason": F.when(score > 0, top_signal["reason"]),
        }
    )
    sort_keys = ["strangest_first", "contract"]
    ranked = with_running_totals(
        assign_range_slices(scored, sort_keys), [], sort_keys, {"rows": F.lit(1)}
    )
    rank = (F.col("rows_before") + 1).alias("place")
    return ranked.select(
        "contract", rank, "score", "main_reason", "records", "devices", *signals
    )


@self_contained
def unusual_contract_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all contracts by an anomaly score based on their devices, durations and app mix."""
    return rank_outliers(read_archive(spark, data_dir))
