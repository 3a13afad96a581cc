"""Suggest categories for app codes that are missing from the taxonomy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.categories import (
    app_in,
    category_of,
    first_matching_label,
    is_mapped,
)
from viewtally.functions.durations import plausible_duration, total_duration
from viewtally.functions.identifiers import is_valid_contract, normalize_app_name
from viewtally.operators.profiles import sum_columns
from viewtally.operators.skew import lookup_join, salted_join
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD, Taxonomy
from viewtally.workspace import materialize, self_contained

# Smooth each app's audience with this many average contracts to limit the influence of small samples.
_PRIOR_CONTRACTS = 5
# Exponent that controls how strongly a category's lift in the audience raises its confidence.
_AFFINITY_POWER = 4

# Aggregate expressions over the usage table: the mean and variance of log record duration.
_MEAN_LOG_DURATION_SQL = "try_divide(sum(log_seconds), sum(timed))"
_LOG_DURATION_VARIANCE_SQL = f"greatest(try_divide(sum(log_squares), sum(timed)) - pow({_MEAN_LOG_DURATION_SQL}, 2), 0.25)"


def _aggregate_usage(records: DataFrame) -> DataFrame:
    """Aggregate record counts and duration statistics per app and contract."""
    log_seconds = F.ln(plausible_duration())
    return (
        records.dropna(subset=["app_name"])
        .groupBy("app_name", "contract")
        .agg(
            F.count("*").alias("records"),
            total_duration().alias("lost_duration"),
            F.count(log_seconds).alias("timed"),
            F.sum(log_seconds).alias("log_seconds"),
            F.sum(log_seconds * log_seconds).alias("log_squares"),
        )
    )


def _compute_category_shares(mapped_usage: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return ``shares`` for each valid contract: a map from category to its share of the contract's records."""
    record_count = F.col("records")
    shares = (
        F.sum(F.when(app_in(c.codes), record_count).otherwise(0)) / F.sum(record_count)
        for c in taxonomy.categories
    )
    shares_by_label = F.map_from_arrays(F.lit(taxonomy.labels), F.array(*shares))
    return (
        mapped_usage.filter(is_valid_contract(F.col("contract")))
        .groupBy("contract")
        .agg(shares_by_label.alias("shares"))
    )


def _predict_category_from_usage(usage: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the most likely ``category`` and its probability (``chance``) for each normalized app ``name``.

    A category scores higher when it is overrepresented in the mapped viewing of the app's users,
    and lower the further the app's mean log duration is from the category's.
    """
    mapped_usage = usage.filter(is_mapped(taxonomy))
    unmapped_usage = usage.filter(~is_mapped(taxonomy)).withColumn(
        "name", normalize_app_name()
    )
    contract_shares = materialize(_compute_category_shares(mapped_usage, taxonomy))
    exploded_shares = F.explode("shares").alias("category", "share")

    baseline_shares = (
        contract_shares.select(exploded_shares)
        .groupBy("category")
        .agg(F.avg("share").alias("usual_share"))
    )
    baseline_durations = mapped_usage.groupBy(
        category_of(taxonomy).alias("category")
    ).agg(
        F.expr(_MEAN_LOG_DURATION_SQL).alias("usual_length"),
        F.expr(_LOG_DURATION_VARIANCE_SQL).alias("variance"),
    )
    baselines = materialize(
        baseline_shares.filter("usual_share > 0").join(baseline_durations, "category")
    )
    app_stats = (
        salted_join(
            unmapped_usage.select("name", "contract").distinct(),
            contract_shares,
            ["contract"],
            spread_by=["name"],
        )
        .select("name", exploded_shares)
        .groupBy("name", "category")
        .agg(F.sum("share").alias("share"), F.count("*").alias("users"))
        .join(
            unmapped_usage.groupBy("name").agg(
                F.expr(_MEAN_LOG_DURATION_SQL).alias("length")
            ),
            "name",
        )
    )

    affinity = F.expr(
        f"(share / usual_share + {_PRIOR_CONTRACTS}) / (users + {_PRIOR_CONTRACTS})"
    )
    duration_penalty = F.expr("coalesce(pow(length - usual_length, 2) / variance, 0)")
    weight = F.pow(affinity, _AFFINITY_POWER) / (1 + duration_penalty)
    probability = F.round(weight / F.sum(weight).over(Window.partitionBy("name")), 4)
    scored = lookup_join(
        app_stats, baselines, ["category"], spread_by=["name"]
    ).withColumn("chance", probability)
    return (
        scored.groupBy("name")
        .agg(F.max(F.struct("chance", "category")).alias("best"))
        .select("name", "best.*")
    )


def _suggestion_struct(
    category: Column, confidence: Column | float, basis: str
) -> Column:
    fields = (
        category.alias("suggested_category"),
        F.lit(confidence).alias("confidence"),
        F.lit(basis).alias("basis"),
    )
    return F.when(category.isNotNull(), F.struct(*fields))


def suggest_categories(records: DataFrame, taxonomy: Taxonomy = STANDARD) -> DataFrame:
    """Return one row per unmapped app code, with a suggested category, a confidence and its ``basis``.

    Name matches take precedence: "spelling" for a known code that differs only in case or padding,
    then "name" for one prefixed with a known code, such as SPORT_RES. The fallback is "behaviour",
    a prediction from usage. The suggestion is null if none of these applies.
    """

    def match_category(name: Column) -> Column:
        return first_matching_label(
            (name.isin([code.upper() for code in c.codes]), c.label)
            for c in taxonomy.categories
        )

    usage = materialize(_aggregate_usage(records))
    unmapped_apps = (
        usage.filter(~is_mapped(taxonomy))
        .groupBy("app_name")
        .agg(
            F.count("contract").alias("contracts"),
            *sum_columns(["records", "lost_duration"]),
        )
        .withColumn("name", normalize_app_name())
    )
    suggestion = F.coalesce(
        _suggestion_struct(match_category(F.col("name")), 1.0, "spelling"),
        _suggestion_struct(
            match_category(F.regexp_extract("name", "^[A-Z0-9]*", 0)), 0.9, "name"
        ),
        _suggestion_struct(F.col("category"), F.col("chance"), "behaviour"),
    )
    suggestions = unmapped_apps.join(
        _predict_category_from_usage(usage, taxonomy), "name", "left"
    ).withColumn("suggestion", suggestion)
    return suggestions.select(
        "app_name", "records", "contracts", "lost_duration", "suggestion.*"
    )


@self_contained
def unmapped_app_category_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every unmapped app code, so its viewing time can be included in profiles."""
    return suggest_categories(read_archive(spark, data_dir))
