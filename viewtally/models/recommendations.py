"""Recommend apps that a contract has not used yet, using item-based collaborative filtering.

The model is a ridge regression of each app on all the others (Steck, "Embarrassingly Shallow
Autoencoders for Sparse Data", 2019). It needs only the app co-occurrence matrix, whose size is
fixed by the taxonomy, so the log is scanned once and the weights are solved in closed form.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import is_mapped
from viewtally.operators.profiles import drop_null_contracts
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD
from viewtally.workspace import materialize, self_contained

_RIDGE_PENALTY = 20.0


def _app_codes() -> Column:
    return F.lit(STANDARD.codes)


def build_app_baskets(records: DataFrame) -> DataFrame:
    """Return the mapped apps that each contract has watched, as a bitmask in ``used``."""
    watched = drop_null_contracts(records).filter(is_mapped() & (F.col("duration") > 0))
    indexed = watched.withColumn(
        "app", F.array_position(_app_codes(), F.col("app_name")).cast("int") - 1
    )
    return indexed.groupBy("contract").agg(
        F.expr("bit_or(shiftleft(1L, app))").alias("used")
    )


def _app_indices_sql(bit: int) -> str:
    """Return SQL for the indices of the apps that are present in (1) or absent from (0) a basket."""
    return f"filter(sequence(0, {len(STANDARD.codes) - 1}), app -> getbit(used, app) = {bit})"


def _feature_indices_sql() -> str:
    """Return SQL for a basket's app indices plus a bias feature, which captures each app's popularity."""
    return f"array_append({_app_indices_sql(1)}, {len(STANDARD.codes)})"


def fit_app_weights(baskets: DataFrame) -> np.ndarray:
    """Fit the weight matrix, with one row per feature and one column per target app."""
    basket_counts = (
        baskets.groupBy("used")
        .count()
        .selectExpr("count", f"{_feature_indices_sql()} AS apps")
    )
    pair_counts = (
        basket_counts.withColumn("a", F.explode("apps"))
        .withColumn("b", F.explode("apps"))
        .groupBy("a", "b")
        .sum("count")
    )
    # The bias term is barely regularized, so with little data the ranking falls back to popularity.
    gram_matrix = np.diag([_RIDGE_PENALTY] * len(STANDARD.codes) + [0.01])
    for a, b, contract_count in pair_counts.collect():
        gram_matrix[a, b] += contract_count
    precision = np.linalg.inv(gram_matrix)
    return (np.eye(len(precision)) - precision / np.diag(precision))[:, :-1]


def recommend_apps(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` unused apps, with rank and score, for each contract that has watched a mapped app."""
    baskets = materialize(build_app_baskets(records))
    weight_arrays = (
        f"array({', '.join(f'{weight:.9f}D' for weight in app_weights)})"
        for app_weights in fit_app_weights(baskets).T
    )
    score_sql = "aggregate(apps, 0D, (total, other) -> total + weights[app][other])"
    ranking_sql = f"array_sort(transform({_app_indices_sql(0)}, app -> struct(-{score_sql} AS penalty, app)))"
    top_apps = baskets.selectExpr(
        "*",
        f"{_feature_indices_sql()} AS apps",
        f"array({', '.join(weight_arrays)}) AS weights",
    ).selectExpr(
        "contract",
        f"posexplode(slice({ranking_sql}, 1, {top_n})) AS (position, choice)",
    )
    return top_apps.select(
        "contract",
        (F.col("position") + 1).alias("place"),
        F.get(_app_codes(), "choice.app").alias("app_name"),
        (-F.col("choice.penalty")).alias("score"),
    )


@self_contained
def app_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2022, 3, 1)
) -> DataFrame:
    """Recommend three apps per contract, training on records dated earlier than ``before``."""
    return recommend_apps(
        read_archive(spark, data_dir).filter(F.col("log_date") < before)
    )
