"""Logistic regression, fitted by MLlib on the cluster and applied as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.models.files import load_json, save_json
from viewtally.workspace import cached


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * {feature}" for feature, weight in self.weights.items()),
        ]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def save(self, spark: SparkSession, folder: str) -> None:
        save_json(spark, folder, "model", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticModel:
        return cls(**load_json(spark, folder, "model"))


def _round_for_determinism(value: float) -> float:
    """Round to six significant digits, since the remaining digits vary with task completion order."""
    return float(f"{value:.6g}")


def fit_logistic(
    examples: DataFrame, features: Sequence[str], l2_penalty: float = 25.0
) -> LogisticModel:
    """Fit a model for the boolean ``label`` column. Without both classes, it predicts the smoothed base rate.

    Iteratively reweighted least squares needs about six passes over the data, whereas gradient methods
    need dozens. ``l2_penalty`` applies to the standardized weights, and its effect shrinks as data grows.
    """
    with cached(
        examples.selectExpr("CAST(label AS DOUBLE) AS label", *features)
    ) as training_data:
        stat_exprs = (
            f"struct(avg({name}) AS mean, stddev_pop({name}) AS spread) AS {name}"
            for name in features
        )
        summary = training_data.selectExpr(
            "count(*) AS examples", "count_if(label = 1) AS positives", *stat_exprs
        ).first()
        positives = summary.positives
        negatives = summary.examples - summary.positives
        feature_stats = {
            name: summary[name]
            for name in features
            if positives and negatives and summary[name].spread > 1e-9
        }
        if not feature_stats:
            return LogisticModel(
                _round_for_determinism(math.log((positives + 1) / (negatives + 1))), {}
            )

        standardized_sql = ", ".join(
            f"({name} - {stats.mean!r}D) / {stats.spread!r}D"
            for name, stats in feature_stats.items()
        )
        # MLlib scales the penalty by the variance of the examples rather than by their count.
        reg_param = l2_penalty * summary.examples / (positives * negatives)
        glm = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-5
        ).fit(
            training_data.select(
                "label",
                array_to_vector(F.expr(f"array({standardized_sql})")).alias("features"),
            )
        )
    weights = {
        name: float(weight) / stats.spread
        for (name, stats), weight in zip(feature_stats.items(), glm.coefficients)
    }
    intercept = glm.intercept - sum(
        weight * feature_stats[name].mean for name, weight in weights.items()
    )
    return LogisticModel(
        _round_for_determinism(intercept),
        {name: _round_for_determinism(weight) for name, weight in weights.items()},
    )
