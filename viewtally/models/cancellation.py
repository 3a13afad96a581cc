"""Predict contract cancellation (churn) from viewing volume and its decline over time."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import app_in
from viewtally.models.files import save_json
from viewtally.models.logistic import fit_logistic
from viewtally.sources.tables import read_archive, read_table
from viewtally.taxonomy import STANDARD
from viewtally.workspace import (
    ScratchSpace,
    materialize,
    create_output_folder,
    self_contained,
)

log = logging.getLogger(__name__)

# Aggregates over a contract's daily totals, where age is the number of days before the latest log_date.
_USAGE_AGGREGATES = {
    "idle": "min(age)",
    "tenure": "max(age)",
    "active_days": "count(*)",
    "records": "sum(records)",
    "record_days": "sum(records * age)",
    "last_fortnight": "sum(if(age < 14, records, 0))",
    "last_month": "sum(if(age < 28, records, 0))",
    "month_before": "sum(if(age BETWEEN 28 AND 55, records, 0))",
    "earlier": "sum(if(age > 55, records, 0))",
    "length": "sum(length)",
    "timed": "sum(timed)",
    **{column: f"sum({column})" for column in STANDARD.columns},
}

# For a contract with no records, never_seen is 1 and all other features are null and imputed as 0.
FEATURES = {
    "never_seen": "int(records IS NULL)",
    "idle_days": "idle",
    "log_idle_days": "log1p(idle)",
    "missed_visits": "log1p(idle * active_days / (tenure - idle + 7))",
    "tenure_days": "tenure",
    "mean_age": "record_days / records",
    "log_active_days": "log1p(active_days)",
    "log_last_fortnight": "log1p(last_fortnight)",
    "log_last_month": "log1p(last_month)",
    "log_month_before": "log1p(month_before)",
    "log_earlier": "log1p(earlier)",
    "log_apps": "log1p(apps)",
    "mean_log_duration": "try_divide(length, timed) / 1000",
    **{f"{column}_share": f"{column} / records" for column in STANDARD.columns},
}


def behaviour(records: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add the model's features to a table with one row per contract, scanning the records once."""
    grouping_sets = [["contract", "log_date"], ["contract", "app_name"]]
    totals = records.groupingSets(
        grouping_sets, "contract", "log_date", "app_name"
    ).agg(
        (F.grouping("log_date") == 0).alias("is_day"),
        F.count("*").alias("records"),
        F.count("duration").alias("timed"),
        # Sum integer thousandths so the result is order-independent; cap durations at one day for stuck counters.
        F.expr("sum(bigint(1000 * log1p(least(greatest(duration, 0), 86400))))").alias(
            "length"
        ),
        *(
            F.count_if(app_in(category.codes)).alias(category.column)
            for category in STANDARD.categories
        ),
    )
    with ScratchSpace(records.sparkSession) as scratch:
        totals = scratch.save(totals.drop("app_name"))
        [max_date] = totals.agg(F.max("log_date")).first()
        daily_totals = totals.filter("is_day").withColumn(
            "age", F.datediff(F.lit(max_date), "log_date")
        )
        usage = daily_totals.groupBy("contract").agg(
            *(F.expr(sql).alias(name) for name, sql in _USAGE_AGGREGATES.items())
        )
        app_counts = (
            totals.filter("NOT is_day")
            .groupBy("contract")
            .agg(F.count("*").alias("apps"))
        )
        feature_exprs = (
            f"coalesce(double({sql}), 0) AS {name}" for name, sql in FEATURES.items()
        )
        joined = contracts.join(usage, "contract", "left").join(
            app_counts, "contract", "left"
        )
        return materialize(joined.selectExpr(*contracts.columns, *feature_exprs))


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` against ``label`` (ties count half), or None unless both classes are present."""
    if scored.select("label").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return evaluator.evaluate(scored.select("risk", F.col("label").cast("double")))


def score_holdout(records: DataFrame, outcomes: DataFrame, model_dir: str) -> DataFrame:
    """Fit the model on the training split and return the cancellation risk for the holdout split.

    The model and its holdout ROC AUC are saved in ``model_dir``.
    """
    spark = records.sparkSession
    labelled = outcomes.select(
        "contract", "holdout", F.col("cancelled").eqNullSafe(1).alias("label")
    )
    examples = behaviour(records, labelled)
    model = fit_logistic(examples.filter(~F.col("holdout")), list(FEATURES))
    model.save(spark, model_dir)

    scored = examples.filter("holdout").select(
        "contract", model.probability().alias("risk"), "label"
    )
    auc = area_under_roc(scored)
    save_json(spark, model_dir, "evaluation", {"held_out_area_under_roc": auc})
    log.info("held-out area under the ROC curve: %s", auc)
    return scored.drop("label")


@self_contained
def cancellation_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the probability that each holdout contract cancels in the next quarter."""
    outcomes = read_table(spark, data_dir, "contract_outcomes")
    return score_holdout(
        read_archive(spark, data_dir),
        outcomes,
        model_dir or create_output_folder(spark, "cancellation"),
    )
