"""Predict each contract's most-watched category for the next month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import most_watched
from viewtally.models.logistic import fit_logistic
from viewtally.operators.profiles import category_sums, drop_null_contracts
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD
from viewtally.workspace import materialize, create_output_folder, self_contained

# Cap each record at four hours so that a stuck counter cannot dominate a contract's time shares.
_MAX_RECORD_SECONDS = 14_400
_HALF_LIFE_DAYS = 30
# Additive smoothing: each contract gets one pseudo-record of this duration, split evenly across categories.
_TYPICAL_RECORD_SECONDS = 2_000

FEATURES = [
    "log_record_share",
    "log_time_share",
    "recent_share",
    *(f"is_{column}" for column in STANDARD.columns[1:]),
]


def _previous_month(month: date) -> date:
    return (month - timedelta(1)).replace(day=1)


def _build_histories(records: DataFrame, month: date) -> DataFrame:
    """Compute each contract's totals as of the start of ``month`` and of the previous month, in one scan.

    Rows are kept if the contract was active in the month before their ``start``. The earlier snapshot
    also includes the totals of the month that followed it, which provide the training labels.
    """
    past_records = drop_null_contracts(records).filter(F.col("log_date") < month)
    snapshot_dates = F.explode(F.array(F.lit(_previous_month(month)), F.lit(month)))
    is_history = F.col("log_date") < F.col("start")
    capped_seconds = F.expr(f"least(greatest(duration, 0), {_MAX_RECORD_SECONDS})")
    # Use integer weights so that the sums do not depend on row order.
    recency_weight = F.expr(
        f"bigint(1000 * pow(0.5, datediff(start, log_date) / {_HALF_LIFE_DAYS}))"
    )
    totals = (
        past_records.withColumn("start", snapshot_dates)
        .groupBy("contract", "start")
        .agg(
            F.expr(
                "bool_or(log_date < start AND log_date >= add_months(start, -1))"
            ).alias("was_active"),
            *category_sums(F.when(is_history, 1), prefix="records_"),
            *category_sums(F.when(is_history, capped_seconds), prefix="time_"),
            *category_sums(F.when(is_history, recency_weight), prefix="recent_"),
            *category_sums(F.when(~is_history, F.col("duration").cast("double"))),
        )
    )
    return totals.filter("was_active").fillna(0)


def _build_candidates(histories: DataFrame) -> DataFrame:
    """Explode to one row per contract and category, so that all categories share the same model weights."""

    def smoothed_share_sql(prefix: str, column: str, prior: int) -> str:
        total_sql = " + ".join(prefix + name for name in STANDARD.columns)
        return f"({prefix}{column} + {prior / len(STANDARD.columns)}D) / ({total_sql} + {prior})"

    candidate_structs = (
        f"""struct({index} AS place,
                   ln({smoothed_share_sql("records_", column, 1)}) AS log_record_share,
                   ln({smoothed_share_sql("time_", column, _TYPICAL_RECORD_SECONDS)}) AS log_time_share,
                   {smoothed_share_sql("recent_", column, 1000)} AS recent_share)"""
        for index, column in enumerate(STANDARD.columns)
    )
    labels = F.lit(STANDARD.labels)
    return histories.selectExpr(
        "*", f"inline(array({', '.join(candidate_structs)}))"
    ).withColumns(
        {
            "category": F.get(labels, "place"),
            **{
                f"is_{column}": F.expr(f"int(place = {index})")
                for index, column in enumerate(STANDARD.columns)
            },
        }
    )


def predict_month(records: DataFrame, month: date, model_dir: str) -> DataFrame:
    """Predict a month's most-watched category for the contracts active in the month before it.

    The model is trained on the previous month's labels, with features from the history before that
    month. Records from ``month`` onwards are excluded to prevent leakage.
    """
    month = month.replace(day=1)
    histories = materialize(_build_histories(records, month))
    training_data = histories.filter(
        (F.col("start") < month) & (F.greatest(*STANDARD.columns) > 0)
    )
    model = fit_logistic(
        _build_candidates(training_data).withColumn(
            "label", F.col("category") == most_watched()
        ),
        FEATURES,
    )
    model.save(records.sparkSession, model_dir)

    scored = _build_candidates(histories.filter(F.col("start") == month)).withColumn(
        "chance", model.probability()
    )
    return scored.groupBy("contract").agg(
        F.expr("max_by(category, struct(chance, recent_share, -place))").alias(
            "predicted"
        ),
        F.expr("max(chance) / sum(chance)").alias("confidence"),
    )


@self_contained
def next_month_most_watched(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2022, 3, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each recently active contract's most-watched category for ``month``, with its probability."""
    return predict_month(
        read_archive(spark, data_dir),
        month,
        model_dir or create_output_folder(spark, "next-month"),
    )
