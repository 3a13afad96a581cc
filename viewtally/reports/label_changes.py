"""Reports on how each contract's most-watched category changes over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from viewtally.functions.categories import (
    first_matching_label,
    is_mapped,
    mapped_duration,
    most_watched,
)
from viewtally.operators.profiles import (
    category_sums,
    compute_contract_totals,
    drop_null_contracts,
)
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD


def _contract_date_window() -> WindowSpec:
    return Window.partitionBy("contract").orderBy("log_date")


def compute_monthly_changes(
    records: DataFrame, old_month: date, new_month: date
) -> DataFrame:
    """Compare each contract's label and duration across two months and classify it as new, gone, switched or same.

    Both months are summed in a single conditional aggregation to avoid a join.
    """
    months = {"old_": old_month.replace(day=1), "new_": new_month.replace(day=1)}
    in_month = {
        prefix: (F.col("log_date") >= first_day)
        & (F.col("log_date") < F.add_months(F.lit(first_day), 1))
        for prefix, first_day in months.items()
    }
    agg_exprs = []
    for prefix, condition in in_month.items():
        agg_exprs += category_sums(
            F.when(condition, F.col("duration").cast("double")), prefix=prefix
        )
        agg_exprs.append(F.bool_or(condition).alias(f"{prefix}seen"))
    totals = (
        drop_null_contracts(records)
        .filter(in_month["old_"] | in_month["new_"])
        .groupBy("contract")
        .agg(*agg_exprs)
    )

    comparison = totals.fillna(0).select(
        "contract",
        *(
            F.when(F.col(f"{p}seen"), most_watched(prefix=p)).alias(f"{p}label")
            for p in months
        ),
        *(
            F.when(F.col(f"{p}seen"), mapped_duration(prefix=p)).alias(f"{p}duration")
            for p in months
        ),
    )
    old, new = F.col("old_label"), F.col("new_label")
    change_type = first_matching_label(
        [(old.isNull(), "new"), (new.isNull(), "gone"), (old != new, "switched")],
        fallback="same",
    )
    return comparison.withColumn("change_type", change_type)


def build_label_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the cumulative most-watched label; each version is valid until the next begins."""
    running_window = _contract_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    daily = compute_contract_totals(records, per=["log_date"])
    cumulative = daily.withColumns(
        {column: F.sum(column).over(running_window) for column in STANDARD.columns}
    )
    labelled = cumulative.select(
        "contract", "log_date", most_watched().alias("most_watched")
    )
    is_change = ~F.col("most_watched").eqNullSafe(
        F.lag("most_watched").over(_contract_date_window())
    )
    changes = labelled.withColumn("is_change", is_change).filter("is_change")
    return changes.select(
        "contract",
        F.row_number().over(_contract_date_window()).alias("version_no"),
        "most_watched",
        F.col("log_date").alias("valid_from"),
        F.lead("log_date").over(_contract_date_window()).alias("valid_to"),
    )


def build_transition_matrix(records: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between the top categories of a contract's successive viewing days."""
    daily = compute_contract_totals(
        records.filter(is_mapped()), per=["log_date"]
    ).filter(F.greatest(*STANDARD.columns) > 0)
    labelled = daily.select(
        "contract", "log_date", most_watched().alias("from_category")
    )
    transitions = labelled.withColumn(
        "to_category", F.lead("from_category").over(_contract_date_window())
    ).dropna()
    matrix = transitions.groupBy("from_category", "to_category").agg(
        F.count("*").alias("moves"), F.count_distinct("contract").alias("contracts")
    )
    return matrix.withColumn(
        "probability",
        F.col("moves") / F.sum("moves").over(Window.partitionBy("from_category")),
    )


def monthly_profile_changes(
    spark: SparkSession,
    data_dir: str,
    old_month: date = date(2022, 2, 1),
    new_month: date = date(2022, 3, 1),
) -> DataFrame:
    """Report which contracts were added, churned or switched their most-watched category between two months."""
    return compute_monthly_changes(read_archive(spark, data_dir), old_month, new_month)


def most_watched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history of each contract's cumulative most-watched label, with validity dates."""
    return build_label_history(read_archive(spark, data_dir))


def category_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions between most-watched categories from one viewing day to the next."""
    return build_transition_matrix(read_archive(spark, data_dir))
