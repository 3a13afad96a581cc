"""Measure whether a new app adds to or cannibalizes viewing by matching each adopter to a similar non-adopter."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import storage
from viewtally.functions.durations import SECONDS_PER_DAY
from viewtally.functions.identifiers import is_valid_contract
from viewtally.operators.matching import nearest_join
from viewtally.sources.tables import read_archive
from viewtally.workspace import (
    materialize,
    create_output_folder,
    self_contained,
    write_table,
)

log = logging.getLogger(__name__)

PERIOD_DAYS = 28


def _filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(
        F.col("duration").between(1, SECONDS_PER_DAY)
        & is_valid_contract(F.col("contract"))
    )


def launch_day(records: DataFrame, app: str) -> date | None:
    """Return the first date on which the app has a record with a valid contract and duration."""
    return (
        _filter_valid_records(records)
        .filter(F.col("app_name") == app)
        .agg(F.min("log_date"))
        .first()[0]
    )


def aggregate_pre_post_viewing(
    records: DataFrame, app: str, launch_date: date | None, days: int = PERIOD_DAYS
) -> DataFrame:
    """Sum viewing seconds for contracts active both in the ``days`` before launch and in the ``days`` starting on it."""
    if not 1 <= days <= 64:
        raise ValueError("a period has from 1 to 64 days")
    offset = F.datediff("log_date", F.lit(launch_date).cast("date"))
    is_app = F.col("app_name").eqNullSafe(app)
    is_pre_launch = offset < 0

    def sum_duration_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("duration")).otherwise(0))

    day_bit = F.when(
        is_pre_launch,
        F.call_function("shiftleft", F.lit(1).cast("long"), offset + days),
    )
    by_contract = (
        _filter_valid_records(records)
        .filter(offset.between(-days, days - 1))
        .groupBy("contract")
    )
    return by_contract.agg(
        F.bit_count(F.bit_or(day_bit)).alias("active_days"),
        sum_duration_if(is_app & ~is_pre_launch).alias("app_seconds"),
        sum_duration_if(~is_app & is_pre_launch).alias("other_before"),
        sum_duration_if(~is_app & ~is_pre_launch).alias("other_after"),
    ).filter("active_days > 0 AND app_seconds + other_after > 0")


def match_adopters_to_controls(viewing: DataFrame) -> DataFrame:
    """Match each adopter to a ``control`` and compute ``effect``, the difference-in-differences in other-app viewing.

    The control is the non-adopter with the same number of active days and the nearest pre-launch other-app viewing.
    Ties go to the lowest contract ID. Matching is with replacement, and the control is null if there is no match.
    """
    adopters = viewing.filter("app_seconds > 0")
    controls = viewing.filter("app_seconds = 0")
    return nearest_join(
        adopters, controls, ["active_days"], "other_before", spread_by=["contract"]
    ).selectExpr(
        *viewing.columns,
        "match.contract AS control",
        "match.other_before AS control_before",
        "match.other_after AS control_after",
        "(other_after - other_before) - (match.other_after - match.other_before) AS effect",
    )


def summarize_launch(pairs: DataFrame, launch_date: date | None) -> DataFrame:
    """Return one row with matched and unmatched adopter counts, plus mean app time and effect for matched adopters."""
    return pairs.agg(
        F.lit(launch_date).cast("date").alias("launch_day"),
        F.count("control").alias("matched"),
        F.count_if(F.isnull("control")).alias("unmatched"),
        F.avg(F.when(F.isnotnull("control"), F.col("app_seconds"))).alias(
            "mean_app_seconds"
        ),
        F.avg("effect").alias("mean_effect"),
    )


@self_contained
def app_launch_impact(
    spark: SparkSession, data_dir: str, app: str = "SHORTS", path: str | None = None
) -> DataFrame:
    """Match each adopter of a new app to a similar non-adopter to estimate how much other viewing it cannibalized."""
    records = read_archive(spark, data_dir)
    path = path or create_output_folder(spark, "launch")
    launch_date = launch_day(records, app)
    viewing = materialize(aggregate_pre_post_viewing(records, app, launch_date))
    pairs = write_table(
        match_adopters_to_controls(viewing), storage.join(path, "pairs")
    )
    summary = write_table(
        summarize_launch(pairs, launch_date), storage.join(path, "summary")
    ).first()
    log.info(
        "launch on %s: %d adopters matched and %d not; on average %s s in the app, effect %s s",
        *summary,
    )
    return pairs
