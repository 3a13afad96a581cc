"""Find lookalike contracts by the cosine similarity of their viewing time per app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import app_in, is_mapped
from viewtally.operators.neighbours import find_nearest_neighbours
from viewtally.operators.profiles import drop_null_contracts
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD


def build_app_vectors(records: DataFrame) -> DataFrame:
    """Return an L2-normalized ``vector`` of positive durations per mapped app for each contract (``id``) with any."""
    watched = drop_null_contracts(records).filter(is_mapped() & (F.col("duration") > 0))
    seconds = F.col("duration").cast("double")
    seconds_per_app = F.array(
        *(
            F.sum(F.when(app_in((code,)), seconds).otherwise(0.0))
            for code in STANDARD.codes
        )
    )
    totals = watched.groupBy(F.col("contract").alias("id")).agg(
        seconds_per_app.alias("seconds")
    )
    with_norm = totals.selectExpr(
        "*", "sqrt(aggregate(seconds, 0D, (total, x) -> total + x * x)) AS length"
    )
    return with_norm.selectExpr("id", "transform(seconds, x -> x / length) AS vector")


def lookalike_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five lookalikes per contract, each within 0.01 of the best possible cosine similarity for its rank."""
    neighbours = find_nearest_neighbours(
        build_app_vectors(read_archive(spark, data_dir)), dimensions=len(STANDARD.codes)
    )
    return neighbours.toDF("contract", "place", "lookalike", "similarity")
