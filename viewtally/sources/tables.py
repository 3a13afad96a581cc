"""Readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally import storage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        storage.literal(storage.join(data_dir, f"{name}.parquet"))
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log_lines table with enough parallelism for parsing.

    Lines are compact on disk but slow to parse, so the table is repartitioned if it has fewer than
    half as many partitions as there are cores. A large table keeps its partitioning.
    """
    lines_df = read_table(spark, data_dir, "log_lines")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        lines_df.repartition(num_cores, "line_id")
        if lines_df.rdd.getNumPartitions() < num_cores / 2
        else lines_df
    )


def flatten_envelopes(envelopes_df: DataFrame) -> DataFrame:
    """Flatten archive rows into viewing records. If ``_source`` is missing, its four fields are null."""
    return envelopes_df.selectExpr(
        "_id AS record_id",
        "log_date",
        "received_at",
        "_source.Contract AS contract",
        "_source.Mac AS mac",
        "_source.AppName AS app_name",
        "_source.TotalDuration AS duration",
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed archive as flattened viewing records."""
    return flatten_envelopes(read_table(spark, data_dir, "viewing_log"))
