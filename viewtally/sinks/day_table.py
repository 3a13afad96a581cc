"""Parquet tables partitioned by day, so that each day can be read or overwritten independently."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally import storage
from viewtally.workspace import read_with_schema_of


def overwrite_day_partitions(
    df: DataFrame,
    path: str,
    day_column: str = "log_date",
    days: Iterable[date] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite the day partitions present in ``df``, keep all others, and return the full table.

    Partitions listed in ``days`` that have no rows in ``df`` are truncated. Rebalancing produces
    reasonably sized files and splits skewed days across several tasks; disable it if ``df`` is
    already partitioned by day.
    """
    spark = df.sparkSession
    storage.make_folder(spark, path)
    existing_names = set(storage.list_names(spark, path))
    reload_paths = [
        storage.join(path, name)
        for name in existing_names.intersection(f"{day_column}={day}" for day in days)
    ]
    files_before = {
        partition: storage.list_names(spark, partition) for partition in reload_paths
    }

    output_df = df.hint("rebalance", day_column) if rebalance else df
    writer = output_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        day_column
    )
    writer.parquet(str(path), mode="overwrite")

    # Every write generates new file names, so a partition with an unchanged listing received no rows.
    for partition, files in files_before.items():
        if files == storage.list_names(spark, partition):
            df.drop(day_column).filter(F.lit(False)).write.parquet(
                partition, mode="overwrite"
            )
    return read_with_schema_of(df, path)
