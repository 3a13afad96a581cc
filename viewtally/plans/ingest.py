"""Ingest daily JSON files into a typed Parquet table so downstream jobs do not have to parse them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.sinks.day_table import overwrite_day_partitions
from viewtally.sources.json_lines import TYPED_RECORD_COLUMNS, parse_typed_lines
from viewtally.sources.log_folder import LogSelection, day_of_file
from viewtally.sources.replay import restored_logs
from viewtally.workspace import create_output_folder


def load_daily_files(selection: LogSelection, path: str) -> DataFrame:
    """Load the selected daily files, overwriting only their day partitions, and return the table.

    The input is already split into one file per day, so no shuffle is needed.
    """
    day_by_file = {name: day_of_file(name) for name in selection.found}
    if undated_files := [name for name, day in day_by_file.items() if day is None]:
        raise ValueError(f"only daily files can be loaded, not {undated_files}")
    lines = LogSelection(selection.folder, tuple(day_by_file)).lines()
    records = parse_typed_lines(lines).filter("is_record").select(*TYPED_RECORD_COLUMNS)
    return overwrite_day_partitions(
        records, path, days=day_by_file.values(), rebalance=False
    )


def ingest_logs_to_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load all daily files into a table of categorized records, partitioned by day, and return it."""
    with restored_logs(spark, data_dir) as folder:
        return load_daily_files(
            folder.select_daily(), path or create_output_folder(spark, "records")
        )
