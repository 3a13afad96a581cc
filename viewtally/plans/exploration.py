"""Exploratory profiles: integer seconds per category, with unmapped time in its own column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import is_mapped
from viewtally.functions.durations import parse_integer_duration
from viewtally.operators.profiles import category_sums, drop_null_contracts, with_labels
from viewtally.sources.json_lines import parse_records
from viewtally.sources.log_folder import LogSelection, daily_file_names
from viewtally.sources.replay import restored_logs
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD, Taxonomy
from viewtally.workspace import materialize

DEFAULT_DAY = "20220401"


def build_exploratory_profiles(
    records: DataFrame, taxonomy: Taxonomy = STANDARD
) -> DataFrame:
    """Build profiles that preserve the duration's data type and include an ``unmapped`` column.

    Here total_devices counts all of a contract's records. Unmapped time does not affect either label,
    and categories with no records are filled with zeros.
    """
    duration = F.col("duration")
    totals_df = (
        drop_null_contracts(records)
        .groupBy("contract")
        .agg(
            *category_sums(duration, taxonomy),
            F.sum(F.when(~is_mapped(taxonomy), duration)).alias("unmapped"),
            F.count("*").alias("total_devices"),
        )
    )
    return with_labels(totals_df.fillna(0), taxonomy)


def explore_files(selection: LogSelection, taxonomy: Taxonomy = STANDARD) -> DataFrame:
    """Build exploratory profiles from log files using schema inference. Only integer durations are summed."""
    records = parse_records(selection.lines(), selection.infer_record_schema())
    return build_exploratory_profiles(
        records.withColumn("duration", parse_integer_duration(F.col("duration_text"))),
        taxonomy,
    )


def one_day_exploratory_profile(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Build exploratory profiles from a single daily file."""
    file_names = daily_file_names(day, day)
    with restored_logs(spark, data_dir, file_names) as folder:
        return materialize(explore_files(folder.select(file_names)))


def contract_profile_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build exploratory profiles from the full archive."""
    return build_exploratory_profiles(read_archive(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, num_rows: int = 20) -> DataFrame:
    """Return the archive's first ``num_rows`` exploratory profiles, ordered by contract."""
    return (
        contract_profile_exploratory(spark, data_dir)
        .orderBy("contract")
        .limit(num_rows)
    )
