"""Detect contract spelling variants left in the published profile, and build a cleaned profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import is_mapped
from viewtally.functions.durations import plausible_duration, total_duration
from viewtally.functions.identifiers import (
    canonical_contract,
    is_valid_contract,
    normalize_app_name,
)
from viewtally.operators.profiles import build_profiles, drop_null_contracts
from viewtally.operators.skew import with_group_totals
from viewtally.plans.archive import keep_latest_versions
from viewtally.sources.tables import read_archive
from viewtally.workspace import materialize, self_contained


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Return the less common spellings of each contract, with their record counts and total duration.

    The main spelling is the one with the most records. Ties go to the smallest value.
    """
    spellings = materialize(
        drop_null_contracts(records)
        .groupBy("contract")
        .agg(F.count("*").alias("records"), total_duration().alias("total_duration"))
        .withColumn("canonical", canonical_contract())
    )
    main_spelling_agg = {
        "main": ("min", F.struct((-F.col("records")).alias("rank"), "contract"))
    }
    matched = with_group_totals(
        spellings, ["canonical"], ["contract"], main_spelling_agg
    )
    return matched.filter(F.col("contract") != F.col("main.contract")).select(
        "contract",
        F.col("main.contract").alias("main_contract"),
        "records",
        "total_duration",
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Deduplicate and normalize records for analysis.

    Keeps the latest version of each record, normalizes contracts and unmapped app codes, drops
    placeholder contracts, and sets durations that are impossible for a single day to null.
    """
    normalized = keep_latest_versions(records).withColumns(
        {
            "contract": canonical_contract(),
            "app_name": F.when(is_mapped(), F.col("app_name")).otherwise(
                normalize_app_name()
            ),
            "duration": plausible_duration(),
        }
    )
    return normalized.filter(is_valid_contract(F.col("contract")))


@self_contained
def contract_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report padded, lowercase or full-width spellings that split one contract into several profiles."""
    return find_spelling_variants(read_archive(spark, data_dir))


def cleaned_contract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile without duplicates, misspellings, placeholder contracts or impossible durations."""
    return build_profiles(clean_records(read_archive(spark, data_dir).drop("log_date")))
