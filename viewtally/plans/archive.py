"""Contract profiles and totals computed directly from the parsed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import watched_labels
from viewtally.operators import steps
from viewtally.operators.profiles import build_profiles, compute_contract_totals
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD, Taxonomy


def build_taste_lists(records: DataFrame, taxonomy: Taxonomy = STANDARD) -> DataFrame:
    """List every category each contract watches, unlike the taste label, which names only one."""
    totals_df = compute_contract_totals(records, taxonomy=taxonomy).withColumn(
        "labels", watched_labels(taxonomy)
    )
    label_count = F.size("labels")
    taste_list = F.when(label_count > 0, F.array_join("labels", ", ")).otherwise(
        taxonomy.fallback
    )
    return totals_df.select(
        "contract",
        taste_list.alias("taste_list"),
        label_count.alias("categories_watched"),
    )


def keep_latest_versions(records: DataFrame) -> DataFrame:
    """Deduplicate by record_id, keeping the latest received row. Rows with a null record_id are all kept.

    Ties are broken by the greatest column values, so the result is deterministic. Using an aggregate
    lets Spark combine duplicates map-side, before the shuffle.
    """
    order_columns = ["received_at", "duration", "contract", "app_name", "mac"]
    version = F.struct(
        *order_columns,
        *(
            column
            for column in records.columns
            if column not in [*order_columns, "record_id"]
        ),
    )
    has_id = F.col("record_id").isNotNull()
    latest_df = (
        records.filter(has_id).groupBy("record_id").agg(F.max(version).alias("version"))
    )
    return records.filter(~has_id).unionByName(
        latest_df.select("record_id", "version.*")
    )


def archive_contract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per contract from the full archive."""
    return build_profiles(read_archive(spark, data_dir))


def profile_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return the first ``num_rows`` profiles, ordered by contract so the preview is deterministic."""
    return archive_contract_profile(spark, data_dir).orderBy("contract").limit(num_rows)


def deduplicated_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles using only the latest version of each delivered record."""
    return build_profiles(
        keep_latest_versions(read_archive(spark, data_dir).drop("log_date"))
    )


def contract_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record count and duration per contract and category, including unmapped apps and null contracts."""
    return steps.sum_by_category(
        steps.select_viewing_time(steps.with_category(read_archive(spark, data_dir)))
    )


def contract_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records, records with a device, and distinct devices per contract."""
    return steps.count_devices(read_archive(spark, data_dir))


def contract_taste_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all watched categories for each contract in the archive."""
    return build_taste_lists(read_archive(spark, data_dir))
