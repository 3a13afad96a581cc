"""Merge, relabel, deduplicate and upsert the stored profiles appended by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.days import month_received
from viewtally.operators.profiles import (
    compute_contract_totals,
    merge_profiles,
    profile_schema,
    with_labels,
)
from viewtally.sinks.batch_table import KeyedTable
from viewtally.sources.tables import read_archive, read_table
from viewtally.taxonomy import STANDARD
from viewtally.workspace import (
    materialize,
    create_output_folder,
    write_table,
    self_contained,
)


def deduplicate_with_counts(stored_df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences in ``copies``, summing any counts from an earlier repair."""
    occurrence_count = (
        F.sum("copies") if "copies" in stored_df.columns else F.count("*")
    )
    return stored_df.groupBy(*stored_df.drop("copies").columns).agg(
        occurrence_count.alias("copies")
    )


def profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of current profiles, keyed by contract."""
    return KeyedTable(spark, path, profile_schema(), keys=["contract"])


def upsert_profiles(table: KeyedTable, partials_df: DataFrame, batch_id: str) -> None:
    """Idempotently upsert a batch of measures: merge and relabel existing contracts, and insert new ones."""
    if table.has(batch_id):
        return
    incoming_df = partials_df.select("contract", *STANDARD.measures)
    existing_df = table.rows_of(incoming_df).select(*incoming_df.columns)
    table.upsert(merge_profiles(existing_df.unionByName(incoming_df)), batch_id)


def build_monthly_batches(records: DataFrame) -> list[tuple[str, DataFrame]]:
    """Return a (batch ID, contract totals) pair for each month in which records were received, using one scan.

    A table applies each batch ID only once, so upsert only completed months.
    """
    totals_df = materialize(
        compute_contract_totals(records, per=[month_received().alias("month")]),
        partition_by="month",
    )
    months = sorted(row.month for row in totals_df.select("month").distinct().collect())
    return [
        (f"received {month:%Y-%m}", totals_df.filter(F.col("month") == month))
        for month in months
    ]


def merge_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each contract's stored rows into one profile and recompute its labels."""
    return merge_profiles(read_table(spark, data_dir, "stored_profiles"))


def relabel_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute both labels for each stored row. Missing totals are ignored rather than treated as 0."""
    labeled_df = with_labels(read_table(spark, data_dir, "stored_profiles"))
    return labeled_df.select("contract", "run_day", "most_watched", "customer_taste")


def stored_run_repair(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Remove duplicates caused by repeated loads, write the result as a new table, and return it."""
    deduplicated_df = deduplicate_with_counts(
        read_table(spark, data_dir, "stored_profiles")
    )
    return write_table(
        deduplicated_df, path or create_output_folder(spark, "repaired-profiles")
    )


@self_contained
def profile_table_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Seed a profile table from the stored profiles, then upsert the archive in batches by month received.

    The last batch is replayed to simulate a retry after a lost acknowledgement; it is applied only once.
    """
    table = profile_table(spark, path or create_output_folder(spark, "profile-table"))
    upsert_profiles(
        table, read_table(spark, data_dir, "stored_profiles"), "stored profiles"
    )
    batches = build_monthly_batches(read_archive(spark, data_dir))
    for batch_id, totals_df in batches + batches[-1:]:
        upsert_profiles(table, totals_df, batch_id)
    return table.read()
