"""Attribute records without a valid contract to the contract that last used their device."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally import storage
from viewtally.functions.categories import first_matching_label
from viewtally.functions.durations import total_duration
from viewtally.functions.identifiers import (
    canonical_mac,
    is_valid_contract,
    is_valid_mac,
)
from viewtally.operators.skew import salted_join
from viewtally.sources.tables import read_archive
from viewtally.workspace import create_output_folder, write_table

log = logging.getLogger(__name__)

OWNED = "owned"


def _build_ownership_lookup(records: DataFrame) -> DataFrame:
    """For each device and day with orphans, return the latest known owner as of that day and when it was seen.

    Records are aggregated first, so the window runs over one row per device and day.
    """
    owner = F.when(~F.col("is_orphan"), F.col("contract"))
    device_days = (
        records.filter(F.col("device").isNotNull())
        .groupBy("device", "log_date")
        .agg(
            F.min(owner).alias("owner"),
            F.max(owner).alias("last_owner"),
            F.bool_or("is_orphan").alias("has_orphans"),
        )
    )
    ownership = F.struct(
        F.col("log_date").alias("evidence_day"),
        "owner",
        F.expr("owner <> last_owner AS is_shared"),
    )
    latest = F.max(F.when(F.col("owner").isNotNull(), ownership)).over(
        Window.partitionBy("device").orderBy("log_date")
    )
    return (
        device_days.withColumn("latest", latest)
        .filter("has_orphans")
        .select("device", "log_date", "latest.*")
    )


def attribute_orphans(records: DataFrame) -> DataFrame:
    """Return each record once, with ``logged_contract``, resolved ``contract``, ``evidence_day`` and ``status``.

    An orphan is a record whose contract is null, empty or the placeholder. It is recovered if its
    device had exactly one contract on the latest day with owned records, on or before the orphan's
    log date. Otherwise its contract is null and its status gives the reason: no_device, unseen or
    ambiguous.
    """
    flagged = records.withColumns(
        {
            "device": F.when(is_valid_mac(canonical_mac()), canonical_mac()),
            "is_orphan": ~F.coalesce(
                is_valid_contract(F.col("contract")), F.lit(False)
            ),
            "logged_contract": F.col("contract"),
        }
    )
    orphans = salted_join(
        flagged.filter("is_orphan"),
        _build_ownership_lookup(flagged),
        ["device", "log_date"],
        records.columns,
        "left",
    )
    failure_reasons = [
        (F.col("device").isNull(), "no_device"),
        (F.col("evidence_day").isNull(), "unseen"),
        (F.col("is_shared"), "ambiguous"),
    ]
    attributed = orphans.withColumns(
        {
            "status": first_matching_label(failure_reasons, "recovered"),
            "contract": F.when(~F.col("is_shared"), F.col("owner")),
        }
    )
    owned = flagged.filter("NOT is_orphan").withColumn("status", F.lit(OWNED))
    combined = attributed.unionByName(owned, allowMissingColumns=True)
    return combined.select(
        *records.columns, "logged_contract", "evidence_day", "status"
    )


def orphan_record_attribution(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the archive with orphans attributed and a summary per status, then return the orphan records."""
    path = path or create_output_folder(spark, "attribution")
    corrected = write_table(
        attribute_orphans(read_archive(spark, data_dir)),
        storage.join(path, "records"),
        "status",
    )
    totals = corrected.groupBy("status").agg(
        F.count("*").alias("records"), total_duration().alias("total_duration")
    )
    for row in write_table(totals, storage.join(path, "summary")).collect():
        log.info("%s: %d records, %.0f seconds", *row)
    source_cols = [
        "record_id",
        "log_date",
        "logged_contract",
        "mac",
        "app_name",
        "duration",
    ]
    return corrected.filter(F.col("status") != OWNED).select(
        *source_cols, "evidence_day", "status", "contract"
    )
