"""Erase customers from the day-partitioned tables and raw logs, producing an audit with no customer identifiers.

Each store is counted, only the partitions or files with a match are rewritten in place, and the store
is recounted. Contracts are matched after trimming spaces and tabs and uppercasing ASCII letters.
If the contracts to erase are small enough to broadcast, retained rows are rewritten without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtally import storage
from viewtally.functions.categories import first_matching_label
from viewtally.functions.identifiers import ascii_upper
from viewtally.operators.skew import BROADCAST_BYTES, materialize_with_size, salted_join
from viewtally.sinks.day_table import overwrite_day_partitions
from viewtally.sinks.joined_files import JoinedFile, join_files, staging_for
from viewtally.sources.json_lines import has_text, is_json_object, parse_lines
from viewtally.sources.log_folder import LogFolder
from viewtally.sources.replay import to_original_file_name, restore_log_folder
from viewtally.sources.tables import read_table
from viewtally.workspace import (
    ScratchSpace,
    materialize,
    create_output_folder,
    write_table,
)

# The (day partition column, contract column) of each table that holds viewing data.
_DAY_TABLES = {
    "viewing_log": ("log_date", "_source.Contract"),
    "stored_profiles": ("run_day", "contract"),
}

# Regexes for the file extensions Spark treats as compressed, mapped to the codec that writes each format.
_CODEC_BY_SUFFIX = {
    "gz|(?i:gzip)": "gzip",
    "bz2": "bzip2",
    "deflate": "deflate",
    "lz4": "lz4",
    "snappy": "snappy",
    "zst|(?i:zstd)": "org.apache.hadoop.io.compress.ZStandardCodec",
}


def _infer_codec(file: str) -> Column:
    return first_matching_label(
        (
            (F.col(file).rlike(rf"\.({suffix})\z"), codec)
            for suffix, codec in _CODEC_BY_SUFFIX.items()
        ),
        "none",
    )


def _subject_key(contract: str) -> Column:
    return ascii_upper(F.btrim(contract, F.lit(" \t"))).alias("subject")


class _ErasureSubjects:
    """Normalized keys of the contracts to erase. When ``few`` is true, they are broadcast to avoid a shuffle."""

    def __init__(self, contracts_to_erase: DataFrame, scratch: ScratchSpace):
        subjects_df, size_bytes = materialize_with_size(
            contracts_to_erase.select(_subject_key("contract")).distinct(), scratch
        )
        self._marks = subjects_df.withColumn("erase", F.lit(True))
        self.few = size_bytes <= BROADCAST_BYTES

    def matched(
        self, rows: DataFrame, contract: str, spread_by: list[str]
    ) -> DataFrame:
        """Add the normalized join key ``subject`` and the boolean ``erase`` flag."""
        rows = rows.select("*", _subject_key(contract))
        if self.few:
            flagged_df = rows.join(F.broadcast(self._marks), "subject", "left")
        else:
            flagged_df = salted_join(rows, self._marks, ["subject"], spread_by, "left")
        return flagged_df.fillna({"erase": False})


def _erase_and_audit(
    read_flagged: Callable[[], DataFrame],
    unit_column: str,
    rewrite: Callable[[DataFrame, DataFrame], None],
    scratch: ScratchSpace,
) -> DataFrame:
    """Erase the flagged rows from one store, reconcile the row counts and return the audit.

    ``read_flagged`` returns the store's current rows with slice, subject, erase and unreadable columns.
    ``rewrite`` receives the rows to retain and the distinct ``unit_column`` values that have a match.
    """
    flagged_df = read_flagged()
    # Only matched rows are grouped by unit and subject, so this aggregate is far smaller than the store.
    match_keys = (
        F.when(F.col("erase"), F.col(column)).alias(column)
        for column in (unit_column, "subject")
    )
    counts_df = scratch.save(flagged_df.groupBy("slice", "erase", *match_keys).count())
    rows_erased = F.sum(F.when(F.col("erase"), F.col("count"))).alias("rows_erased")
    contracts_erased = F.count_distinct("subject").alias("contracts_erased")
    before_df = counts_df.groupBy("slice").agg(
        rows_erased, contracts_erased, F.sum("count").alias("rows_before")
    )
    rewrite(
        flagged_df.filter("NOT erase"),
        counts_df.filter("erase").select(unit_column).distinct(),
    )
    count_exprs = F.count("*").alias("rows_kept"), F.count_if("unreadable").alias(
        "rows_unreadable"
    )
    after_df = (
        read_flagged()
        .groupBy("slice")
        .agg(*count_exprs, F.count_if("erase").alias("rows_left"))
    )
    failure_condition = "rows_left > 0 OR rows_erased + rows_kept <> rows_before"
    audit, failed_count = scratch.save_counting(
        before_df.join(after_df, "slice", "full").fillna(0), failure_condition
    )
    if failed_count:
        raise RuntimeError(
            f"{failed_count} slices still hold rows that were to be erased, or have lost or gained others"
        )
    return materialize(audit.drop("rows_before", "rows_left"))


def erase_from_day_table(
    path: str,
    schema: StructType,
    day: str,
    contract: str,
    contracts_to_erase: DataFrame,
) -> DataFrame:
    """Delete rows whose ``contract`` is in ``contracts_to_erase`` from a Parquet table partitioned by ``day``."""
    spark = contracts_to_erase.sparkSession

    def read_flagged() -> DataFrame:
        rows = subjects.matched(
            spark.read.schema(schema).parquet(storage.literal(path)),
            contract,
            schema.names,
        )
        return rows.withColumns(
            {"slice": F.col(day).cast("string"), "unreadable": F.lit(False)}
        )

    def rewrite_partitions(retained_df: DataFrame, affected_df: DataFrame) -> None:
        # Partitions are replaced only after all their new files are written, so they stay readable during the write.
        if days := [row[day] for row in affected_df.collect()]:
            replacement_df = retained_df.filter(F.col(day).isin(days)).select(
                *schema.names
            )
            overwrite_day_partitions(
                replacement_df, path, day, days, rebalance=not subjects.few
            )

    with ScratchSpace(spark) as scratch:
        subjects = _ErasureSubjects(contracts_to_erase, scratch)
        return _erase_and_audit(read_flagged, day, rewrite_partitions, scratch)


def _flatten_block_parts(spark: SparkSession, folder: str) -> None:
    """Move each block directory's single part file up into ``folder``, numbered by the block's byte offset."""
    destination_by_source = {
        storage.join(folder, f"{block}/{part}"): storage.join(
            folder, block.replace("block=", "part-")
        )
        for block in storage.list_names(spark, folder)
        for part in storage.get_part_file_sizes(spark, storage.join(folder, block))
    }
    storage.move(spark, destination_by_source)


def erase_from_logs(folder: LogFolder, contracts_to_erase: DataFrame) -> DataFrame:
    """Delete the given contracts' records from every file in a folder, preserving other lines' text and order.

    Incomplete uploads and other files that Spark would skip by name are included. Each file with a match
    is rewritten in parallel and then replaced as a whole, keeping its name and compression codec.
    Writing Zstandard requires Hadoop's native library; without it the erasure fails and no file is replaced.
    """
    spark = folder.spark

    def read_flagged() -> DataFrame:
        lines = subjects.matched(
            parse_lines(folder.placed_lines()), "contract", ["file", "place"]
        )
        is_unreadable = has_text() & ~F.col("is_record") & ~is_json_object()
        return lines.withColumns(
            {"slice": F.col("file_name"), "unreadable": is_unreadable}
        )

    def rewrite_files(retained_df: DataFrame, affected_df: DataFrame) -> None:
        files_df = scratch.save(
            affected_df.withColumns(
                {"copy": F.monotonically_increasing_id(), "codec": _infer_codec("file")}
            )
        )
        retained_df = retained_df.join(F.broadcast(files_df), "file")
        file_rows = files_df.collect()
        with staging_for(spark, folder.path) as staging:
            for codec in {row.codec for row in file_rows}:
                codec_df = retained_df.filter(F.col("codec") == codec)
                codec_df = codec_df.selectExpr(
                    "copy",
                    "place.file_block_start AS block",
                    "place.number",
                    "line_text",
                )
                # Each block is read by one task, so it stays in one partition unless the join shuffled its lines.
                blocks_df = (
                    codec_df if subjects.few else codec_df.repartition("copy", "block")
                )
                writer = (
                    blocks_df.sortWithinPartitions("copy", "block", "number")
                    .drop("number")
                    .write
                )
                writer.partitionBy("copy", "block").option("maxRecordsPerFile", 0).text(
                    staging.path(codec), codec
                )
            output_files = [
                JoinedFile(unquote(file), staging.path(f"{codec}/copy={copy_id}"))
                for file, copy_id, codec in file_rows
            ]
            for file in output_files:
                _flatten_block_parts(spark, file.parts)
            join_files(spark, output_files)

    with ScratchSpace(spark) as scratch:
        subjects = _ErasureSubjects(contracts_to_erase, scratch)
        return _erase_and_audit(read_flagged, "file", rewrite_files, scratch)


def _validate_audit(audit: DataFrame, store_name: str, rows: DataFrame) -> DataFrame:
    """Check that the audit accounts for every source row, and return it with a ``store`` column."""
    audited_count = (
        audit.agg(F.sum(F.col("rows_erased") + F.col("rows_kept"))).first()[0] or 0
    )
    expected_count = rows.count()
    if audited_count != expected_count:
        raise RuntimeError(
            f"the audit of {store_name} covers {audited_count} of its {expected_count} rows"
        )
    return audit.select(F.lit(store_name).alias("store"), "*")


def erase_cancelled_contracts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Copy the archive, stored profiles and logs, erase cancelled contracts from the copies, and return the audit."""
    path = path or create_output_folder(spark, "erasure")
    cancelled_df = read_table(spark, data_dir, "contract_outcomes").filter(
        F.col("cancelled") == 1
    )
    lines = read_table(spark, data_dir, "log_lines")
    store_audit = erase_from_logs(
        restore_log_folder(lines, storage.join(path, "log_lines"), "line_id"),
        cancelled_df,
    )
    audit = _validate_audit(
        store_audit.withColumn("slice", to_original_file_name(F.col("slice"))),
        "log_lines",
        lines,
    )
    for store_name, (day, contract) in _DAY_TABLES.items():
        rows = read_table(spark, data_dir, store_name)
        copy_df = overwrite_day_partitions(rows, storage.join(path, store_name), day)
        store_audit = erase_from_day_table(
            storage.join(path, store_name), copy_df.schema, day, contract, cancelled_df
        )
        audit = audit.union(_validate_audit(store_audit, store_name, rows))
    return write_table(audit, storage.join(path, "audit"))
