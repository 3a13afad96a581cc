"""Quality checks on raw log lines: quarantine, daily health report, non-daily files and schema drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally import storage
from viewtally.functions.categories import first_matching_label, is_mapped
from viewtally.functions.days import parse_file_date
from viewtally.functions.durations import parse_finite_duration
from viewtally.functions.evaluation import prevent_reevaluation
from viewtally.sources.json_lines import (
    TYPED_RECORD_COLUMNS,
    has_text,
    drop_blank_lines,
    parse_lines,
    explode_source_fields,
    parse_typed_lines,
)
from viewtally.sources.log_folder import daily_file_name
from viewtally.sources.tables import read_lines
from viewtally.workspace import cached, create_output_folder, write_table


def _filter_daily_files(per_file: DataFrame) -> DataFrame:
    """Keep only daily files and replace file_name with log_date. Cheaper after aggregation than per line."""
    with_date = per_file.withColumn(
        "log_date", prevent_reevaluation(parse_file_date(F.col("file_name")))
    )
    return with_date.dropna(subset=["log_date"]).drop("file_name")


def _line_hash() -> Column:
    """Return the line's SHA-256 digest, so comparisons shuffle 32 bytes regardless of line length."""
    return F.unhex(F.sha2("line_text", 256))


def write_accepted_and_quarantined(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Split non-blank lines into new accepted and quarantine tables, and return the quarantine table.

    Each line is parsed once. Valid lines are written as typed records. Invalid lines keep their raw
    text and are labeled with the first matching rejection reason.
    """
    duration = F.col("duration")
    duration_defect = first_matching_label(
        [
            (F.col("duration_text").isNotNull() & duration.isNull(), "bad_duration"),
            (duration < 0, "negative_duration"),
        ]
    )
    with_reason = parse_typed_lines(lines).withColumn(
        "reason", F.coalesce("defect", duration_defect)
    )
    is_invalid = F.col("reason").isNotNull()
    invalid_text = F.when(is_invalid, F.col("line_text")).alias("line_text")
    with cached(
        with_reason.select(
            "line_id", "file_name", "reason", invalid_text, *TYPED_RECORD_COLUMNS
        )
    ) as checked:
        checked.filter(~is_invalid).drop("reason", "line_text").write.parquet(
            accepted_path
        )
        return write_table(
            checked.filter(is_invalid).select(
                "line_id", "file_name", "reason", "line_text"
            ),
            quarantine_path,
        )


def compute_daily_health(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return file presence and line quality metrics for each day in the inclusive date range."""
    parsed = parse_lines(
        lines.filter(
            F.col("file_name").between(
                daily_file_name(start_date), daily_file_name(end_date)
            )
        )
    )
    flagged = parsed.withColumns(
        {
            "has_text": has_text(),
            "seconds": parse_finite_duration(F.col("duration_text")),
        }
    )
    is_non_blank = F.col("has_text")
    is_record = F.col("is_record")
    seconds = F.col("seconds")
    digest = F.when(is_non_blank, _line_hash())
    health = flagged.groupBy("file_name").agg(
        F.lit(True).alias("file_present"),
        F.count_if(is_non_blank).alias("line_count"),
        (F.count_if(is_non_blank) - F.count_distinct(digest)).alias("repeated_lines"),
        F.count_if(is_non_blank & ~is_record).alias("unreadable"),
        F.count_if(is_record & F.isnull("contract")).alias("no_contract"),
        F.count_if(is_record & F.isnull("mac")).alias("no_mac"),
        F.count_if(is_record & ~is_mapped()).alias("unmapped_app"),
        F.count_if(is_record & seconds.isNull()).alias("bad_duration"),
        F.count_if(seconds < 0).alias("negative_duration"),
    )
    offsets = lines.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    calendar = offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("log_date")
    )
    return (
        calendar.join(_filter_daily_files(health), "log_date", "left")
        .fillna(0)
        .fillna(False)
    )


def compute_non_daily_file_overlap(lines: DataFrame) -> DataFrame:
    """Count how many non-blank lines of each non-daily file also appear in a daily file."""
    # Daily files are grouped under a null name, so a line has at most one row per non-daily file, plus one.
    non_daily_name = F.when(
        parse_file_date(F.col("file_name")).isNull(), F.col("file_name")
    )
    line_counts = (
        drop_blank_lines(lines)
        .groupBy(non_daily_name.alias("file_name"), _line_hash().alias("digest"))
        .count()
    )
    is_known = F.bool_or(F.isnull("file_name")).over(Window.partitionBy("digest"))
    known_count = F.sum(F.when(F.col("is_known"), F.col("count")).otherwise(0))
    return (
        line_counts.withColumn("is_known", is_known)
        .dropna(subset=["file_name"])
        .groupBy("file_name")
        .agg(F.sum("count").alias("line_count"), known_count.alias("known_lines"))
        .withColumn("new_lines", F.col("line_count") - F.col("known_lines"))
    )


def _json_type(value: Column) -> Column:
    """Return the JSON type name of a variant. All of Spark's numeric types map to "number"."""
    type_names = {
        "STRING": "string",
        "OBJECT": "object",
        "ARRAY": "array",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def build_field_history(lines: DataFrame) -> DataFrame:
    """Return each field name and JSON type in the daily files, with counts and first and last dates seen."""
    fields = explode_source_fields(lines.select("file_name", "line_text"))
    per_file = fields.groupBy(
        "field_name", _json_type(F.col("value")).alias("json_type"), "file_name"
    ).count()
    return (
        _filter_daily_files(per_file)
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("file_count"),
            F.min("log_date").alias("first_day"),
            F.max("log_date").alias("last_day"),
        )
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that a profile would drop or miscount, and return each with its reason."""
    output_dir = output_dir or create_output_folder(spark, "checked-lines")
    paths = storage.join(output_dir, "accepted"), storage.join(output_dir, "quarantine")
    return write_accepted_and_quarantined(read_lines(spark, data_dir), *paths).drop(
        "line_text"
    )


def log_quality_by_day(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 4, 1),
    end_date: date = date(2022, 5, 5),
) -> DataFrame:
    """Build the daily health report for the input folder."""
    return compute_daily_health(read_lines(spark, data_dir), start_date, end_date)


def stray_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether files skipped by date range reads, such as retries, have lines the daily files lack."""
    return compute_non_daily_file_overlap(read_lines(spark, data_dir))


def source_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: when each source field first appeared or changed type."""
    return build_field_history(read_lines(spark, data_dir))
