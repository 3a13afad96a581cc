"""Select logs from the input folder by date range or by name, and read their lines.

A log is either a JSON Lines file or a folder of the same name containing part files, which is how
a cluster writes a day that is too large for one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtally import storage
from viewtally.functions.days import parse_file_date
from viewtally.sources.all_files import read_all_lines
from viewtally.sources.json_lines import RECORD_SCHEMA, drop_blank_lines

_DAILY_FILE_GLOB = "[0-9]" * 8 + ".json"


def parse_day(text: str) -> date:
    """Parse a yyyyMMdd string, raising ValueError if it is not a valid date."""
    if match := re.fullmatch(r"([0-9]{4})([0-9]{2})([0-9]{2})", text.strip()):
        with suppress(ValueError):
            return date(*map(int, match.groups()))
    raise ValueError(f"not a date in the form yyyyMMdd: {text!r}")


def day_of_file(name: str) -> date | None:
    """Return the date in a daily file name, or None for any other name."""
    match = re.fullmatch(r"([0-9]{8})\.json", name)
    try:
        return parse_day(match[1]) if match else None
    except ValueError:
        return None


def daily_file_name(day: date) -> str:
    return f"{day.isoformat().replace('-', '')}.json"


def daily_file_names(start: str, end: str) -> list[str]:
    """Return the file name for each day from start to end, inclusive."""
    first, last = parse_day(start), parse_day(end)
    if last < first:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    return [
        daily_file_name(first + timedelta(offset))
        for offset in range((last - first).days + 1)
    ]


def parse_file_list(file_list: str) -> list[str]:
    """Split a comma-separated list into trimmed names, dropping blanks and keeping duplicates."""
    return list(filter(None, map(str.strip, file_list.split(","))))


class LogFolder:
    """A folder of viewing logs on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        if not storage.is_folder(spark, path):
            raise ValueError(f"the log folder does not exist: {path}")
        self.spark = spark
        self.path = str(path)

    def names(self) -> list[str]:
        return storage.list_names(self.spark, self.path)

    def select(self, names: Iterable[str]) -> LogSelection:
        """Select logs by name, listing the folder only once."""
        existing = set(self.names())
        requested = list(names)
        return LogSelection(
            self,
            found=tuple(name for name in requested if name in existing),
            missing=tuple(name for name in requested if name not in existing),
        )

    def select_days(
        self, start: str | None = None, end: str | None = None
    ) -> LogSelection:
        """Select every day from start to end. An omitted bound defaults to the folder's first or last day."""
        if start is None or end is None:
            existing_days = (
                name.removesuffix(".json") for name in self.select_daily().found
            )
            days = [
                *existing_days,
                *(bound.strip() for bound in (start, end) if bound is not None),
            ]
            if not days:
                return LogSelection(self, ())
            start, end = (min(days) if start is None else start), (
                max(days) if end is None else end
            )
        return self.select(daily_file_names(start, end))

    def select_listed(self, file_list: str) -> LogSelection:
        return self.select(parse_file_list(file_list))

    def select_daily(self) -> LogSelection:
        """Select all daily files, excluding retries, incomplete uploads and invalid dates."""
        return LogSelection(self, tuple(filter(day_of_file, self.names())))

    def stream_daily_lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the non-blank lines of daily files as file_name and line_text."""
        # By default Spark would skip a backfilled file that is a week older than the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        text_df = reader.text(
            storage.join(storage.literal(self.path), _DAILY_FILE_GLOB)
        )
        return self.named_lines(text_df).filter(
            parse_file_date(F.col("file_name")).isNotNull()
        )

    def placed_lines(self) -> DataFrame:
        """Read all lines of all files, including hidden files.

        Returns file_name, line_text, the physical ``file`` and the line's position (``place``).
        """
        return read_all_lines(self.spark, self.path).withColumn(
            "file_name", self._log_name("file")
        )

    def named_lines(self, text_df: DataFrame) -> DataFrame:
        """Add the source log's name to each row of a text scan of this folder, and drop blank lines."""
        return drop_blank_lines(
            text_df.select(
                self._log_name().alias("file_name"), F.col("value").alias("line_text")
            )
        )

    def _log_name(self, uri_col: str = "_metadata.file_path") -> Column:
        """Extract and decode the path segment directly below this folder. Spark reports paths URL-encoded."""
        num_segments = (
            storage.join(storage.qualify_path(self.spark, self.path), "name").count("/")
            + 1
        )
        name_expr = (
            f"substring_index(substring_index({uri_col}, '/', {num_segments}), '/', -1)"
        )
        return F.expr(
            f"if(contains({name_expr}, '%'), url_decode(replace({name_expr}, '+', '%2B')), {name_expr})"
        )


@dataclass(frozen=True)
class LogSelection:
    """The logs requested for a run. A name requested twice is listed and counted twice."""

    folder: LogFolder
    found: tuple[str, ...]
    missing: tuple[str, ...] = ()

    def lines(self) -> DataFrame:
        """Read the non-blank lines as file_name and line_text, in a single scan of the found files only."""
        spark = self.folder.spark
        if not self.found:
            return spark.createDataFrame([], "file_name string, line_text string")
        lines_df = self.folder.named_lines(spark.read.text(self._paths()))
        duplicate_counts = {
            name: count for name, count in Counter(self.found).items() if count > 1
        }
        if not duplicate_counts:
            return lines_df
        count_map = F.create_map(
            *(F.lit(item) for pair in duplicate_counts.items() for item in pair)
        )
        num_copies = F.coalesce(
            F.try_element_at(count_map, F.col("file_name")), F.lit(1)
        )
        return lines_df.select(
            "file_name",
            F.explode(F.array_repeat("line_text", num_copies)).alias("line_text"),
        )

    def infer_record_schema(self) -> StructType:
        """Infer the schema of ``_source`` from the files, at the cost of an extra pass.

        Numbers are kept as strings, exactly as written. Falls back to the declared schema if
        ``_source`` is not inferred as a struct or if two field names differ only by case.
        """
        if not self.found:
            return RECORD_SCHEMA
        try:
            envelope_schema = self.folder.spark.read.json(
                self._paths(), primitivesAsString=True
            ).schema
        except AnalysisException as exc:
            if exc.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
            return RECORD_SCHEMA
        source_type = (
            envelope_schema["_source"].dataType
            if "_source" in envelope_schema.names
            else None
        )
        return source_type if isinstance(source_type, StructType) else RECORD_SCHEMA

    def _paths(self) -> list[str]:
        return [
            storage.literal(storage.join(self.folder.path, name))
            for name in dict.fromkeys(self.found)
        ]
