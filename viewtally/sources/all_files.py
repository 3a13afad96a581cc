"""Read every file under a folder as text, including hidden files that Spark normally skips."""

from __future__ import annotations

import re
import uuid
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import storage

# Spark lowercases mount table names, so only match extensions that it treats the same once lowercased.
_SUFFIX = re.compile(r"(\.[a-z0-9]+|\.(?i:gzip|zstd))?\Z")


def _is_hidden(path: str) -> bool:
    name = PurePosixPath(path).name
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def _with_file_position(text_df: DataFrame, file_uri: Column) -> DataFrame:
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("number")
    )
    return text_df.select(
        file_uri.alias("file"),
        position.alias("place"),
        F.col("value").alias("line_text"),
    )


def _read_hidden_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read hidden files through a ViewFS mount table that gives them visible names. Nothing is renamed or copied.

    Each link name is the hex-encoded file URI plus its extension, which Spark uses to detect the compression codec.
    """
    mount_table = uuid.uuid4().hex
    uris = [storage.to_uri(spark, path) for path in paths]
    link_names = [uri.encode().hex() + _SUFFIX.search(uri)[0].lower() for uri in uris]
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
        for name, uri in zip(link_names, uris)
    }
    reader = spark.read.options(**links).option("fs.viewfs.impl.disable.cache", True)
    text_df = reader.text(
        [f"viewfs://{mount_table}/{name}" for name in link_names], lineSep="\n"
    )
    return _with_file_position(
        text_df,
        F.unhex(F.substring_index("_metadata.file_name", ".", 1)).cast("string"),
    )


def read_all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all lines, including blanks, as ``file`` (URI), ``place`` (in-file sort key) and ``line_text``."""
    paths = storage.all_files(spark, folder)
    hidden = [*filter(_is_hidden, paths)]
    visible = [storage.literal(path) for path in paths if not _is_hidden(path)]
    lines = _with_file_position(
        spark.read.text(visible, lineSep="\n"), F.col("_metadata.file_path")
    )
    return lines.union(_read_hidden_files(spark, hidden)) if hidden else lines
