"""Parquet tables with exactly-once batch writes across job restarts.

Each batch is written to a new folder and becomes visible only once a small commit file references
that folder. Nothing is overwritten, so readers always see a consistent snapshot and never read
partial output from an interrupted write. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtally import storage
from viewtally.operators.skew import salted_join


@dataclass(frozen=True)
class _Commit:
    folder: str
    inputs: list[str]
    replaces_earlier: bool


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


class BatchTable:
    """An append-only table that tracks which inputs have been committed.

    ``section`` is an optional partition expression over the table's columns; each partition can be read separately.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, section: Column | None = None
    ):
        self.spark = spark
        self._section = section
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names
        self._data = storage.join(path, "data")
        self._log = storage.join(path, "commits")
        self._known_commits: tuple[_Commit, ...] = ()

    def inputs(self) -> set[str]:
        """Return the names of all committed input files or batches."""
        return {name for commit in self._commits() for name in commit.inputs}

    def has(self, name: str) -> bool:
        return name in self.inputs()

    def append(
        self, df: DataFrame, inputs: Sequence[str], replaces_earlier: bool = False
    ) -> None:
        """Append the rows derived from ``inputs``, or do nothing if those inputs are already committed."""
        committed_inputs = self.inputs().intersection(inputs)
        if committed_inputs == set(inputs):
            return
        if committed_inputs:
            raise ValueError(
                f"the table already holds part of this batch: {sorted(committed_inputs)}"
            )
        version = self.version()
        commit = _Commit(
            f"{version:010d}-{uuid.uuid4().hex}", list(inputs), replaces_earlier
        )
        df = df.select(*self.columns).to(self.schema)
        folder = storage.join(self._data, commit.folder)
        if self._section is None:
            df.write.parquet(folder)
        else:
            partitioned = df.withColumn("section", self._section).hint(
                "rebalance", "section"
            )
            partitioned.write.parquet(folder, partitionBy="section")
        storage.write_text(
            self.spark,
            self._log,
            _commit_file_name(version),
            json.dumps(asdict(commit)),
        )

    def read(
        self, folders: Sequence[str] | None = None, sections: Collection | None = None
    ) -> DataFrame:
        """Read the current table or a ``live_folders`` snapshot, optionally only the partitions in ``sections``."""
        folders = self.live_folders() if folders is None else folders
        if sections is not None:
            partition_names = {f"section={section}" for section in sections}
            folders = [
                storage.join(folder, name)
                for folder in folders
                for name in partition_names.intersection(
                    storage.list_names(self.spark, folder)
                )
            ]
        if not folders:
            return self.spark.range(0).limit(0).select().to(self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(storage.literal, folders))

    def version(self) -> int:
        """Return the number of committed batches."""
        return len(self._commits())

    def live_folders(self) -> list[str]:
        """Return the data folders of the current snapshot. Older ones may be vacuumed once readers are done."""
        commits = self._commits()
        start = max(
            (index for index, commit in enumerate(commits) if commit.replaces_earlier),
            default=0,
        )
        return [storage.join(self._data, commit.folder) for commit in commits[start:]]

    def _commits(self) -> tuple[_Commit, ...]:
        """Extend the cached commit log up to the first missing file. Safe to call while another thread writes."""
        commits = list(self._known_commits)
        while storage.exists(
            self.spark, path := storage.join(self._log, _commit_file_name(len(commits)))
        ):
            commits.append(_Commit(**json.loads(storage.read_text(self.spark, path))))
        self._known_commits = tuple(commits)
        return tuple(commits)


class KeyedTable:
    """A merge-on-read table with one current row per key, where each batch writes only the changed rows.

    Reads return the latest row for each key. The table is compacted every ``compact_after`` batches,
    which bounds both the number of folders to read and the number of row versions per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self.keys = list(keys)
        self._compact_after = compact_after
        self._batches = BatchTable(spark, path, f"{schema}, version bigint")
        self.columns = self._batches.columns[:-1]

    def has(self, batch_id: str) -> bool:
        return self._batches.has(batch_id)

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Upsert ``df``, which must have one row per key. Replaying a batch is a no-op."""
        changes = df.withColumn(
            "version", F.lit(self._batches.version()).cast("bigint")
        )
        should_compact = len(self._batches.live_folders()) >= self._compact_after
        if should_compact:
            changes = self._newest(self._batches.read().unionByName(changes))
        self._batches.append(changes, [batch_id], replaces_earlier=should_compact)

    def read(self) -> DataFrame:
        folders = self._batches.live_folders()
        df = self._batches.read(folders)
        return (self._newest(df) if len(folders) > 1 else df).drop("version")

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose first key column matches ``df``. Only matching rows are deduplicated."""
        key, *other_keys = self.keys
        lookup_keys = df.select(key).distinct()
        stored = self._batches.read()
        matched = (
            salted_join(stored, lookup_keys, [key], other_keys, "semi")
            if other_keys
            else stored.join(lookup_keys, key, "semi")
        )
        return self._newest(matched).drop("version")

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return df.withColumn("age", version_rank).filter(F.col("age") == 1).drop("age")
