"""Helpers for materializing intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewtally import storage

_SETTINGS_LOCK = threading.RLock()
_JOB_SCRATCH: ContextVar[ScratchSpace | None] = ContextVar("job_scratch", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="viewtally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def create_output_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path that outlives the job, for use when the caller specifies no destination."""
    return storage.join(get_shared_root(spark), f"viewtally-{job}-{uuid.uuid4().hex}")


def read_with_schema_of(reference_df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table with the schema and column order of ``reference_df``, even if it has no data files."""
    df = reference_df.sparkSession.read.schema(reference_df.schema).parquet(
        storage.literal(path)
    )
    return (
        df if df.columns == reference_df.columns else df.select(*reference_df.columns)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return read_with_schema_of(rows, path)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table to avoid recomputation, and read it back.

    The table is deleted when the enclosing ``self_contained`` job ends, or otherwise at application exit.
    """
    if scratch := _JOB_SCRATCH.get():
        return write_table(rows, scratch.path(uuid.uuid4().hex), partition_by)
    temp_dir = storage.TemporaryFolder(
        rows.sparkSession, get_shared_root(rows.sparkSession)
    )
    temp_dir.remove_at_exit()
    return write_table(rows, storage.join(temp_dir.path, "rows"), partition_by)


class ScratchSpace:
    """Context manager for a temporary directory, created under the shared root by default and deleted on exit."""

    def __init__(self, spark: SparkSession, parent_dir: str | None = None):
        self._folder = storage.TemporaryFolder(
            spark, parent_dir or get_shared_root(spark)
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        return storage.join(self._folder.path, name)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to truncate the lineage. This also gives the optimizer accurate size statistics."""
        return write_table(rows, self.path(uuid.uuid4().hex))

    def save_counting(
        self, rows: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and count those matching ``condition`` during the same write."""
        observation = Observation()
        saved_df = self.save(
            rows.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
        )
        return saved_df, observation.get["rows"]


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with ScratchSpace(spark) as scratch:
            token = _JOB_SCRATCH.set(scratch)
            try:
                result_df = job(spark, *args, **kwargs)
            finally:
                _JOB_SCRATCH.reset(token)
            return materialize(result_df)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override the session config within a ``with`` block and restore the previous values on exit.

    A lock is held for the whole block, so only one thread can apply overrides at a time.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
