"""Resumable profile job that checkpoints per-file totals, so it can be stopped and restarted at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators.profiles import (
    compute_contract_totals,
    merge_profiles,
    totals_schema,
)
from viewtally.plans.profile_run import viewing_records
from viewtally.sinks.batch_table import BatchTable
from viewtally.sources.log_folder import LogSelection
from viewtally.sources.replay import restored_logs
from viewtally.workspace import create_output_folder


def _open_totals_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, f"file_name string, {totals_schema()}")


def process_pending_files(
    selection: LogSelection, path: str, files_per_commit: int = 32
) -> list[str]:
    """Save totals for the selected files not yet committed under ``path``, and return those file names.

    Files are aggregated in batches to keep the cluster utilized. A batch's totals and its list of
    processed files are committed atomically, so an interruption loses at most the batch in progress.
    """
    totals_table = _open_totals_table(selection.folder.spark, path)
    pending_files = sorted(set(selection.found) - totals_table.inputs())
    for start in range(0, len(pending_files), files_per_commit):
        batch_files = pending_files[start : start + files_per_commit]
        records = viewing_records(
            LogSelection(selection.folder, tuple(batch_files)).lines()
        )
        totals_table.append(
            compute_contract_totals(records, per=["file_name"]), inputs=batch_files
        )
    return pending_files


def read_saved_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Merge the totals of all files committed so far into profiles."""
    return merge_profiles(_open_totals_table(spark, path).read())


def resume_profile_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_after: str = "20220415.json",
    path: str | None = None,
) -> DataFrame:
    """Profile all daily files in three runs: a partial run through ``stop_after``, a resumed run and a no-op rerun."""
    path = path or create_output_folder(spark, "file-totals")
    with restored_logs(spark, data_dir) as folder:
        full_selection = folder.select_daily()
        partial_selection = LogSelection(
            folder, tuple(name for name in full_selection.found if name <= stop_after)
        )
        for selection in (partial_selection, full_selection, full_selection):
            process_pending_files(selection, path)
    return read_saved_profiles(spark, path)
