"""Tests for jobs that maintain tables, covering reloads, replays and mid-write failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    MOVIES,
    SPORT,
    assert_same_rows,
    day,
    make_log_line,
    make_record,
    make_records_df,
    write_logs,
)
from viewtally import storage
from viewtally.devices.households import household_profiles
from viewtally.operators.profiles import (
    build_profiles,
    compute_contract_totals,
    merge_profiles,
)
from viewtally.plans.custom_taxonomy import write_wide_profiles
from viewtally.plans.ingest import load_daily_files
from viewtally.plans.snapshots import publish_daily_profiles, restate_late_days
from viewtally.plans.stored import (
    upsert_profiles,
    deduplicate_with_counts,
    profile_table,
)
from viewtally.quality.lines import write_accepted_and_quarantined
from viewtally.sinks.batch_table import BatchTable, KeyedTable
from viewtally.sources.log_folder import LogFolder
from viewtally.workspace import ScratchSpace, materialize, get_shared_root


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the next table write fail after writing data but before committing."""

    def inject_crash():
        def crash(*args):
            monkeypatch.undo()
            raise InterruptedError

        monkeypatch.setattr(storage, "write_text", crash)

    return inject_crash


def test_reload_overwrites_only_selected_date_partitions(spark, tmp_path):
    log_dir = tmp_path / "logs"
    table_path = str(tmp_path / "table")
    folder = LogFolder(
        spark,
        write_logs(
            log_dir,
            {f"2022010{n}.json": [make_log_line(f"old {n}")] for n in (1, 2, 3)},
        ),
    )
    load_daily_files(folder.select_daily(), table_path)
    unchanged_files = list_parquet_files(f"{table_path}/log_date=2022-01-01")

    write_logs(
        log_dir,
        {
            "20220102.json": [make_log_line("new 2")],
            "20220103.json": ["no record any more"],
        },
    )
    loaded_df = load_daily_files(
        folder.select_listed("20220102.json,20220103.json,20220102.json"), table_path
    )
    assert_same_rows(
        loaded_df.select("log_date", "contract"), [(day(1), "old 1"), (day(2), "new 2")]
    )
    assert list_parquet_files(f"{table_path}/log_date=2022-01-01") == unchanged_files


def test_load_rejects_non_daily_files(spark, tmp_path):
    folder = LogFolder(
        spark, write_logs(tmp_path / "logs", {"20220101_retry.json": [make_log_line()]})
    )
    with pytest.raises(ValueError, match="only daily files"):
        load_daily_files(folder.select(folder.names()), str(tmp_path / "table"))


def test_restatement_rewrites_only_partitions_with_late_data_and_is_idempotent(
    spark, tmp_path
):
    on_time_rows = [
        make_record("A", on=1),
        make_record("A", on=2),
        make_record("B", on=2),
    ]
    late_rows = [
        make_record("A", app="SPORT", duration=100, on=2, delay=2),
        make_record("C", on=3, delay=9),
    ]
    records = make_records_df(spark, on_time_rows + late_rows)
    table_path = str(tmp_path / "daily")
    publish_daily_profiles(make_records_df(spark, on_time_rows), table_path)
    unchanged_files = list_parquet_files(f"{table_path}/log_date=2022-01-01")

    report = restate_late_days(records, table_path)
    expected = [
        (day(2), "A", 1, 60.0, 160.0, MOVIES, SPORT),
        (day(3), "C", 1, None, 60.0, None, MOVIES),
    ]
    assert_same_rows(report, expected)
    assert (
        restate_late_days(records, table_path)
        .filter("old_duration <> new_duration")
        .isEmpty()
    )
    daily_profiles = build_profiles(records, per=["log_date"])
    assert_same_rows(
        spark.read.parquet(table_path).select(*daily_profiles.columns), daily_profiles
    )
    assert_same_rows(
        merge_profiles(spark.read.parquet(table_path)), build_profiles(records)
    )
    assert list_parquet_files(f"{table_path}/log_date=2022-01-01") == unchanged_files


def test_upserts_are_atomic_and_idempotent_under_out_of_order_replay(
    spark, tmp_path, stop_before_commit
):
    batches = {
        "b": [make_record("A", app="SPORT", duration=100), make_record("new")],
        "a": [make_record("A"), make_record("kept")],
    }
    totals = {
        batch_id: compute_contract_totals(make_records_df(spark, rows))
        for batch_id, rows in batches.items()
    }
    table_path = str(tmp_path / "profiles")
    upsert_profiles(profile_table(spark, table_path), totals["b"], "b")
    rows_before = profile_table(spark, table_path).read().collect()

    stop_before_commit()
    with pytest.raises(InterruptedError):
        upsert_profiles(profile_table(spark, table_path), totals["a"], "a")
    assert_same_rows(profile_table(spark, table_path).read(), rows_before)

    for batch_id in "aba":
        upsert_profiles(profile_table(spark, table_path), totals[batch_id], batch_id)
    all_records = make_records_df(spark, batches["a"] + batches["b"])
    assert_same_rows(
        profile_table(spark, table_path).read(), build_profiles(all_records)
    )


def test_keyed_table_writes_only_changes_and_compacts_them(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", keys=["key"], compact_after=3
    )
    expected, row_counts = {}, []
    for batch_id in range(5):
        changes = {batch_id % 2: batch_id, 10 + batch_id: batch_id}
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key int, value int"),
            f"batch {batch_id}",
        )
        expected |= changes
        row_counts.append(BatchTable(spark, str(tmp_path), "key int").read().count())
    assert_same_rows(table.read(), expected.items())
    assert row_counts == [2, 4, 6, 6, 8]


def test_read_during_commit_does_not_double_count_batch(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    write_text = storage.write_text

    def commit_and_read(*args):
        write_text(*args)
        table.read()

    monkeypatch.setattr(storage, "write_text", commit_and_read)
    for batch_id in "ab":
        table.append(spark.range(1), [batch_id])
    assert (
        table.read().count()
        == BatchTable(spark, str(tmp_path), "id bigint").read().count()
        == 2
    )


def test_append_rejects_overlapping_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), ["a", "b"])
    with pytest.raises(ValueError, match="already holds"):
        table.append(spark.range(1), ["b", "c"])


def test_deduplicate_with_counts_is_idempotent(spark):
    stored_df = spark.createDataFrame(
        [("A", None), ("A", None), ("A", 0.0)], "contract string, tv double"
    )
    assert_same_rows(
        deduplicate_with_counts(deduplicate_with_counts(stored_df)),
        [("A", None, 2), ("A", 0.0, 1)],
    )


def test_non_blank_lines_are_accepted_or_quarantined_with_raw_text(spark, tmp_path):
    raw_lines = [
        make_log_line("A", duration=None),
        make_log_line("B", duration=" 5 "),
        make_log_line(duration=-1),
        "broken",
        " ",
    ]
    rows = [(line_id, "f", text) for line_id, text in enumerate(raw_lines)]
    lines_df = spark.createDataFrame(
        rows, "line_id long, file_name string, line_text string"
    )
    quarantine_df = write_accepted_and_quarantined(
        lines_df, str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    )
    assert_same_rows(
        quarantine_df,
        [(2, "f", "negative_duration", raw_lines[2]), (3, "f", "malformed", "broken")],
    )
    accepted_df = spark.read.parquet(str(tmp_path / "accepted")).select(
        "line_id", "contract", "category", "duration"
    )
    assert_same_rows(accepted_df, [(0, "A", MOVIES, None), (1, "B", MOVIES, 5.0)])


def test_wide_table_has_one_column_per_category_in_code_point_order(spark, tmp_path):
    rows = [
        make_record("A", app="x"),
        make_record("A", app="y"),
        make_record(None, app="z"),
        make_record("A", app=None),
    ]
    rules_df = spark.createDataFrame(
        [(1, "x", "é.b"), (2, "y", "Contract"), (3, "z", "b"), (4, "unused", "a")],
        "rule_id long, app_name string, category string",
    )
    write_wide_profiles(make_records_df(spark, rows), rules_df, str(tmp_path / "wide"))
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert wide_df.columns == ["contract", "Contract_", "Error", "b", "é.b"]
    assert_same_rows(wide_df, [("A", 60.0, 60.0, 0.0, 60.0)])


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialize(spark.range(1))
    files_before = list_parquet_files(checkpoint_dir)
    with ScratchSpace(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert list_parquet_files(checkpoint_dir) > files_before
    assert list_parquet_files(checkpoint_dir) == files_before != set()


def test_self_contained_job_cleans_up_intermediate_files(spark, odd_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(storage.list_names(spark, checkpoint_dir))
    result = household_profiles(spark, odd_dir)
    [result_dir] = set(storage.list_names(spark, checkpoint_dir)) - entries_before
    assert (
        all(result_dir in file for file in result.inputFiles()) and result.count() > 0
    )


def test_local_session_sets_default_checkpoint_dir_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_shared_root(session) == get_shared_root(session) == checkpoint_dirs[1]
    assert len(checkpoint_dirs) == 2


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
