"""Tests that streaming jobs match batch results regardless of arrival order, batch size and crashes."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    RECORD_ARROW_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_log_line,
    make_record,
    create_duckdb_connection,
    write_logs,
)
from viewtally import storage
from viewtally.sources.json_lines import parse_typed_lines
from viewtally.sources.log_folder import LogFolder
from viewtally.sources.tables import read_archive, read_table
from viewtally.sql import expand_fragments, get_expected_sql
from viewtally.streaming import categories, contracts, deduplication, logs
from viewtally.streaming.job import RECORD_STREAM_SCHEMA
from viewtally.streaming.keyed_state import pre_aggregate_partitions


class FileStreamSource:
    """Test source that writes Parquet files to a directory and streams them one file per trigger."""

    def __init__(self, spark, input_dir: Path, schema=RECORD_STREAM_SCHEMA):
        input_dir.mkdir()
        self._folder = input_dir
        self.stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(input_dir))
        )

    def deliver(self, table: pa.Table) -> None:
        pq.write_table(
            table, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )

    def deliver_records(self, *rows: dict) -> None:
        self.deliver(pa.Table.from_pylist(list(rows), RECORD_ARROW_SCHEMA))


def inject_crash_at_next_commit(monkeypatch, after_it: bool) -> None:
    """Fail just before or just after the next table commit, always before Spark checkpoints the batch as complete."""
    write_text = storage.write_text

    def crash(*args):
        monkeypatch.undo()
        if after_it:
            write_text(*args)
        raise InterruptedError

    monkeypatch.setattr(storage, "write_text", crash)


def run_with_crashes(spark, job_type, df, tmp_path, monkeypatch):
    """Stream shuffled rows in three uneven batches, crashing and restarting on the second and third."""
    source = FileStreamSource(spark, tmp_path / "inbox", df.schema)
    table = df.toArrow()
    indices = random.Random(1).sample(range(len(table)), len(table))
    for batch_indices, crash_after_commit in (
        (indices[:50], None),
        (indices[50:600], False),
        (indices[600:], True),
    ):
        source.deliver(table.take(batch_indices))
        if crash_after_commit is not None:
            inject_crash_at_next_commit(monkeypatch, crash_after_commit)
            with pytest.raises(StreamingQueryException):
                job_type(spark, str(tmp_path / "job")).catch_up(source.stream)
        job = job_type(spark, str(tmp_path / "job"))
        job.catch_up(source.stream)
    return job


class LowDeviceLimitStream(contracts.NewDeviceStream):
    max_devices = 3


@pytest.mark.parametrize(
    "job_type, stated_by",
    [
        (contracts.SessionizationStream, contracts.stream_viewing_spells),
        (contracts.NewDeviceStream, contracts.stream_new_devices),
        (LowDeviceLimitStream, contracts.stream_new_devices),
        (deduplication.DeduplicationStream, deduplication.stream_deduplicate_records),
    ],
)
def test_matches_batch_result_despite_out_of_order_records_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch, job_type, stated_by
):
    job = run_with_crashes(
        spark, job_type, read_archive(spark, odd_dir), tmp_path, monkeypatch
    )
    assert_matches_sql(job.result(), get_expected_sql(stated_by), odd_dir)


def test_too_late_records_are_quarantined_exactly_once_despite_crashes(
    spark, odd_dir, tmp_path, monkeypatch
):
    records = read_archive(spark, odd_dir)
    job = run_with_crashes(
        spark, categories.DailyTotalsStream, records, tmp_path, monkeypatch
    )
    assert_matches_sql(
        job.result(), get_expected_sql(categories.stream_daily_category_totals), odd_dir
    )
    assert_same_rows(
        job.too_late.read(), records.filter("datediff(date(received_at), log_date) > 7")
    )


def test_lines_are_routed_exactly_once_despite_crashes(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines_df = read_table(spark, odd_dir, "log_lines").drop("line_id")
    job = run_with_crashes(spark, logs.IngestStream, lines_df, tmp_path, monkeypatch)
    assert_matches_sql(
        job.result(), get_expected_sql(logs.stream_ingest_with_quarantine), odd_dir
    )
    assert (
        job.quarantine.read()
        .select("file_name", "line_text")
        .exceptAll(lines_df)
        .isEmpty()
    )


def assert_close_to_exact_reach(result, data_dir):
    with create_duckdb_connection(data_dir) as connection:
        sql = """WITH {{archive}}
            SELECT log_date - CAST(back AS INT), category, count(*), count(DISTINCT contract)
            FROM archive, range(7) AS days(back) WHERE contract IS NOT NULL GROUP BY 1, 2"""
        exact_rows = connection.execute(expand_fragments(sql)).fetchall()
    estimates = {row[:2]: row[2:] for row in result.collect()}
    assert len(estimates) == len(exact_rows)
    for window_start, category, record_count, distinct_contracts in exact_rows:
        assert estimates[window_start, category] == (
            record_count,
            pytest.approx(distinct_contracts, rel=0.05, abs=2),
        )


def test_sliding_reach_approximates_exact_distinct_count(spark, sample_dir):
    assert_close_to_exact_reach(
        categories.stream_sliding_reach(spark, sample_dir), sample_dir
    )


def test_sliding_reach_counts_records_exactly_once_despite_crashes(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = run_with_crashes(
        spark,
        categories.SlidingReachStream,
        read_archive(spark, odd_dir),
        tmp_path,
        monkeypatch,
    )
    assert_close_to_exact_reach(job.result(), odd_dir)


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox")
    conf_before = spark.conf.getAll
    source.deliver_records(make_record(record_id="a"))
    query = deduplication.DeduplicationStream(spark, str(tmp_path / "job")).start(
        source.stream, availableNow=True
    )
    query.awaitTermination()
    assert any(
        metric.startswith("rocksdb")
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == conf_before


def test_late_record_merges_two_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox")
    job = contracts.SessionizationStream(spark, str(tmp_path / "job"))
    source.deliver_records(
        make_record(on=1), make_record(on=7), make_record(on=11, duration=None)
    )
    job.catch_up(source.stream)
    assert job.result().count() == 3
    source.deliver_records(make_record(on=4, delay=60))
    job.catch_up(source.stream)
    assert_same_rows(
        job.result(), [("C", day(1), day(7), 3, 180.0), ("C", day(11), day(11), 1, 0.0)]
    )


def test_late_record_retracts_alert(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox")
    job = contracts.NewDeviceStream(spark, str(tmp_path / "job"))
    source.deliver_records(
        make_record(mac="first", on=5), make_record(mac="second", on=9)
    )
    job.catch_up(source.stream)
    assert_same_rows(job.result(), [("C", "second", day(9), 1)])
    source.deliver_records(make_record(mac="second", on=2, delay=60))
    job.catch_up(source.stream)
    assert_same_rows(job.result(), [("C", "first", day(5), 1)])


def test_alerts_remain_correct_when_contract_exceeds_state_limit(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox")
    job = LowDeviceLimitStream(spark, str(tmp_path / "job"))
    source.deliver_records(make_record(mac="a", on=5), make_record(mac="b", on=6))
    job.catch_up(source.stream)
    assert job.crowded.read().isEmpty()
    source.deliver_records(make_record(mac="c", on=1), make_record(mac="d", on=7))
    job.catch_up(source.stream)
    assert_same_rows(
        job.result(),
        [("C", "a", day(5), 1), ("C", "b", day(6), 2), ("C", "d", day(7), 3)],
    )
    assert job.crowded.read().count() == 4


def test_pre_aggregation_reduces_hot_key_to_one_row_per_day_per_partition(spark):
    skewed_df = spark.range(30_000, numPartitions=2).selectExpr(
        "'hot' AS contract", "id % 3 AS day", "1L AS records"
    )
    aggregated = pre_aggregate_partitions(
        skewed_df, ["contract", "day"], {"records": "sum"}
    ).collect()
    assert_same_rows(
        [row[:3] for row in aggregated],
        [("hot", day_number, 5000) for day_number in range(3)] * 2,
    )
    assert [row.place for row in aggregated] == [0, 1, 2] * 2


def test_profile_stream_ingests_new_and_backfilled_log_files(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    write_logs(
        input_dir,
        {
            "20220101.json": [make_log_line("A"), make_log_line("B")],
            "20220101.json.tmp": [make_log_line("unfinished")],
        },
    )
    stream = LogFolder(spark, str(input_dir)).stream_daily_lines(files_per_batch=1)
    job = logs.ProfileStream(spark, str(tmp_path / "job"))
    query = job.start(stream)
    try:
        query.processAllAvailable()
        assert_same_rows(
            job.result().select("contract", "movies"), [("A", 60.0), ("B", 60.0)]
        )
    finally:
        query.stop()

    write_logs(input_dir, {"20220102.json": [make_log_line("A", duration="NaN")]})
    write_logs(input_dir, {"20220103.json": [make_log_line("A"), make_log_line("C")]})
    backdated_mtime = (input_dir / "20220101.json").stat().st_mtime - 90 * 86_400
    os.utime(input_dir / "20220103.json", (backdated_mtime, backdated_mtime))
    inject_crash_at_next_commit(monkeypatch, after_it=True)
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    job.catch_up(stream)
    profiles = job.result().select("contract", "movies", "total_devices")
    assert_same_rows(profiles, [("A", 0.0, 3), ("B", 60.0, 1), ("C", 60.0, 1)])


@pytest.mark.parametrize(
    "job_type", [contracts.SessionizationStream, contracts.NewDeviceStream]
)
def test_small_batch_updates_only_affected_state_without_reading_tables(
    spark, tmp_path, job_type
):
    source = FileStreamSource(spark, tmp_path / "inbox")
    job = job_type(spark, str(tmp_path / "job"))
    source.deliver_records(
        *(
            make_record(contract, f"m{n}", on=1 + n // 200)
            for n in range(300)
            for contract in ("0", f"C{n}")
        )
    )
    job.catch_up(source.stream)
    original_files = {
        file: file.read_bytes()
        for file in (tmp_path / "job").glob("*/data/*/*.parquet")
    }

    # Deliberately corrupt the existing data files so that any attempt to read them fails.
    for file in original_files:
        file.write_bytes(b"unreadable" * 100)
    source.deliver_records(make_record("C7", "another", on=3))
    query = job.start(source.stream, availableNow=True)
    query.awaitTermination()
    assert original_files and query.lastProgress.stateOperators[0].numRowsUpdated == 1
    new_files = (
        set((tmp_path / "job").glob("*/data/*/*.parquet")) - original_files.keys()
    )
    assert sum(pq.ParquetFile(file).metadata.num_rows for file in new_files) == 1
    for file, content in original_files.items():
        file.write_bytes(content)
    expected = (
        ("C7", day(1), day(3), 2, 120.0)
        if job_type is contracts.SessionizationStream
        else ("C7", "another", day(3), 1)
    )
    assert_same_rows(job.result().filter("contract = 'C7'"), [expected])


def test_lines_with_trailing_text_are_quarantined_in_batch_and_stream(spark, tmp_path):
    # Synthetic suffixes that deliberately turn a valid line into malformed JSON.
    malformed_lines = [
        make_log_line() + suffix
        for suffix in (',"x":1', ',"end":true} junk', "," + make_log_line(), "]}")
    ]
    folder = LogFolder(
        spark,
        write_logs(
            tmp_path / "logs", {"20220401.json": [make_log_line(), *malformed_lines]}
        ),
    )
    assert_same_rows(
        parse_typed_lines(folder.select_daily().lines()).select("defect"),
        [(None,), *[("malformed",)] * 4],
    )

    ingest_job = logs.IngestStream(spark, str(tmp_path / "in"))
    profile_job = logs.ProfileStream(spark, str(tmp_path / "out"))
    for job in (ingest_job, profile_job):
        job.catch_up(folder.stream_daily_lines())
    assert sorted(
        row.line_text for row in ingest_job.quarantine.read().collect()
    ) == sorted(malformed_lines)
    assert_same_rows(
        profile_job.result().select("contract", "movies", "total_devices"),
        [("C", 60.0, 1)],
    )


def test_contracts_in_same_state_bucket_have_independent_alerts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox")
    job = LowDeviceLimitStream(spark, str(tmp_path / "job"))
    job.buckets, contract_ids = 2, [f"C{n}" for n in range(40)]
    source.deliver_records(
        *(
            make_record(contract, mac, on=day_number)
            for contract in contract_ids
            for mac, day_number in (("a", 5), ("b", 9))
        )
    )
    source.deliver_records(
        make_record("C0", "b", on=2),
        make_record("C1", "c", on=9),
        make_record("C1", "d", on=10),
    )
    query = job.start(source.stream, availableNow=True)
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 2
    updated_alerts = [
        ("C0", "a", day(5), 1),
        ("C1", "c", day(9), 1),
        ("C1", "d", day(10), 3),
    ]
    assert_same_rows(
        job.result(),
        [
            *updated_alerts,
            *((contract, "b", day(9), 1) for contract in contract_ids[1:]),
        ],
    )


def test_contracts_in_same_state_bucket_have_independent_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox")
    job = contracts.SessionizationStream(spark, str(tmp_path / "job"))
    job.buckets, contract_ids = 2, [f"C{n}" for n in range(40)]
    source.deliver_records(
        *(
            make_record(contract, on=day_number)
            for contract in contract_ids
            for day_number in (1, 7)
        )
    )
    source.deliver_records(make_record("C0", on=4))
    query = job.start(source.stream, availableNow=True)
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 2
    unchanged_sessions = [
        (contract, day(day_number), day(day_number), 1, 60.0)
        for contract in contract_ids[1:]
        for day_number in (1, 7)
    ]
    assert_same_rows(
        job.result(), [("C0", day(1), day(7), 3, 180.0), *unchanged_sessions]
    )
