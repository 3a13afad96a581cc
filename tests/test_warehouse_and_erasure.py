"""Tests for the on-disk effects of star schema loads and data erasure, beyond the rows they return."""

import gzip
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    day,
    make_log_line,
    get_physical_plan,
    make_record,
    make_records_df,
    write_logs,
)
from viewtally.plans import erasure
from viewtally.plans.warehouse import Warehouse, aggregate_facts
from viewtally.sinks.batch_table import BatchTable
from viewtally.sinks.day_table import overwrite_day_partitions
from viewtally.sources.log_folder import LogFolder
from viewtally.sources.replay import restore_log_folder
from viewtally.workspace import ScratchSpace, session_settings


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("[!._]*")
        if file.is_file()
    }


def test_interrupted_load_resumes_with_stable_keys_and_reads_prune_partitions(
    spark, tmp_path, monkeypatch
):
    first = aggregate_facts(
        make_records_df(spark, [make_record("M"), make_record(None, on=2)])
    )
    second = aggregate_facts(
        make_records_df(
            spark,
            [make_record("Z", "new"), make_record("A"), make_record("M", duration=1)],
        )
    )
    Warehouse(spark, str(tmp_path)).load(first, "first")

    original_append = BatchTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "append", append_then_fail)
        Warehouse(spark, str(tmp_path)).load(second, "second")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(second, "second")
    warehouse.check_keys()

    assert_same_rows(
        warehouse.dimensions["contract"].read(),
        [(0, None), (1, "M"), (2, "A"), (3, "Z")],
    )
    expected_facts = [
        (day(1), 1, 1, 1, 2, 61.0),
        (day(1), 2, 1, 1, 1, 60.0),
        (day(1), 3, 2, 1, 1, 60.0),
    ]
    assert_same_rows(warehouse.facts(day(1)), expected_facts)
    assert all(str(day(1)) in file for file in warehouse.facts(day(1)).inputFiles())

    warehouse.dimensions["mac"].append(
        spark.createDataFrame([(2, "twin")], "device_key long, mac string"), ["damage"]
    )
    with pytest.raises(RuntimeError, match="device_key"):
        warehouse.check_keys()


def test_dimension_joins_do_not_materialize_facts_per_dimension(
    spark, tmp_path, monkeypatch
):
    pairs = [("A", "m"), ("A", None), (None, "m"), (None, None), ("", "")]
    rows = [
        make_record(*pair, app, on=on)
        for pair in pairs
        for app in ("VOD", None)
        for on in range(1, 11)
    ]
    original_save = ScratchSpace.save
    saved_row_counts = []

    def save_and_count(*args):
        saved_row_counts.append((saved_df := original_save(*args)).count())
        return saved_df

    monkeypatch.setattr(ScratchSpace, "save", save_and_count)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(aggregate_facts(make_records_df(spark, rows)), "first")
    with ScratchSpace(spark) as scratch:
        facts = (
            warehouse.described_facts(scratch)
            .drop("category", "records", "total_duration")
            .collect()
        )
    assert sum(saved_row_counts) < len(rows)
    surrogate_keys = {None: 0, "": 1, "VOD": 1, "A": 2, "m": 2}
    values = [
        (row["log_date"], row["contract"], row["mac"], row["app_name"]) for row in rows
    ]
    assert_same_rows(
        facts,
        [
            (log_date, *map(surrogate_keys.get, names), *names)
            for log_date, *names in values
        ],
    )


@pytest.fixture
def departed(spark):
    return spark.createDataFrame([(" gone\t",), (None,)], "contract string")


def test_log_erasure_preserves_file_names_and_line_order(spark, tmp_path, departed):
    lines = [
        (
            make_log_line("GONE" if n % 3 == 0 else None, duration=n)
            if n % 7
            else " " * (n % 2)
        )
        for n in range(2000)
    ]
    retained_lines = [line for line in lines if "GONE" not in line]
    path = write_logs(
        tmp_path / "logs",
        {
            "a [1]+%20.json": lines,
            "all.json": [make_log_line("gone")],
            "none.json": ["x"],
        },
    )
    mtimes_before = get_file_mtimes(path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        erasure.erase_from_logs(LogFolder(spark, path), departed)
    lines_by_file = {
        file.name: file.read_text().splitlines() for file in get_file_mtimes(path)
    }
    assert lines_by_file == {
        "a [1]+%20.json": retained_lines,
        "all.json": [],
        "none.json": ["x"],
    }
    assert (
        get_file_mtimes(path)[Path(path, "none.json")]
        == mtimes_before[Path(path, "none.json")]
    )
    assert (
        erasure.erase_from_logs(LogFolder(spark, path), departed)
        .filter("rows_erased > 0")
        .isEmpty()
    )

    lines_df = spark.createDataFrame(
        [*enumerate(lines)][::-1], "line_id long, line_text string"
    ).repartition(5)
    restored = restore_log_folder(
        lines_df.selectExpr("*", "'log' AS file_name"),
        str(tmp_path / "parts"),
        "line_id",
    )
    erasure.erase_from_logs(restored, departed)
    assert [
        line
        for file in sorted(get_file_mtimes(restored.path))
        for line in file.read_text().splitlines()
    ] == retained_lines


def test_hidden_and_compressed_files_are_erased_and_audited(spark, tmp_path, departed):
    names = [
        "20220401.json",
        "_retry.json",
        ".20220402.json.tmp",
        "a.json._COPYING_",
        "_old/.é [1]+%",
    ]
    names += (gzip_names := ["b.gz", ".c.gz", "d.json.gzip", "_e.GZIP"])
    retained_bytes = f"{make_log_line('stays')}\r\n".encode() + b"not \xff text\n"

    def open_log(name, mode):
        return (gzip.open if name in gzip_names else open)(
            tmp_path / "my logs" / name, mode
        )

    (tmp_path / "my logs" / "_old").mkdir(parents=True)
    for name in names:
        with open_log(name, "wb") as file:
            file.write(
                retained_bytes + f"{make_log_line('GONE')}\n".encode() + retained_bytes
            )
    audit_df = erasure.erase_from_logs(
        LogFolder(spark, str(tmp_path / "my logs")), departed
    )
    assert_same_rows(audit_df, [(name.split("/")[0], 1, 1, 4, 2) for name in names])
    for name in names:
        with open_log(name, "rb") as file:
            assert file.read() == retained_bytes * 2
    assert sum(file.is_file() for file in tmp_path.rglob("*")) == len(names)


@pytest.mark.parametrize("name", ["a.json.zst", "a.json.zstd"])
def test_zstd_file_stays_compressed_even_if_rewrite_fails(
    spark, tmp_path, departed, name
):
    retained_line, erased_line = (
        f"{make_log_line(contract)}\n".encode() for contract in ("stays", "GONE")
    )
    (tmp_path / name).write_bytes(
        pa.compress(retained_line + erased_line, "zstd", asbytes=True)
    )
    try:
        erasure.erase_from_logs(LogFolder(spark, str(tmp_path)), departed)
        expected = retained_line
    except Py4JJavaError as error:
        assert "native zStandard library" in str(error)
        expected = retained_line + erased_line
    assert pa.input_stream(tmp_path / name, "zstd").read() == expected


def test_audit_has_one_row_per_file_name(spark, tmp_path, monkeypatch):
    names = [
        "20220401.json",
        "_retry.json",
        ".20220402.json.tmp",
        ".a.crc",
        "",
        "..",
        "a+b/c",
        "file_name=x",
    ]
    lines = [
        (name, make_log_line(contract))
        for name in names
        for contract in ("GONE", "stays")
    ]
    tables = {
        "log_lines": [(n, *line) for n, line in enumerate(lines)],
        "contract_outcomes": [("GONE", 1, False)],
    }
    write_tables(tmp_path / "tables", tables)
    audit_df = erasure.erase_cancelled_contracts(
        spark, str(tmp_path / "tables"), str(tmp_path / "out")
    )
    assert_same_rows(audit_df, [("log_lines", name, 1, 1, 1, 0) for name in names])
    assert not [
        file
        for file in (tmp_path / "out").rglob("*")
        if file.is_file() and b"GONE" in file.read_bytes()
    ]

    original_all_files = erasure.storage.all_files
    monkeypatch.setattr(
        erasure.storage, "all_files", lambda *args: original_all_files(*args)[1:]
    )
    with pytest.raises(RuntimeError, match="audit of log_lines covers"):
        erasure.erase_cancelled_contracts(
            spark, str(tmp_path / "tables"), str(tmp_path / "again")
        )


def test_erasure_rewrites_only_matching_partitions_and_leaves_no_stale_files(
    spark, tmp_path, departed
):
    rows = [
        make_record("Gone", on=1),
        make_record("stays", on=1),
        make_record("stays", on=2),
        make_record("GONE", on=3),
    ]
    schema = overwrite_day_partitions(
        make_records_df(spark, rows), str(tmp_path)
    ).schema
    untouched_dir = tmp_path / f"log_date={day(2)}"
    mtimes_before = get_file_mtimes(tmp_path)
    erasure.erase_from_day_table(
        str(tmp_path), schema, "log_date", "contract", departed
    )
    assert dict(
        mtimes_before.items() & get_file_mtimes(tmp_path).items()
    ) == get_file_mtimes(untouched_dir)
    remaining_df = spark.read.parquet(str(tmp_path)).select("contract", "log_date")
    assert_same_rows(remaining_df, [("stays", day(1)), ("stays", day(2))])


@pytest.mark.parametrize("few_departed", [True, False])
def test_retained_rows_are_written_once_and_shuffled_only_above_broadcast_threshold(
    spark, tmp_path, monkeypatch, departed, few_departed
):
    lines = [
        make_log_line(f"C{n}" if n % 3 else "GONE", duration=n) for n in range(1500)
    ]
    logs_path = write_logs(tmp_path / "logs", {"a.json": lines})
    table_path = str(tmp_path / "table")
    schema = overwrite_day_partitions(
        make_records_df(spark, [make_record("GONE"), make_record("stays")]), table_path
    ).schema
    plans = []

    def capture_plans(write):
        def wrapper(writer, *args, **kwargs):
            if {"line_text", "record_id"}.intersection(writer._df.columns):
                plans.append(get_physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for file_format in ("text", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            capture_plans(getattr(DataFrameWriter, file_format)),
        )
    if not few_departed:
        monkeypatch.setattr(erasure, "BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        erasure.erase_from_logs(LogFolder(spark, logs_path), departed)
    erasure.erase_from_day_table(table_path, schema, "log_date", "contract", departed)
    assert ["Exchange " in plan.replace("BroadcastExchange", "") for plan in plans] == [
        not few_departed
    ] * 2
    assert Path(logs_path, "a.json").read_text().splitlines() == [
        line for line in lines if "GONE" not in line
    ]
    assert_same_rows(spark.read.parquet(table_path).select("contract"), [("stays",)])
