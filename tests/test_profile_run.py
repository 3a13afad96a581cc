"""End-to-end tests for the profile job, from log files to a sink, via the API and the CLI."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.odd_tables import CONTRACTS
from tests.support import (
    ENTERTAINMENT,
    KIDS,
    MOVIES,
    SPORT,
    TV,
    make_log_line,
    write_logs,
)
from viewtally import DatabaseTable, LogFolder, cli
from viewtally.sinks.database import create_embedded_table

EXPORT_HEADER = [
    "Contract",
    TV,
    MOVIES,
    ENTERTAINMENT,
    KIDS,
    SPORT,
    "TotalDevices",
    "Most_Watched",
    "Customer_Taste",
]


@pytest.fixture
def folder(spark, tmp_path):
    files = {
        "20220401.json": [
            make_log_line("A", duration=1),
            make_log_line("A", duration="2"),
            make_log_line(None),
            "broken",
            "",
        ],
        "20220403.json": [
            make_log_line("A", duration=1.5),
            make_log_line("B", app="SPORT", duration="n/a"),
        ],
        "20220404.json": [],
        "awkward.json": [make_log_line(contract) for contract in CONTRACTS],
    }
    return LogFolder(spark, write_logs(tmp_path / "logs", files))


def read_exported_csvs(path) -> list[list[list[str]]]:
    """Return the rows of each CSV file in a directory, parsed independently of Spark."""
    rows_per_file = []
    for csv_path in sorted(Path(path).glob("*.csv")):
        with open(csv_path, encoding="utf-8", newline="") as csv_file:
            rows_per_file.append(list(csv.reader(csv_file)))
    return rows_per_file


def list_table_names(spark, database) -> list[str]:
    subquery = "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') tables"
    return [row[0] for row in spark.read.jdbc(database.url, subquery).collect()]


def test_database_table_repr_omits_credentials():
    # Dummy password, used only in this test.
    assert "hunter2" not in repr(
        DatabaseTable(
            "jdbc:x://host?password=hunter2", properties={"password": "hunter2"}
        )
    )


def test_cli_exports_csv_and_prints_report(folder, tmp_path, capsys):
    args = [
        "profile",
        folder.path,
        "--days",
        "20220401",
        "20220403",
        "--method",
        "by-file",
        "--show",
        "1",
    ]
    assert cli.main([*args, "--csv", str(tmp_path / "out")]) == 0
    *preview, report = capsys.readouterr().out.strip().splitlines()
    assert json.loads(report) == {
        "files_read": 2,
        "files_missing": 1,
        "input_rows": 6,
        "contracts": 2,
    }
    assert any("4.5" in line for line in preview)
    assert len(read_exported_csvs(tmp_path / "out" / "method2_result")[0]) == 3


def test_cli_appends_to_database_with_custom_jdbc_options(spark, folder, tmp_path):
    database = replace(create_embedded_table(spark), table="other_stats")
    options_path = tmp_path / "options.json"
    options_path.write_text(json.dumps({"batchsize": 1}))
    args = [
        "profile",
        folder.path,
        "--files",
        "20220403.json",
        "--jdbc",
        database.url,
        "--table",
        "other_stats",
    ]
    assert cli.main([*args, "--jdbc-options", str(options_path)]) == 0
    assert database.read(spark).count() == 2


def test_cli_exit_codes(folder, tmp_path):
    output_args = ["--csv", str(tmp_path / "out")]
    assert (
        cli.main(["profile", folder.path, "--files", "absent.json", *output_args]) == 1
    )
    assert (
        cli.main(
            ["profile", folder.path, "--days", "20220403", "20220401", *output_args]
        )
        == 2
    )
    assert (
        cli.main(["profile", str(tmp_path / "nowhere"), "--files", "a", *output_args])
        == 2
    )


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "profile_preview: " in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "profile_preview", odd_dir, "--output", str(tmp_path / "result")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
