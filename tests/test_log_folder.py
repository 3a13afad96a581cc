"""Test log file selection and line parsing."""

import math

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import MALFORMED_LINES
from tests.support import assert_same_rows, make_log_line, write_logs
from viewtally.functions.days import parse_compact_date, parse_file_date
from viewtally.functions.durations import (
    parse_finite_duration,
    parse_profile_duration,
    parse_integer_duration,
)
from viewtally.plans.exploration import explore_files
from viewtally.sources.json_lines import parse_typed_lines
from viewtally.sources.log_folder import (
    LogFolder,
    daily_file_names,
    day_of_file,
    parse_file_list,
)
from viewtally.sources.replay import restore_log_folder


@pytest.fixture
def folder(spark, tmp_path):
    files = {
        "20220401.json": [make_log_line("A"), "", " \t"],
        "20220403.json": [make_log_line("B"), "not json"],
        "20220404.json": [],
        "20220403_retry.json": [make_log_line("B")],
        "20220431.json": [make_log_line("C")],
        "a [b]+%41.json": [make_log_line("D")],
    }
    path = write_logs(tmp_path / "log folder [1]", files)
    write_logs(
        tmp_path / "log folder [1]" / "20220402.json",
        {"part-0": [make_log_line("E")], "part-1": [make_log_line("F")]},
    )
    return LogFolder(spark, path)


def test_date_range_includes_endpoints_and_leap_day():
    assert daily_file_names("20240228", " 20240301") == [
        "20240228.json",
        "20240229.json",
        "20240301.json",
    ]
    assert daily_file_names("20220401", "20220401") == ["20220401.json"]


@pytest.mark.parametrize(
    "start", ["20220502", "20220231", "2022-04-01", "2022041", "", "２０２２０４０１"]
)
def test_rejects_invalid_and_reversed_date_ranges(start):
    with pytest.raises(ValueError):
        daily_file_names(start, "20220501")


def test_parse_file_list_trims_whitespace_and_keeps_duplicates():
    assert parse_file_list(" a.json, ,b.json ,a.json,") == [
        "a.json",
        "b.json",
        "a.json",
    ]


def test_rejects_missing_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="does not exist"):
        LogFolder(spark, str(tmp_path / "nowhere"))


def test_reports_missing_days_and_reads_only_selected_files(folder):
    selection = folder.select_days("20220331", "20220401")
    assert (selection.found, selection.missing) == (
        ("20220401.json",),
        ("20220331.json",),
    )
    assert [path.rsplit("/", 1)[1] for path in selection.lines().inputFiles()] == [
        "20220401.json"
    ]


def test_open_ended_range_defaults_to_first_or_last_daily_file(folder):
    assert folder.select_days().found == folder.select_daily().found
    assert folder.select_days(start="20220404").found == ("20220404.json",)
    assert folder.select_days(end="20220406").missing == (
        "20220405.json",
        "20220406.json",
    )
    assert folder.select_days(start="20230101").missing == ("20230101.json",)


def test_reads_single_empty_and_multipart_daily_files(folder):
    selection = folder.select_daily()
    assert selection.found == (
        "20220401.json",
        "20220402.json",
        "20220403.json",
        "20220404.json",
    )
    counts_df = selection.lines().groupBy("file_name").count()
    assert_same_rows(
        counts_df, [("20220401.json", 1), ("20220402.json", 2), ("20220403.json", 2)]
    )


def test_select_listed_keeps_duplicates_and_does_not_expand_globs(folder):
    selection = folder.select_listed(
        "a [b]+%41.json,20220401.json,a [b]+%41.json,*.json,../elsewhere"
    )
    assert selection.missing == ("*.json", "../elsewhere")
    assert_same_rows(
        selection.lines().groupBy("file_name").count(),
        [("a [b]+%41.json", 2), ("20220401.json", 1)],
    )


def test_valid_record_requires_single_strict_json_object_with_source_object(spark):
    lines_df = spark.createDataFrame(
        [("f", line) for line in MALFORMED_LINES], "file_name string, line_text string"
    )
    defects = [row.defect for row in parse_typed_lines(lines_df).collect()]
    assert (
        defects
        == ["malformed"] * 15 + ["no_source"] * 5 + ["no_contract"] * 2 + [None] * 2
    )


def test_duration_parsers_accept_only_numeric_values(spark):
    raw_values = [
        "12",
        " -7 ",
        "1.5",
        "25e-1",
        "NaN",
        "nan",
        "",
        "5d",
        "0x10",
        "Infinity",
        "1e999",
        "1_0",
        None,
    ]
    text_col = F.col("text")
    parsed_df = spark.createDataFrame(
        [(value,) for value in raw_values], "text string"
    ).select(
        parse_finite_duration(text_col),
        parse_integer_duration(text_col),
        parse_profile_duration(text_col),
    )
    expected_numeric = [
        (12.0, 12, 12.0),
        (-7.0, -7, -7.0),
        (1.5, None, 1.5),
        (2.5, None, 2.5),
        (None, None, math.nan),
    ]
    assert_same_rows(parsed_df, expected_numeric + [(None, None, None)] * 8)


def test_python_and_spark_file_date_parsers_agree(spark):
    valid_names = ["20220401", "20240229", "00010101"]
    names = [
        *valid_names,
        "20220229",
        "00000101",
        "2022041",
        "202204011",
        "20220401\n",
        "+2022041",
    ]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    parsed_dates = df.select(
        parse_compact_date(F.col("name")),
        parse_file_date(F.concat("name", F.lit(".json"))),
    ).collect()
    assert [tuple(row) for row in parsed_dates] == [
        (day_of_file(f"{name}.json"),) * 2 for name in names
    ]


def test_restored_folder_matches_archived_lines(spark, tmp_path):
    lines = [
        ("20220401.json", " a "),
        ("20220401.json", " a "),
        ("x=1 %2F.json", "b"),
        ("blank.json", ""),
    ]
    lines_df = spark.createDataFrame(
        lines, "file_name string, line_text string"
    ).repartition(3)
    restored = restore_log_folder(lines_df, str(tmp_path / "restored"))
    assert restored.names() == ["20220401.json", "blank.json", "x=1 %2F.json"]
    assert_same_rows(restored.select(restored.names()).lines(), lines[:3])


@pytest.mark.parametrize(
    "lines, expected",
    [
        (
            [
                make_log_line(duration=5),
                make_log_line(duration="6"),
                make_log_line(duration=7.0),
                make_log_line(app="x"),
            ],
            [(11, 60, 4)],
        ),
        (['{"_source":{"Contract":"C"}}'], [(0, 0, 1)]),
        (
            [
                make_log_line(),
                '{"_source":"text"}',
                '{"_source":{"contract":"wrong case"}}',
            ],
            [(60, 0, 1)],
        ),
        ([make_log_line(), '{"_source":{"contract":"wrong case"}}'], [(60, 0, 1)]),
        (['{"_source":{"other":1}}'], []),
        (["no record"], []),
        ([], []),
    ],
)
def test_explore_files_handles_any_inferred_schema(spark, tmp_path, lines, expected):
    selection = LogFolder(
        spark, write_logs(tmp_path, {"20220401.json": lines})
    ).select_daily()
    assert_same_rows(
        explore_files(selection).select("movies", "unmapped", "total_devices"), expected
    )
