"""Helpers for building test inputs and comparing results with reference SQL."""

import json
import math
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from viewtally.sql import expand_fragments
from viewtally.streaming.job import RECORD_STREAM_SCHEMA

TV = "Truyền Hình"
MOVIES = "Phim Truyện"
ENTERTAINMENT = "Giải Trí"
KIDS = "Thiếu Nhi"
SPORT = "Thể Thao"

RECORD_ARROW_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "log_date": pa.date32(),
        "received_at": pa.timestamp("us"),
        "contract": pa.string(),
        "mac": pa.string(),
        "app_name": pa.string(),
        "duration": pa.int64(),
    }
)

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def day(day_of_year: int) -> date:
    """Return the date for a day of the year in 2022, where 1 is January 1."""
    return date(2022, 1, 1) + timedelta(day_of_year - 1)


def make_record(
    contract="C", mac="m", app="VOD", duration=60, on=1, delay=1, record_id=None
) -> dict:
    received_at = datetime.combine(day(on + delay), datetime.min.time()) + timedelta(
        hours=1
    )
    return dict(
        zip(
            RECORD_ARROW_SCHEMA.names,
            (record_id, day(on), received_at, contract, mac, app, duration),
        )
    )


def make_records_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), RECORD_ARROW_SCHEMA),
        schema=RECORD_STREAM_SCHEMA,
    )


def make_log_line(contract="C", mac="m", app="VOD", duration=60, **extra_fields) -> str:
    source = {
        "Contract": contract,
        "Mac": mac,
        "AppName": app,
        "TotalDuration": duration,
        **extra_fields,
    }
    return json.dumps({"_id": "id", "_source": source})


def write_logs(log_dir: Path, files: dict[str, list[str]]) -> str:
    log_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (log_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(log_dir)


def collect_by_key(df, key="contract") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, tolerating only floating-point rounding error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each of the library's tables registered as a view."""
    conn = duckdb.connect()
    tables = (
        "viewing_log",
        "log_lines",
        "stored_profiles",
        "contract_outcomes",
        "category_rules",
        "run_requests",
    )
    for table in tables:
        with open(Path(data_dir) / f"{table}.parquet", "rb") as file:
            conn.register(table, pq.read_table(file))
    return conn


@cache
def exact_records(data_dir: str) -> list[dict]:
    """Read the archive records and their categories with DuckDB, independently of Spark."""
    with create_duckdb_connection(data_dir) as conn:
        result = conn.execute(
            expand_fragments("WITH {{archive}} SELECT * FROM archive")
        )
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def assert_rows_match_sql(dtypes: list, rows: list, sql: str, data_dir: str) -> None:
    with create_duckdb_connection(data_dir) as conn:
        result = conn.execute(sql)
        expected_dtypes = [
            (name, _SQL_TYPES.get(str(sql_type), str(sql_type).lower()))
            for name, sql_type, *_ in result.description
        ]
        expected = result.fetchall()
    assert expected, "a comparison of no rows proves nothing"
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    assert_rows_match_sql(df.dtypes, df.collect(), sql, data_dir)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
