"""Log line parser shared by profiles, loads and audits to keep their results consistent.

A line is a record if it is exactly one strict JSON object that contains a ``_source`` object.
Spark's JSON file source is more lenient: it expands an array into multiple rows and accepts
trailing content after the first value. Lines are therefore read as text and parsed with ``from_json``.
"""

from __future__ import annotations

import secrets
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from viewtally.functions.categories import category_of, first_matching_label
from viewtally.functions.days import parse_file_date
from viewtally.functions.durations import parse_finite_duration
from viewtally.functions.evaluation import prevent_reevaluation

# All fields are read as strings: a numeric schema would turn a quoted duration into null.
_TEXT_FIELDS = {
    "Contract": "contract",
    "Mac": "mac",
    "AppName": "app_name",
    "TotalDuration": "duration_text",
}
RECORD_SCHEMA = StructType([StructField(field, StringType()) for field in _TEXT_FIELDS])

TYPED_RECORD_SCHEMA = "log_date date, record_id string, contract string, mac string, app_name string, category string, duration double"
TYPED_RECORD_COLUMNS = [field.split()[0] for field in TYPED_RECORD_SCHEMA.split(",")]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Randomly generated per process so that no input line can contain it. Results do not depend on its value.
_SENTINEL = secrets.token_hex(8)


def _wrap_with_sentinels() -> Column:
    """Wrap the line in a JSON array between two sentinels, as Spark's parsers ignore content after the first value.

    The sentinels parse as the first and third elements only if the line is exactly one JSON value.
    A line that closes the array, or opens another, displaces a sentinel that it cannot forge.
    """
    sentinel_json = f'{{"_id":"{_SENTINEL}"}}'
    return F.concat(
        F.lit(f'{{"items":[{sentinel_json},'),
        F.col("line_text"),
        F.lit(f",{sentinel_json}]}}"),
    )


def _parse_wrapped_line(source_type: DataType) -> Column:
    envelope_schema = StructType().add("_id", StringType()).add("_source", source_type)
    wrapper_schema = (
        StructType()
        .add("items", ArrayType(envelope_schema))
        .add("broken", StringType())
    )
    return F.from_json(_wrap_with_sentinels(), wrapper_schema, _STRICT_JSON_OPTIONS)


def _extract_valid_line(wrapper: Column) -> Column:
    first, line, last = (F.get(wrapper["items"], index) for index in range(3))
    return F.when(
        (first["_id"] == _SENTINEL)
        & (last["_id"] == _SENTINEL)
        & wrapper["broken"].isNull(),
        line,
    )


@cache
def is_json_object() -> Column:
    """Check whether ``line_text`` is exactly one JSON object, regardless of its fields."""
    return _extract_valid_line(_parse_wrapped_line(StringType())).isNotNull()


@cache
def has_text() -> Column:
    """Check whether a line contains more than spaces and tabs. The prefix check skips the regex for most lines."""
    return F.col("line_text").startswith("{") | F.col("line_text").rlike(r"[^ \t]")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(has_text())


@cache
def _parsed_columns(present: tuple[str, ...]) -> dict[str, Column]:
    line = _extract_valid_line(F.col("frame"))
    source = line["_source"]
    fields = {
        column: (source[field] if field in present else F.lit(None)).cast("string")
        for field, column in _TEXT_FIELDS.items()
    }
    return {"is_record": source.isNotNull(), "record_id": line["_id"], **fields}


def parse_lines(
    lines: DataFrame, record_schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Parse line_text and add is_record, record_id, contract, mac, app_name and duration_text.

    Fields are null if the line is not a valid record or they are missing from ``record_schema``.
    """
    source_schema = StructType(
        [field for field in record_schema if field.name in _TEXT_FIELDS]
    )
    parsed = lines.withColumn(
        "frame", prevent_reevaluation(_parse_wrapped_line(source_schema))
    )
    return parsed.withColumns(_parsed_columns(tuple(source_schema.names))).drop("frame")


def parse_records(
    lines: DataFrame, record_schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Return only the valid records, with the parsed fields in place of line_text."""
    return (
        parse_lines(lines, record_schema)
        .filter("is_record")
        .drop("is_record", "line_text")
    )


@cache
def _typed_columns() -> dict[str, Column]:
    # Only the few invalid lines are re-parsed, to distinguish malformed JSON from a missing _source.
    invalid_reason = first_matching_label(
        [(is_json_object(), "no_source")], "malformed"
    )
    return {
        "log_date": parse_file_date(F.col("file_name")),
        "category": category_of(),
        "duration": parse_finite_duration(F.col("duration_text")),
        "defect": F.when(~F.col("is_record"), invalid_reason).when(
            F.col("contract").isNull(), "no_contract"
        ),
    }


def parse_typed_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines and add all TYPED_RECORD_COLUMNS. Requires file_name and line_text columns.

    ``defect`` gives the reason a line cannot be attributed to a contract: malformed, no_source or no_contract.
    """
    return parse_lines(drop_blank_lines(lines)).withColumns(_typed_columns())


def explode_source_fields(lines: DataFrame) -> DataFrame:
    """Explode each record's ``_source`` into one row per top-level field, with field_name and a variant value."""
    fields = F.try_variant_get("frame", "$.items[1]._source", "map<string, variant>")
    first, last = (
        F.try_variant_get("frame", f"$.items[{index}]._id", "string")
        for index in (0, 2)
    )
    return (
        lines.withColumn(
            "frame", prevent_reevaluation(F.try_parse_json(_wrap_with_sentinels()))
        )
        .filter((first == _SENTINEL) & (last == _SENTINEL))
        .select(
            *lines.drop("line_text").columns,
            F.explode(fields).alias("field_name", "value"),
        )
    )
