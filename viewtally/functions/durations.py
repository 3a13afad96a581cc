"""Parsing and aggregation of durations, which devices report as JSON numbers, quoted numbers or arbitrary text."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Stricter than Spark's cast, which also accepts "5d", "0x1p3" and "inf" as numbers.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def parse_finite_duration(text: Column) -> Column:
    """Parse seconds as a double; return null unless the text is a finite number."""
    seconds = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(seconds) < math.inf), seconds)


def parse_profile_duration(text: Column, strict: bool = False) -> Column:
    """Parse seconds for profile totals, preserving "NaN" so that it propagates and invalidates the total.

    Other invalid text becomes null, or fails the job if ``strict`` is set.
    """
    seconds = F.when(F.trim(text) == "NaN", math.nan).otherwise(
        parse_finite_duration(text)
    )
    if not strict:
        return seconds
    parse_error = F.raise_error(F.concat(F.lit("duration is not a number: "), text))
    return F.when(text.isNotNull() & seconds.isNull(), parse_error).otherwise(seconds)


def parse_integer_duration(text: Column) -> Column:
    """Parse seconds as a bigint; return null unless the text is an integer literal."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def plausible_duration() -> Column:
    """Return a record's duration, or null if it is negative or longer than a day."""
    return F.when(F.col("duration").between(0, SECONDS_PER_DAY), F.col("duration"))


def total_duration(seconds: Column | str = "duration") -> Column:
    """Aggregate function: sum the non-null durations as a double, returning 0 if there are none."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.coalesce(F.sum(seconds.cast("double")), F.lit(0.0))
