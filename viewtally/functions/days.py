"""Expressions that parse dates from file names and arguments, and truncate dates to weeks and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day's records are due by the end of the next day.
MAX_ON_TIME_DELAY_DAYS = 1


def _parse_date_with_suffix(text: Column, suffix: str) -> Column:
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(
        text.rlike(rf"\A(?!0000)\d{{8}}{suffix}\z"), iso_date.try_cast("date")
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd string; return null unless it is eight digits forming a valid date."""
    return _parse_date_with_suffix(text, "")


def parse_file_date(file_name: Column) -> Column:
    """Parse the date from a yyyyMMdd.json file name; return null for any other name."""
    return _parse_date_with_suffix(file_name, r"\.json")


def week_start(date_col: str = "log_date") -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def month_start(date_col: str = "log_date") -> Column:
    return F.trunc(date_col, "month")


def month_received() -> Column:
    """Return the first day of the month in which a record was received."""
    return F.trunc(F.to_date("received_at"), "month")


def to_epoch_day(date_col: str = "log_date") -> Column:
    """Return days since the Unix epoch, for window frames that span calendar days rather than rows."""
    return F.unix_date(date_col)


def delivery_delay_days() -> Column:
    """Return the number of calendar days from ``log_date`` to ``received_at``."""
    return F.datediff(F.to_date("received_at"), "log_date")
