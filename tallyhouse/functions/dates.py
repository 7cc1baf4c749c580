"""Strict date parsing and date range predicates. Timestamps are timezone-naive and are never converted."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` date, returning null for invalid dates and other formats."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd[ hh:mm:ss]`` timestamp, returning null for invalid values and other formats."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}( \d\d:\d\d:\d\d)?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_day_first(text: str) -> datetime:
    """Parse a day-first job parameter: ``31-12-2023``, ``31.12.2023`` or ``31.12.2023 18-30-00``."""
    for pattern in ("%d-%m-%Y", "%d.%m.%Y", "%d.%m.%Y %H-%M-%S"):
        try:
            return datetime.strptime(text, pattern)
        except ValueError:
            continue
    raise ValueError(
        f"Expected day.month.year with optional hours-minutes-seconds, not {text!r}"
    )


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_time_range(
    timestamp: Column, start: date | datetime, end: date | datetime
) -> Column:
    """Check whether the timestamp is in ``[start, end)``, in a form that supports Parquet predicate pushdown."""
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end)
    )


def is_valid_on(start: Column, end: Column, as_of: Column | date) -> Column:
    """Check whether a validity period contains ``as_of``. Bounds are inclusive, and a null end is open-ended."""
    return (start <= as_of) & (end.isNull() | (end >= as_of))


def matches_month_day(date_col: Column | str, *dates: date) -> Column:
    """Check whether the month and day match any of ``dates``, ignoring the year."""
    return (F.month(date_col) * 100 + F.dayofmonth(date_col)).isin(
        [d.month * 100 + d.day for d in dates]
    )
