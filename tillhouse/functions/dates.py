"""The warehouse's calendar range, and helpers for date keys and date parts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default date range, used when the warehouse has no stored calendar.
CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2030, 1, 1)

# Sentinel end date for records that are still valid. Validity ranges are inclusive at both ends.
OPEN_END_DATE = date(5999, 12, 31)


def day_literal(day: date | None) -> Column:
    """Return a date literal. Unlike lit(), this supports years before 1000 from faulty clocks."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_date_range(day: str, start: date | None, end: date | None) -> Column:
    """Check that `day` is between `start` and `end`, inclusive. A None bound matches no rows."""
    return F.col(day).between(day_literal(start), day_literal(end))


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: str) -> Column:
    """Convert a yyyymmdd integer key to a date."""
    return F.expr(
        f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"
    )


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def extract_hour(time_col: str) -> Column:
    """Extract the hour from an HH:mm:ss string; return null if the string is invalid."""
    is_valid = F.col(time_col).rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(is_valid, F.substring(time_col, 1, 2).try_cast("int"))


def month_key_range(start: date, end: date) -> range:
    """Return a range covering the yyyymm month keys from `start` to `end`, inclusive."""
    return range(start.year * 100 + start.month, end.year * 100 + end.month + 1)
