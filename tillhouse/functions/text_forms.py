"""Parse the string fields of a till export into typed values without failing on malformed input.

A null or empty field is *missing*. IDs, names and codes pass through unchanged. Other fields are
trimmed and are *unreadable* unless they match the expected pattern. A plain cast would be too
lenient, as it also accepts "1e3", "+5" or non-ASCII digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.tables import SALE_FIELDS

INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

FIELD_PATTERNS = {
    "unit_price": NUMBER_PATTERN,
    "quantity": INTEGER_PATTERN,
    "invoice_date": DATE_PATTERN,
    "invoice_time": TIME_PATTERN,
    "gross_margin_percentage": NUMBER_PATTERN,
    "rating": NUMBER_PATTERN,
}


def _normalise_date(month_day_year: Column) -> Column:
    month_day = F.replace(
        F.substring_index(month_day_year, "/", 2), F.lit("/"), F.lit("-")
    )
    return F.concat_ws("-", F.substring_index(month_day_year, "/", -1), month_day)


def _normalise_time(time: Column) -> Column:
    with_seconds = F.when(F.length(time) > 5, time).otherwise(
        F.concat(time, F.lit(":00"))
    )
    return F.lpad(with_seconds, 8, "0")


_NORMALISERS: dict[str, Callable[[Column], Column]] = {
    "invoice_date": _normalise_date,
    "invoice_time": _normalise_time,
}


def parse_field(name: str) -> Column:
    """Parse the export's string column `name`, returning null if it is missing or unreadable."""
    if name not in FIELD_PATTERNS:
        return F.nullif(name, F.lit("")).alias(name)
    trimmed = F.trim(name)
    normalised = _NORMALISERS[name](trimmed) if name in _NORMALISERS else trimmed
    return F.when(
        trimmed.rlike(FIELD_PATTERNS[name]), normalised.try_cast(SALE_FIELDS[name])
    ).alias(name)
