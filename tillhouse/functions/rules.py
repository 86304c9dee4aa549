"""Validation rules for the normalised layer, and helpers to label the rules a row violates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values for the validated columns.
PAYMENT_METHODS = ("Cash", "Credit card", "Ewallet")
CUSTOMER_TYPES = ("Member", "Normal")
GENDERS = ("Male", "Female")
INVOICE_ID_PATTERN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
MAX_RATING = 10

CHECKS: dict[str, Callable[[Column], Column]] = {
    "invoice_id": lambda value: value.rlike(INVOICE_ID_PATTERN),
    "payment": lambda value: value.isin(*PAYMENT_METHODS),
    "rating": lambda value: value <= MAX_RATING,
    "customer_type": lambda value: value.isin(*CUSTOMER_TYPES),
    "gender": lambda value: value.isin(*GENDERS),
}


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def any_null(*columns: str) -> Column:
    """Return true if any of the columns is null."""
    return any_of(F.isnull(column) for column in columns)


def violates_check(*columns: str) -> Column:
    """Return true if any of the columns fails its check constraint. Nulls always pass."""
    return any_of(
        F.isnotnull(column) & ~CHECKS[column](F.col(column)) for column in columns
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none is true."""
    return F.coalesce(*_build_label_columns(conditions), F.lit(default))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none."""
    return F.concat_ws(",", *_build_label_columns(conditions))


def differing_fields(names: Iterable[str], struct_col: str) -> Column:
    """List the columns that differ from the same-named fields of `struct_col` (null-safe)."""
    return all_matching_labels(
        {name: ~F.equal_null(name, f"{struct_col}.{name}") for name in names}
    )


def _build_label_columns(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, label) for label, condition in conditions.items()]
