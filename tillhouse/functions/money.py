"""Invoice measures computed with exact decimal arithmetic.

The expressions read the columns `quantity`, `unit_price` and `gross_margin_percentage`. Every
intermediate type stays within 38 digits of precision, so Spark never reduces the scale and only
gross income is rounded.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.tables import AMOUNT_SUM

TAX_RATE = Decimal("0.05")


def cogs() -> Column:
    """Return the cost of goods sold."""
    return F.col("quantity") * F.col("unit_price")


def compute_tax(cost: Column) -> Column:
    return cost * F.lit(TAX_RATE)


def add_tax(cost: Column) -> Column:
    return cost * F.lit(1 + TAX_RATE)


def gross_income() -> Column:
    """Apply the gross margin to the total, rounding half away from zero to six decimal places."""
    rate = F.col("gross_margin_percentage") * F.lit((1 + TAX_RATE) / 100)
    return F.round(cogs() * rate.cast("decimal(15,13)"), 6)


def invoice_measures() -> dict[str, Column]:
    """Return the invoice measures stored in the fact and mart tables, keyed by column name."""
    return {
        "cogs": cogs(),
        "tax": compute_tax(cogs()),
        "total": add_tax(cogs()),
        "gross_income": gross_income(),
    }


def revenue(condition: Column | None = None) -> Column:
    """Return an aggregate that sums invoice totals, or is null if there are no values.

    Tax is linear, so it is added once per group instead of once per row.
    """
    cost = cogs() if condition is None else F.when(condition, cogs())
    return add_tax(F.sum(cost)).cast(AMOUNT_SUM)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
