"""Customer tiers based on lifetime units purchased."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tiers:
    """Thresholds that separate the new, constant and gold customer tiers."""

    low: int = 50
    high: int = 100

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(
                f"the low tier bound {self.low} exceeds the high one {self.high}"
            )

    def category(self, units: Column) -> Column:
        """Return the tier stored in the warehouse.

        Gold is the fallback, so it also covers customers with exactly `low` units or no purchases.
        Published figures depend on this behaviour; `strict_category` has no such gap.
        """
        is_constant = (units > self.low) & (units <= self.high)
        return (
            F.when(units < self.low, "new")
            .when(is_constant, "constant")
            .otherwise("gold")
        )

    def strict_category(self, units: Column) -> Column:
        """Return the tier using contiguous ranges, with 'none' for customers without purchases."""
        return (
            F.when(units > self.high, "gold")
            .when(units >= self.low, "constant")
            .when(units.isNotNull(), "new")
            .otherwise("none")
        )


DEFAULT_TIER_THRESHOLDS = Tiers()
