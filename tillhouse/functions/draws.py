"""Deterministic, hash-based pseudorandom values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 0


def draw(salt: str, seed: int, *key_columns: Column | str) -> Column:
    """Hash the salt, seed and key columns to a uniformly distributed 64-bit integer.

    Unlike rand(), the result is stable across row orderings, reruns and task retries.
    Different salts produce independent values.
    """
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *key_columns)
