"""A Bloom filter for prefiltering a large table to reduce the shuffle in a subsequent join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With three bits set per key, this gives a false positive rate of about 1%.
KEYS_PER_WORD = 4

# Maximum size of the broadcast bitmap in 64-bit words, regardless of the number of keys.
MAX_WORDS = 2**21

# Above this many keys the bitmap would be nearly saturated, so it is not built.
MAX_KEYS = 32 * MAX_WORDS

# Up to this many keys, building the bitmap is cheaper than checking whether it is needed.
SMALL_KEY_SET_THRESHOLD = 10_000


class BloomFilter:
    """A Bloom filter over the rows of `keys_df`, which should be cheap to read.

    Splits any table that has the same columns into rows that may match a key and rows that
    definitely do not. Null is treated as a regular value.

    The bitmap is broadcast on each use, so it is skipped, and all rows pass, if the key count
    exceeds `share` times the row count of `target_df`.
    """

    def __init__(
        self, keys_df: DataFrame, target_df: DataFrame | None = None, share: float = 1
    ) -> None:
        key_count = keys_df.count()
        self._fields = keys_df.schema.fields
        self._words = min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
        self._bitmap = None
        should_build = (
            target_df is None
            or key_count <= SMALL_KEY_SET_THRESHOLD
            or key_count <= share * target_df.count()
        )
        if should_build and key_count <= MAX_KEYS:
            word_index, bit_mask = self._place()
            self._bitmap = keys_df.groupBy(word_index.alias("word")).agg(
                F.bit_or(bit_mask).alias("bits")
            )

    def passed(self, table: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return table if self._bitmap is None else self._join(table, "left_semi")

    def stopped(self, table: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key, the complement of `passed`."""
        return (
            table.limit(0) if self._bitmap is None else self._join(table, "left_anti")
        )

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        word_index, bit_mask = self._place("sifted.")
        might_contain = (word_index == F.col("bitmap.word")) & (
            bit_mask.bitwiseAND(F.col("bitmap.bits")) == bit_mask
        )
        return table.alias("sifted").join(
            F.broadcast(self._bitmap.alias("bitmap")), might_contain, how
        )

    def _place(self, qualifier: str = "") -> tuple[Column, Column]:
        cast_exprs = (
            f"try_cast({qualifier}`{field.name}` AS {field.dataType.simpleString()})"
            for field in self._fields
        )
        hash_expr = f"xxhash64({', '.join(cast_exprs)})"
        mask_expr = " | ".join(
            f"shiftleft(1L, int({hash_expr} >> {shift} & 63))" for shift in (0, 6, 12)
        )
        return F.expr(f"({hash_expr} >>> 18) % {self._words}"), F.expr(mask_expr)
