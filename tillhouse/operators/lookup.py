"""Lookup joins that handle large tables and skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sieve import BloomFilter
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.sizes import (
    estimate_plan_bytes,
    fits_broadcast,
    fits_in_task_memory,
)

# Keys with more rows than this setting are hot, and are split into salt buckets of about that size.
HOT_KEY_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
HOT_KEY_ROWS = 50_000

# Only the hottest keys are salted. Each remaining key holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_SALT_BUCKET = 100

# Prefiltering is worthwhile once the table is this many times the size of the key set.
PREFILTER_SIZE_RATIO = 10


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup `table` with few rows per key, using a left, inner, semi or anti join.

    The table is broadcast if it passes the size check. Otherwise both sides are shuffled, and hot
    keys are salted across several tasks. A sort-merge join is used only if the table's partitions
    are too large to fit in task memory.

    `where` is an additional join condition. `keys_from` is a DataFrame that contains at least the
    keys of `df` and is cheaper to scan. Filter `df` before the lookup, as Spark will not always
    push a later filter down through it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return _join(df, F.broadcast(table), keys, how, where)

    keys_df = (df if keys_from is None else keys_from).select(*keys)
    return _salted_join(df, table, keys_df, find_hot_keys(keys_df), how, where)


def star_join(
    df: DataFrame, tables: Mapping[str, DataFrame], keys_from: DataFrame | None = None
) -> DataFrame:
    """Left-join `df` to each of `tables`, a mapping from join key to dimension table.

    Hot keys are detected from a single sample for all tables that cannot be broadcast.
    """
    source = df if keys_from is None else keys_from
    shuffle_keys = [key for key, table in tables.items() if not fits_broadcast(table)]
    hot_keys = (
        dict(
            zip(
                shuffle_keys,
                _find_hot_keys_per_join(source, [[key] for key in shuffle_keys]),
            )
        )
        if shuffle_keys
        else {}
    )
    for key, table in tables.items():
        if key in hot_keys:
            df = _salted_join(df, table, source.select(key), hot_keys[key])
        else:
            df = df.join(F.broadcast(table), key, "left")
    return df


def prefilter_by_size(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows of a large table that have no match in a much smaller `keys_df`.

    This avoids shuffling the full history when a daily feed is joined to it. Key sets too large to
    broadcast use a Bloom filter. The table is returned unchanged unless `keys_df` is estimated to
    be much smaller.
    """
    if estimate_plan_bytes(
        table.select(*keys_df.columns)
    ) < PREFILTER_SIZE_RATIO * estimate_plan_bytes(keys_df):
        return table
    return prefilter_by_keys(table, keys_df)


def prefilter_by_row_count(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like `prefilter_by_size`, but compare row counts. Use for tables that are cheap to count."""
    if fits_broadcast(keys_df):
        return prefilter_by_keys(table, keys_df)
    return BloomFilter(keys_df, table, 1 / PREFILTER_SIZE_RATIO).passed(table)


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `table` to rows matching `keys_df` without a shuffle. May keep false positives."""
    if fits_broadcast(keys_df):
        return table.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return BloomFilter(keys_df).passed(table)


def semi_join(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows matching `keys_df`. With few keys, few other rows are shuffled."""
    if fits_broadcast(keys_df):
        return prefilter_by_keys(table, keys_df)
    return lookup_join(
        prefilter_by_row_count(table, keys_df),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )


def anti_join(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`. Nearly all of them bypass the shuffle."""
    if fits_broadcast(keys_df):
        return table.join(F.broadcast(keys_df), keys_df.columns, "left_anti")
    bloom_filter = BloomFilter(keys_df)
    false_positives = bloom_filter.passed(table).join(
        keys_df.hint("merge"), keys_df.columns, "left_anti"
    )
    return false_positives.unionByName(bloom_filter.stopped(table))


def find_hot_keys(keys_df: DataFrame) -> dict[int, int]:
    """Detect hot keys from a sample and map each key's hash to its number of salt buckets."""
    return _find_hot_keys_per_join(keys_df, [keys_df.columns])[0]


def _find_hot_keys_per_join(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    conf = df.sparkSession.conf
    rows_per_bucket = int(conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    max_buckets = 8 * int(conf.get("spark.sql.shuffle.partitions"))
    samples_per_bucket = min(rows_per_bucket, SAMPLED_ROWS_PER_SALT_BUCKET)
    hashes = F.posexplode(F.array(*(F.xxhash64(*key) for key in keys)))
    sample = df.sample(samples_per_bucket / rows_per_bucket, seed=0).select(hashes)
    counts = (
        sample.groupBy(*sample.columns)
        .count()
        .filter(F.col("count") > samples_per_bucket)
    )
    hot_keys: list[dict[int, int]] = [{} for _ in keys]
    for join_index, key_hash, count in counts.orderBy(F.desc("count")).take(
        MAX_HOT_KEYS * len(keys)
    ):
        hot_keys[join_index][key_hash] = min(
            math.ceil(count / samples_per_bucket), max_buckets
        )
    return hot_keys


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    keys_df: DataFrame,
    hot_keys: Mapping[int, int],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    keys = keys_df.columns
    table = prefilter_by_size(table, keys_df)
    if fits_in_task_memory(table):
        table = table.hint("shuffle_hash")
    if not hot_keys:
        return _join(df, table, keys, how, where)

    bucket_counts = F.broadcast(
        create_local_dataframe(
            df.sparkSession, hot_keys.items(), "_key bigint, _pieces int"
        )
    )
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_key", key_hash).join(bucket_counts, "_key", "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    # Salt by partition id. Unlike a random number it is stable across task retries, and unlike a
    # row hash it also spreads exact duplicates across buckets.
    row_salt = F.spark_partition_id() % num_buckets
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    left = add_salt(df, row_salt)
    right = add_salt(table, all_salts)
    return _join(left, right, [*keys, "_salt"], how, where).drop("_salt")


def _join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return df.join(table, keys, how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined = df.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    )
    return joined.drop(*key_aliases.values())
