"""Key-based upserts, updates and deletes, which Parquet does not support natively.

Only folders that contain an affected key are rewritten. They are found by scanning the key columns,
so a row is replaced even when its new version belongs to another month. Callers that know which
`partitions` can contain the keys can pass them to prune that scan. Stored rows are prefiltered by
key before any join, so the shuffle size scales with the size of the change.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import (
    PREFILTER_SIZE_RATIO,
    lookup_join,
    semi_join,
    prefilter_by_size,
    prefilter_by_row_count,
)
from tillhouse.operators.sieve import BloomFilter
from tillhouse.sources.files import Location
from tillhouse.sources.sizes import (
    fits_broadcast,
    estimate_conservative_bytes,
    get_write_task_bytes,
)
from tillhouse.sources.warehouse import (
    Snapshot,
    Transaction,
    by_partition,
    is_adopted,
    is_patch,
    partition_of,
)
from tillhouse.tables import Table

# Rows are tagged with a checksum of this many trailing bytes of their folder's path. The suffix
# includes part of the write's unique name but excludes the root, which Spark may URL-encode.
TAGGED_ROW_BYTES = 40

# Patches are compacted into the base table once they reach this fraction of its size.
MAX_PATCH_FRACTION = 0.1

# Optional column in the changes passed to `update` that holds the target row's partition.
PARTITION_COLUMN = "_part"


def get_partitions(table: Table, df: DataFrame) -> set[int]:
    """Return the table partitions that the rows map to. Their count is bounded by the calendar."""
    return {
        partition for (partition,) in df.selectExpr(table.layout).distinct().collect()
    }


def find_folders_with_keys(
    snapshot: Snapshot,
    table: Table,
    keys_df: DataFrame,
    partitions: Container[int] | None = None,
) -> dict[str, bool]:
    """Map each folder that contains a key from `keys_df` to whether it also contains other rows.

    The keys must be distinct. All adopted files are treated as a single folder.
    """
    snapshot.watch(table, lambda df: semi_join(df, keys_df))
    if not (folders := snapshot.listed(table, partitions)):
        return {}
    # A tag collision is harmless: both folders are rewritten.
    suffix_offset = F.octet_length("_metadata.file_name") + 1 + TAGGED_ROW_BYTES
    tag = F.crc32(
        F.substring(
            F.col("_metadata.file_path").cast("binary"),
            -suffix_offset,
            TAGGED_ROW_BYTES,
        )
    )
    tagged_df = snapshot.scan(table, folders).select(
        *keys_df.columns, tag.alias("_tag")
    )
    flagged_keys_df = keys_df.withColumn("_hit", F.lit(True))
    joined_df = _join_with_prefilter(
        table,
        tagged_df,
        flagged_keys_df,
        keys_df.columns,
        "left",
        share=1 / PREFILTER_SIZE_RATIO,
    )
    counts_df = joined_df.groupBy("_tag").agg(
        F.count("_hit").alias("hits"), F.count("*").alias("rows")
    )
    has_other_rows = dict(
        counts_df.filter("hits > 0").selectExpr("_tag", "hits < rows").collect()
    )

    managed_folders = (folder for folder in folders if not is_adopted(folder))
    folder_tags = {
        folder: zlib.crc32(folder.encode()[-TAGGED_ROW_BYTES:])
        for folder in managed_folders
    }
    affected_folders = {
        folder: has_other_rows[tag]
        for folder, tag in folder_tags.items()
        if tag in has_other_rows
    }
    if has_other_rows.keys() - folder_tags.values():
        affected_folders |= dict.fromkeys(filter(is_adopted, folders), True)
    return affected_folders


def rewrite_without_keys(
    tx: Transaction, table: Table, folders: list[str], keys_df: DataFrame
) -> list[str]:
    """Rewrite the folders without the rows that match `keys_df` and return the new folders."""
    if not folders:
        return []
    is_partitioned = not any(map(is_adopted, folders))
    existing_df = tx.scan_to_write(table, folders)
    remaining_df = _join_with_prefilter(
        table, existing_df, keys_df, keys_df.columns, "left_anti", is_partitioned
    )
    return tx.write(table, remaining_df, grouped=is_partitioned)


def delete(
    tx: Transaction,
    table: Table,
    keys_df: DataFrame,
    partitions: Container[int] | None = None,
) -> None:
    """Delete the stored rows that match a row of `keys_df` on all of its columns.

    The keys must be distinct. A folder whose rows all match is dropped without being read again.
    """
    affected_folders = find_folders_with_keys(tx, table, keys_df, partitions)
    folders_to_rewrite = [
        folder for folder, has_other_rows in affected_folders.items() if has_other_rows
    ]
    tx.swap(
        table,
        affected_folders,
        rewrite_without_keys(tx, table, folders_to_rewrite, keys_df),
    )


def upsert(
    tx: Transaction,
    table: Table,
    df: DataFrame,
    grouped: bool = False,
    partitions: Container[int] | None = None,
) -> list[str]:
    """Upsert rows with distinct keys and return the folders they were written to.

    The rows are written first, so they are computed once and their keys have a known size.
    """
    if new_folders := tx.write(table, df, grouped):
        delete(tx, table, tx.scan(table, new_folders).select(*table.key), partitions)
    tx.swap(table, [], new_folders)
    return new_folders


def insert_new(
    tx: Transaction,
    table: Table,
    df: DataFrame,
    grouped: bool = False,
    partitions: Container[int] | None = None,
    keys_from: DataFrame | None = None,
) -> list[str]:
    """Insert the rows whose key is not yet in the table and return the new folders.

    `keys_from` is an optional DataFrame that contains all keys of `df` and is cheaper to read.
    """
    key_cols = list(table.key)
    keys_df = (df if keys_from is None else keys_from).select(*key_cols)
    tx.watch(table, lambda existing_df: semi_join(existing_df, keys_df))
    if folders := tx.listed(table, partitions):
        existing_keys_df = prefilter_by_row_count(
            tx.scan(table, folders).select(*key_cols), keys_df
        )
        can_broadcast = fits_broadcast(keys_df) or fits_broadcast(existing_keys_df)
        df = df.join(
            existing_keys_df.hint("broadcast" if can_broadcast else "merge"),
            key_cols,
            "left_anti",
        )
        grouped = grouped and can_broadcast
    return tx.append(table, df, grouped)


def update(
    tx: Transaction,
    table: Table,
    changes_df: DataFrame,
    partitions: Container[int] | None = None,
) -> None:
    """Update stored rows by key with the values in `changes_df`, leaving other columns unchanged.

    If `changes_df` includes PARTITION_COLUMN, the join can be co-partitioned. The rows are then
    shuffled only once, with a task count that scales with the size of the folders.
    """
    key_cols = list(table.key)
    partition_cols = (
        [PARTITION_COLUMN] if PARTITION_COLUMN in changes_df.columns else []
    )
    update_cols = [
        column
        for column in changes_df.columns
        if column not in key_cols + partition_cols
    ]
    if affected_folders := list(
        find_folders_with_keys(tx, table, changes_df.select(*key_cols), partitions)
    ):
        is_partitioned = not any(map(is_adopted, affected_folders))
        source_df = changes_df.select(
            *key_cols, *partition_cols, F.struct(*update_cols).alias("_new")
        )
        target_df = tx.scan_to_write(table, affected_folders)
        if partition_cols and is_partitioned and not fits_broadcast(source_df):
            target_df = _join_by_partition(
                table, affected_folders, target_df, source_df
            )
        else:
            target_df = _join_with_prefilter(
                table,
                target_df,
                source_df.drop(PARTITION_COLUMN),
                key_cols,
                "left",
                is_partitioned,
            )
        merged_values = F.coalesce("_new", F.struct(*update_cols))
        updated_df = target_df.withColumns(
            {column: merged_values[column] for column in update_cols}
        )
        tx.swap(
            table, affected_folders, tx.write(table, updated_df, grouped=is_partitioned)
        )


def patch(tx: Transaction, table: Table, df: DataFrame) -> None:
    """Write a merge-on-read patch that overrides all stored rows with the same first key column.

    Intended for tables keyed by customer or product. Their changes are spread across all files, so
    an upsert would rewrite the whole table for every batch. Patches are written to small separate
    folders and are only compacted into the base table once they reach MAX_PATCH_FRACTION of it.
    """
    patch_folders = list(filter(is_patch, tx.folders(table)))
    base_folders = [
        folder for folder in tx.folders(table) if folder not in patch_folders
    ]
    if not base_folders:
        tx.replace(table, df)
        return
    new_folders = tx.write(table, df, kind="patch")
    if patch_folders:
        patches_df = tx.scan(table, patch_folders)
        if estimate_conservative_bytes(
            patches_df
        ) >= MAX_PATCH_FRACTION * estimate_conservative_bytes(
            tx.scan(table, base_folders)
        ):
            tx.replace(table, tx.read(table))
        else:
            unchanged_df = patches_df.join(
                tx.scan(table, new_folders), table.key[0], "left_anti"
            )
            new_folders += tx.write(table, unchanged_df.hint("rebalance"), kind="patch")
    tx.swap(table, patch_folders, new_folders)


def merge_aggregates(
    tx: Transaction, table: Table, df: DataFrame, keep: Column | None = None
) -> None:
    """Add the measures in `df`, whose keys must be distinct, to a stored aggregate table.

    The table's key must determine the partition, so only the partitions present in `df` are read
    and rewritten. Merged rows that fail the `keep` predicate are dropped.
    """
    new_folders = tx.write(table, df)
    affected_folders = (
        tx.folders(table, set(map(partition_of, new_folders))) if new_folders else []
    )
    if affected_folders:
        sum_exprs = (F.sum(c).alias(c) for c in table.columns if c not in table.key)
        totals_df = (
            tx.scan(table, affected_folders + new_folders)
            .groupBy(*table.key)
            .agg(*sum_exprs)
        )
        new_folders = tx.write(
            table, totals_df if keep is None else totals_df.filter(keep)
        )
    tx.swap(table, affected_folders, new_folders)


def filter_unprocessed(
    snapshot: Snapshot, df: DataFrame, key: str, *journals: Table
) -> DataFrame:
    """Return the rows whose `key` is not in any journal table. `key` must be unique in `df`."""
    for journal in filter(snapshot.folders, journals):
        df = df.join(
            prefilter_by_size(snapshot.read(journal), df.select(key)), key, "left_anti"
        )
    return df


def with_merge_actions(
    table: Table, before: Snapshot, after: Snapshot, new_folders: Sequence[str]
) -> DataFrame:
    """Return the table after an upsert that wrote `new_folders`, with an `action` column.

    The action is 'inserted', 'updated' or 'kept'. Unchanged rows are identified by their folder, so
    only the new folders are joined, and only against the folders that the upsert removed.
    """
    current_folders = set(after.folders(table))
    removed_df = before.scan(
        table, sorted(set(before.folders(table)) - current_folders)
    )
    previous_keys_df = removed_df.select(*table.key, F.lit("updated").alias("action"))
    upserted_df = after.scan(table, new_folders).join(
        previous_keys_df, list(table.key), "left"
    )
    unchanged_df = after.scan(
        table, sorted(current_folders - set(new_folders))
    ).withColumn("action", F.lit("kept"))
    return unchanged_df.unionByName(upserted_df.fillna({"action": "inserted"}))


def _join_with_prefilter(
    table: Table,
    target_df: DataFrame,
    source_df: DataFrame,
    on: list[str],
    how: str,
    repartition: bool = False,
    share: float = 1,
) -> DataFrame:
    """Run a left or anti join without shuffling the target rows that a Bloom filter rules out.

    With `repartition`, the shuffled rows are regrouped by table partition after the join. The
    prefilter is skipped if `source_df` has more than `share` times as many rows as `target_df`.
    """
    if fits_broadcast(source_df):
        return target_df.join(F.broadcast(source_df), on, how)
    bloom_filter = BloomFilter(source_df.select(*on), target_df, share)
    # Stored rows are unique on the table's key, but other join keys may be skewed.
    candidates_df = bloom_filter.passed(target_df)
    is_table_key = on == list(table.key)
    # Without the hint, Spark underestimates the size of a wide table's keys and broadcasts them.
    joined_df = (
        candidates_df.join(source_df.hint("merge"), on, how)
        if is_table_key
        else lookup_join(candidates_df, source_df, on, how)
    )
    if repartition and table.layout:
        joined_df = by_partition(table, joined_df)
    return joined_df.unionByName(
        bloom_filter.stopped(target_df), allowMissingColumns=True
    )


def _join_by_partition(
    table: Table, folders: Sequence[str], target_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Left join the folders' rows on key and PARTITION_COLUMN, keeping them grouped by partition.

    Each partition is hashed by key into as many buckets as the largest one needs to fit its tasks.
    """
    spark = target_df.sparkSession
    partition_sizes = Counter()
    for folder in folders:
        partition_sizes[partition_of(folder)] += Location(spark, folder).size()
    # Halve the task size: each task holds both join sides, then sorts the result again to write it.
    task_bytes = get_write_task_bytes(spark) / 2
    bucket = F.pmod(
        F.xxhash64(*table.key),
        F.lit(math.ceil(max(partition_sizes.values()) / task_bytes * 2)),
    )
    num_tasks = max(
        math.ceil(partition_sizes.total() / task_bytes),
        spark.sparkContext.defaultParallelism,
    )

    def repartition_by_bucket(df: DataFrame, partition_expr: str) -> DataFrame:
        shuffle_cols = {
            PARTITION_COLUMN: F.expr(partition_expr).cast("bigint"),
            "_piece": bucket,
        }
        return df.withColumns(shuffle_cols).repartition(num_tasks, *shuffle_cols)

    bloom_filter = BloomFilter(source_df.select(*table.key))
    candidates_df = repartition_by_bucket(bloom_filter.passed(target_df), table.layout)
    join_keys = [PARTITION_COLUMN, "_piece", *table.key]
    joined_df = candidates_df.join(
        repartition_by_bucket(source_df, PARTITION_COLUMN).hint("merge"),
        join_keys,
        "left",
    )
    return joined_df.unionByName(
        bloom_filter.stopped(target_df), allowMissingColumns=True
    )
