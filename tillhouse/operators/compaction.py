"""Compaction of the small folders that incremental loads add to a table."""

from __future__ import annotations

from collections import Counter

from tillhouse.sources.files import Location
from tillhouse.sources.warehouse import Transaction, is_patch, partition_of
from tillhouse.tables import Table

SMALL_FOLDER_BYTES = 128 * 2**20


def compact(tx: Transaction, table: Table, small: int = SMALL_FOLDER_BYTES) -> int:
    """Merge each partition's small folders into one and return the number of folders merged.

    Folders of `small` bytes or more are skipped, so the cost does not grow with table size.
    """
    candidates = _find_fragmented_folders(
        table, [folder for folder in tx.listed(table) if not is_patch(folder)]
    )
    to_merge = _find_fragmented_folders(
        table, [f for f in candidates if Location(tx.spark, f).size() < small]
    )
    if to_merge:
        df = tx.scan(table, to_merge)
        tx.swap(
            table,
            to_merge,
            tx.write(table, df if table.layout else df.hint("rebalance")),
        )
    return len(to_merge)


def _find_fragmented_folders(table: Table, folders: list[str]) -> list[str]:
    """Return the folders that share a partition with at least one other folder."""
    partitions = [partition_of(folder) if table.layout else None for folder in folders]
    counts = Counter(partitions)
    return [
        folder
        for folder, partition in zip(folders, partitions)
        if counts[partition] > 1
    ]
