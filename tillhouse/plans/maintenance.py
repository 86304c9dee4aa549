"""Warehouse maintenance: compaction and detection of unreferenced folders."""

from __future__ import annotations

from functools import partial

from tillhouse.operators.compaction import compact
from tillhouse.plans.daily_summary import BASELINE_MARKER
from tillhouse.sources.files import Location
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import TABLES_BY_NAME


def compact_tables(warehouse: Warehouse) -> dict[str, int]:
    """Compact the small folders written by loads; return the number compacted per table.

    Each table is committed separately to minimise contention with concurrent loads.
    """
    snapshot = warehouse.snapshot()
    candidates = [
        table for table in TABLES_BY_NAME.values() if len(snapshot.folders(table)) > 1
    ]
    return {
        table.name: warehouse.transact(partial(compact, table=table))
        for table in candidates
    }


def find_unused_folders(warehouse: Warehouse, keep_commits: int) -> list[str]:
    """Return the folders not referenced by any of the last `keep_commits` commits.

    They contain superseded rows and the output of failed loads. The warehouse never deletes them
    itself; that is left to your retention job. Call this only when no load is running, as the
    folders of an in-progress load are not referenced by any commit either.
    """
    if keep_commits < 1:
        raise ValueError("the latest commit must be kept")
    latest = warehouse.snapshot()
    versions = set(range(max(latest.version - keep_commits, 0) + 1, latest.version + 1))
    versions.add(latest.marks.get(BASELINE_MARKER, 0))
    listings = (warehouse.snapshot(version).listing for version in versions)
    referenced = {
        folder
        for listing in listings
        for folders in listing.values()
        for folder in folders
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

    root, candidates = Location(warehouse.spark, warehouse.root), []
    for table in root.names("[!_]*"):
        for name in (root / table).names("{write,patch}-*"):
            write_dir = root / table / name
            partitions = (
                write_dir.names("*=*") if str(write_dir) in referenced_parents else []
            )
            candidates += [str(write_dir / partition) for partition in partitions] or [
                str(write_dir)
            ]
    return [folder for folder in candidates if folder not in referenced]
