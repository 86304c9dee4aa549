"""Track which fact partition holds each invoice, so that loads can avoid a full table scan.

A fact row is in its invoice's month partition unless `stray_facts` says otherwise. The two can
diverge when a correction changes the invoice date, or when facts are loaded from a source other
than `nds_invoice`. Both operations record this as they write. Any other change to `nds_invoice`
shows in its folder listing, which the next load diffs to detect moved invoices. A full load resets
the tracking state.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key
from tillhouse.operators.lookup import semi_join
from tillhouse.operators.merge import get_partitions
from tillhouse.sources.warehouse import Transaction
from tillhouse.tables import FACT, NDS_INVOICE, UNMATCHED_FACTS, Table

# Metadata-only table: lists the `nds_invoice` folders for which move tracking is up to date.
TRACED_INVOICES = Table("traced_invoices", NDS_INVOICE.schema)


def start_move_tracking(tx: Transaction) -> None:
    """Initialise move tracking for a fact table that is empty or about to be overwritten."""
    tx.swap(UNMATCHED_FACTS, tx.listed(UNMATCHED_FACTS), [])
    _sync_traced_invoices(tx)


def detect_moved_invoices(tx: Transaction) -> bool:
    """Record invoices moved or deleted since the last sync. Return False if tracking is off."""
    if not tx.has(TRACED_INVOICES):
        return False
    tracked_folders = set(tx.listed(TRACED_INVOICES))
    current_folders = set(tx.listed(NDS_INVOICE))
    if tracked_folders - current_folders:
        old_keys, new_keys = (
            _select_invoice_date_keys(tx.scan(NDS_INVOICE, sorted(folders)))
            for folders in (
                tracked_folders - current_folders,
                current_folders - tracked_folders,
            )
        )
        tx.append(UNMATCHED_FACTS, old_keys.subtract(new_keys))
    _sync_traced_invoices(tx)
    return True


def record_moved_invoices(tx: Transaction, previous_rows: DataFrame) -> None:
    """Record the previous rows of moved invoices.

    Marks all changes since `detect_moved_invoices` as tracked.
    """
    tx.append(
        UNMATCHED_FACTS, _select_invoice_date_keys(previous_rows).hint("rebalance")
    )
    _sync_traced_invoices(tx)


def record_external_facts(tx: Transaction, fact_folders: Sequence[str]) -> None:
    """Record fact rows not sourced from `nds_invoice`, referencing their folders without copying."""
    tx.swap(UNMATCHED_FACTS, [], fact_folders)


def find_fact_partitions(
    tx: Transaction, ids: DataFrame, invoice_months: Iterable[int]
) -> set[int] | None:
    """Return the fact partitions that may hold the stored invoices `ids` from `invoice_months`.

    None means that all partitions must be scanned.
    """
    if not detect_moved_invoices(tx):
        return None
    tx.watch(UNMATCHED_FACTS, lambda unmatched: semi_join(unmatched, ids))
    if not (folders := tx.listed(UNMATCHED_FACTS)):
        return set(invoice_months)
    return get_partitions(
        FACT, semi_join(tx.scan(UNMATCHED_FACTS, folders), ids)
    ).union(invoice_months)


def _select_invoice_date_keys(invoices: DataFrame) -> DataFrame:
    return invoices.select("invoice_id", date_key("invoice_date").alias("date_id"))


def _sync_traced_invoices(tx: Transaction) -> None:
    tx.swap(TRACED_INVOICES, tx.listed(TRACED_INVOICES), tx.listed(NDS_INVOICE))
