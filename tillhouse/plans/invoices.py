"""Load, correct and export the normalised invoice table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import SEED
from tillhouse.functions.rules import (
    all_matching_labels,
    violates_check,
    first_matching_label,
    any_null,
)
from tillhouse.operators.lookup import star_join, semi_join, prefilter_by_keys
from tillhouse.operators.merge import (
    find_folders_with_keys,
    filter_unprocessed,
    rewrite_without_keys,
)
from tillhouse.operators.versions import flag_duplicates
from tillhouse.plans.ingest import is_invalid_invoice_id, read_typed_sales
from tillhouse.plans.matching import attach_foreign_keys
from tillhouse.plans.strays import record_moved_invoices, detect_moved_invoices
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    trial_warehouse,
)
from tillhouse.tables import (
    DATE,
    INVOICE_DETAIL_COLUMNS,
    INVOICE_FEED,
    INVOICE_FIELDS,
    INVOICE_FOREIGN_KEYS,
    INVOICE_PARENTS,
    NDS_INVOICE,
    RAW_INVOICES,
    REJECTED_CORRECTIONS,
    REJECTED_INVOICES,
    REJECTED_SALES,
    SCREENED_INVOICES,
    SCREENED_SALES,
    TEXT,
    VALID_CORRECTIONS,
    Table,
    schema,
)
from tillhouse.views import get_latest_invoice_versions

# Registered in the warehouse like a table, but its single folder holds CSV files.
INVOICE_EXPORT = Table("invoice_export", NDS_INVOICE.schema)

# Files written by a correction carry extra merge metadata columns, hidden from table readers.
MERGED_INVOICES = replace(
    NDS_INVOICE, schema=schema(NDS_INVOICE, action=TEXT, former_date=DATE)
)


def is_loaded() -> Column:
    return F.col("status") == "loaded"


def validate_sales(
    tx: Transaction, sales: DataFrame, rejection_reason: Column
) -> DataFrame:
    """Record sales and their rejection reason in the audit table; return them with `status`.

    The status is the rejection reason if there is one, 'duplicate' if the invoice is already
    stored or appears on an earlier valid row, and 'loaded' otherwise.
    """
    new_folders = tx.append(SCREENED_SALES, sales.withColumn("fault", rejection_reason))
    incoming = tx.scan(SCREENED_SALES, new_folders)
    existing = tx.read(NDS_INVOICE)
    flagged = flag_duplicates(
        incoming, "invoice_id", "row_id", F.isnull("fault"), existing
    )
    status = F.coalesce(
        "fault", first_matching_label({"duplicate": F.col("duplicate")}, "loaded")
    )
    return flagged.withColumn("status", status).drop("fault", "duplicate")


def stage_sales(
    tx: Transaction, sales: DataFrame, seed: int = SEED, by_line: bool = False
) -> DataFrame:
    """Run the steps of `load_sales` within `tx`. For `by_line`, see `attach_foreign_keys`."""
    rejection_rules = {
        # An invoice takes its margin from its product, so an unparseable exported one is allowed.
        "unreadable": ~F.col("unreadable").isin("", "gross_margin_percentage"),
        "bad_id": is_invalid_invoice_id(),
        "constraint": any_null("quantity") | violates_check("payment", "rating"),
        "no_match": any_null(*INVOICE_FOREIGN_KEYS),
    }
    unprocessed = filter_unprocessed(tx, sales, "row_id", SCREENED_SALES)
    results = validate_sales(
        tx,
        attach_foreign_keys(unprocessed, tx, seed, by_line),
        first_matching_label(rejection_rules),
    )
    _append_or_quarantine(tx, results, is_loaded(), REJECTED_SALES)
    return results.withColumns(
        {key: F.when(is_loaded(), F.col(key)) for key in INVOICE_FOREIGN_KEYS}
    )


def load_sales(warehouse: Warehouse, sales: DataFrame, seed: int = SEED) -> DataFrame:
    """Append valid typed sales to `nds_invoice` and quarantine the rest.

    Returns the rows with their status. Any row_id processed by an earlier run is skipped, so
    the load is idempotent; to retry a corrected sale, ingest it again.
    """
    return warehouse.transact(lambda tx: stage_sales(tx, sales, seed))


def validate_feed(feed: DataFrame, tables: Snapshot, *audit_tables: Table) -> DataFrame:
    """Return feed rows with `reasons`: every `nds_invoice` constraint the row violates, or ''.

    Redelivered rows are deduplicated, and rows already in any of `audit_tables` are skipped.
    """
    parents = {
        key: tables.read(parent).select(key, F.lit(True).alias(f"_has_{key}"))
        for key, parent in INVOICE_PARENTS.items()
    }
    rejection_rules = {
        "id": is_invalid_invoice_id(),
        "branch": F.isnotnull("branch_id") & any_null("_has_branch_id"),
        "customer": any_null("_has_customer_id"),
        "product": any_null("_has_product_id"),
        "quantity": any_null("quantity"),
        "payment": violates_check("payment"),
        "rating": violates_check("rating"),
    }
    unprocessed = filter_unprocessed(tables, feed.distinct(), "feed_id", *audit_tables)
    joined = star_join(unprocessed, parents, keys_from=feed)
    return joined.select(
        *feed.columns, all_matching_labels(rejection_rules).alias("reasons")
    )


def bulk_load(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append staged invoices to `nds_invoice` and quarantine those that violate a constraint.

    Returns the rows with `reasons` and `accepted`. Redeliveries are deduplicated, even across runs.
    """

    def stage(tx: Transaction) -> DataFrame:
        new_folders = tx.append(
            SCREENED_INVOICES, validate_feed(feed, tx, SCREENED_INVOICES)
        )
        is_valid = F.col("reasons") == ""
        flagged = flag_duplicates(
            tx.scan(SCREENED_INVOICES, new_folders),
            "invoice_id",
            "feed_id",
            is_valid,
            tx.read(NDS_INVOICE),
        )
        reasons = F.when(F.col("duplicate"), "duplicate").otherwise(F.col("reasons"))
        results = flagged.withColumn("reasons", reasons).drop("duplicate")
        _append_or_quarantine(tx, results, is_valid, REJECTED_INVOICES)
        return results.withColumn("accepted", is_valid)

    return warehouse.transact(stage)


def stage_corrections(tx: Transaction, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one row per invoice) into `nds_invoice` and return the rows written.

    `updates` is read several times. Only its rows are compared with the stored rows to derive
    `action`. Other rows in the affected folders are copied within their month, without a shuffle.
    """
    is_tracking_moves = detect_moved_invoices(tx)
    ids = updates.select("invoice_id")
    affected_folders = list(find_folders_with_keys(tx, NDS_INVOICE, ids))
    new_values = F.struct(*INVOICE_DETAIL_COLUMNS)
    old_values = F.col("old")
    existing = prefilter_by_keys(tx.scan(NDS_INVOICE, affected_folders), ids).select(
        "invoice_id", new_values.alias("old")
    )
    action = first_matching_label(
        {"inserted": old_values.isNull(), "unchanged": old_values == new_values},
        "updated",
    )
    merged = updates.join(existing, "invoice_id", "left").withColumns(
        {"action": action, "former_date": old_values["invoice_date"]}
    )
    merged_folders, retained_folders = run_concurrently(
        tx.spark,
        lambda: tx.write(MERGED_INVOICES, merged),
        lambda: rewrite_without_keys(tx, NDS_INVOICE, affected_folders, ids),
    )
    tx.swap(NDS_INVOICE, affected_folders, [*retained_folders, *merged_folders])
    if is_tracking_moves:
        date_changed = (
            "action = 'updated' AND former_date IS DISTINCT FROM invoice_date"
        )
        moved = tx.scan(MERGED_INVOICES, merged_folders).filter(date_changed)
        record_moved_invoices(
            tx, moved.withColumn("invoice_date", F.col("former_date"))
        )
    return (
        tx.scan(MERGED_INVOICES, merged_folders)
        .drop("former_date")
        .union(_read_unchanged_invoices(tx, retained_folders))
    )


def apply_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert each invoice's latest valid version into `nds_invoice`; quarantine invalid rows.

    Returns the rewritten rows with their `action`. Valid rows are recorded in an audit table, so
    a late-arriving older version does not overwrite a newer one from an earlier run.
    """

    def stage(tx: Transaction) -> DataFrame:
        audit_tables = (VALID_CORRECTIONS, REJECTED_CORRECTIONS)
        history = tx.read(VALID_CORRECTIONS)
        is_valid = F.col("reasons") == ""
        valid = tx.route(
            validate_feed(feed, tx, *audit_tables), is_valid, *audit_tables
        ).filter(is_valid)
        candidates = valid.drop("reasons").unionByName(
            semi_join(history, valid.select("invoice_id"))
        )
        return stage_corrections(
            tx, materialise(get_latest_invoice_versions(candidates))
        )

    return warehouse.transact(stage)


def export_invoices(warehouse: Warehouse) -> str:
    """Write `nds_invoice` as headerless CSV files and return their folder.

    The new folder replaces the previous export atomically, so a loader that is still reading the
    old one is unaffected.
    """

    def stage(tx: Transaction) -> str:
        folder = tx.new_folder(INVOICE_EXPORT)
        write_csv(tx.read(NDS_INVOICE), folder)
        tx.swap(INVOICE_EXPORT, tx.folders(INVOICE_EXPORT), [folder])
        return folder

    return warehouse.transact(stage)


def nds_invoice_load(spark: SparkSession, location: str, seed: int = SEED) -> DataFrame:
    """Load exported sales and return each as a normalised invoice or with its rejection reason."""
    warehouse = trial_warehouse(spark, location)
    results = load_sales(
        warehouse, read_typed_sales(warehouse.snapshot(), RAW_INVOICES), seed
    )
    return results.select("row_id", "status", *INVOICE_FIELDS)


def invoice_bulk_load(spark: SparkSession, location: str) -> DataFrame:
    """Bulk load staged invoices; return whether each was accepted and which rules it violates."""
    warehouse = trial_warehouse(spark, location)
    results = bulk_load(warehouse, warehouse.read(INVOICE_FEED))
    return results.select("feed_id", "invoice_id", "accepted", "reasons")


def nds_invoice_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return the normalised invoices after upserting the feed's late and corrected invoices."""
    warehouse = trial_warehouse(spark, location)
    before = warehouse.snapshot()
    rewritten = apply_feed(warehouse, before.read(INVOICE_FEED))
    unchanged_folders = set(before.folders(NDS_INVOICE)) & set(
        warehouse.snapshot().folders(NDS_INVOICE)
    )
    return rewritten.union(_read_unchanged_invoices(before, sorted(unchanged_folders)))


def invoice_csv_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the normalised invoices to CSV and read them back."""
    folder = export_invoices(trial_warehouse(spark, location))
    return read_csv(spark, folder, INVOICE_EXPORT.schema)


def _read_unchanged_invoices(tables: Snapshot, folders: list[str]) -> DataFrame:
    return tables.scan(NDS_INVOICE, folders).withColumn("action", F.lit("kept"))


def _append_or_quarantine(
    tx: Transaction, df: DataFrame, is_valid: Column, quarantine_table: Table
) -> None:
    run_concurrently(
        tx.spark,
        lambda: tx.append(NDS_INVOICE, df.filter(is_valid)),
        lambda: tx.append(quarantine_table, df.filter(~is_valid)),
    )
