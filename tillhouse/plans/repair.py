"""Detect and backfill loaded dates made stale by late-arriving or corrected invoices."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, day_literal, date_from_key, month_start
from tillhouse.operators.lookup import semi_join
from tillhouse.operators.merge import delete
from tillhouse.plans.control import LoadPlan, compute_watermark
from tillhouse.plans.facts import fact_rows, merge_facts
from tillhouse.plans.loads import load_facts, stage_star
from tillhouse.plans.mart import get_mart_partitions
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tillhouse.tables import (
    FACT,
    FACT_ORPHANS,
    INVOICE_FOREIGN_KEYS,
    LOAD_LOG,
    MART,
    NDS_INVOICE,
)

# Columns copied from an invoice to the fact table, excluding the date.
COPIED_COLUMNS = (
    "invoice_id",
    *INVOICE_FOREIGN_KEYS,
    "quantity",
    "time",
    "payment",
    "rating",
)


def find_stale_ranges(tables: Snapshot, invoices: DataFrame) -> DataFrame:
    """Return each month's date range, through the watermark, in which facts and invoices differ.

    Also counts the `stale_days`, and their `invoices` and `fact_rows`. Instead of joining invoices
    to facts, it XORs 64-bit row hashes per day so that matching rows cancel out. Each side is read
    once and only one row per day is shuffled.
    """
    expected = invoices.withColumns(
        {
            "date_id": date_key("invoice_date"),
            "time": F.col("invoice_time"),
            "wanted": F.lit(True),
        }
    )
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*COPIED_COLUMNS, *map(F.isnull, COPIED_COLUMNS))
    watermark = day_literal(compute_watermark(tables.read(LOAD_LOG)))
    daily_checksums = (
        expected.unionByName(tables.read(FACT), allowMissingColumns=True)
        .filter(F.col("date_id") <= date_key(watermark))
        .groupBy("date_id")
        .agg(
            F.count("wanted").alias("invoices"),
            (F.count("*") - F.count("wanted")).alias("fact_rows"),
            F.bit_xor(row_hash).alias("difference"),
        )
    )
    day = date_from_key("date_id")
    return (
        daily_checksums.filter("difference <> 0 OR invoices <> fact_rows")
        .groupBy(month_start(day).alias("month"))
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            F.count("*").alias("stale_days"),
            F.sum("invoices").alias("invoices"),
            F.sum("fact_rows").alias("fact_rows"),
        )
    )


def repair_star(warehouse: Warehouse, run_date: date | None = None) -> list[LoadPlan]:
    """Backfill each stale range in a separate commit, and return the backfill plans.

    Backfills miss fact rows whose invoice now has a null date, has moved past the watermark or was
    deleted. A final commit reconciles those rows, so a second repair is a no-op.
    """
    tables = warehouse.snapshot()
    stale_ranges = sorted(find_stale_ranges(tables, tables.read(NDS_INVOICE)).collect())
    backfill = partial(load_facts, warehouse, through=date.max, run_date=run_date)
    plans = [
        backfill(start=row.start_date, end=row.end_date).require().plan
        for row in stale_ranges
    ]
    if plans:
        months = {month for plan in plans for month in plan.months}
        warehouse.transact(partial(_reconcile_remaining_facts, months=months))
    return plans


def _reconcile_remaining_facts(tx: Transaction, months: set[int]) -> None:
    """Replace or delete fact rows in `months` that no longer match an invoice on id and date."""
    join_keys = ["invoice_id", "date_id"]
    invoices = tx.read(NDS_INVOICE, months).withColumn(
        "date_id", date_key("invoice_date")
    )
    stale_ids = materialise(
        tx.read(FACT, months)
        .join(invoices, join_keys, "left_anti")
        .select("invoice_id")
    )
    if stale_ids.isEmpty():
        return
    run_concurrently(
        tx.spark,
        lambda: delete(tx, FACT, stale_ids, months),
        lambda: delete(tx, FACT_ORPHANS, stale_ids, months),
        lambda: delete(tx, MART, stale_ids, get_mart_partitions(tx, months)),
    )
    moved_invoices = materialise(semi_join(tx.read(NDS_INVOICE), stale_ids))
    facts = fact_rows(moved_invoices, tx)
    stage_star(
        tx, lambda: merge_facts(tx, facts, replace=False, stored=(stale_ids, ()))
    )
