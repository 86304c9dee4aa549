"""Dry runs of the fact and mart loads that return results without modifying the location.

If the location has no target fact or mart table, the dry run builds it first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_in_date_range, date_key, day_literal
from tillhouse.operators.merge import with_merge_actions
from tillhouse.plans.control import LoadPlan, LoadMode, compute_watermark
from tillhouse.plans.dimensions import ensure_dimensions
from tillhouse.plans.facts import build_facts_for_plan, stage_facts
from tillhouse.plans.loads import (
    LOOKBACK_DAYS,
    load_facts,
    load_with_lookback,
    restore_star,
)
from tillhouse.plans.mart import MartDimensions, rebuild_mart, upsert_mart
from tillhouse.plans.repair import find_stale_ranges
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Transaction, Warehouse, trial_warehouse
from tillhouse.tables import FACT, INVOICE_FEED, LOAD_LOG, MART, NDS_INVOICE
from tillhouse.views import upsert_invoices, get_latest_invoice_versions


def build_loaded_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Return a trial warehouse fully loaded from the location's normalised layer."""
    warehouse = trial_warehouse(spark, location)
    load_facts(warehouse, initial="1").require()
    return warehouse


def fact_load_full(spark: SparkSession, location: str) -> DataFrame:
    """Return the facts of an initial load: every invoice with cost, tax, total and gross income."""
    return build_loaded_warehouse(spark, location).read(FACT)


def fact_load_incremental(spark: SparkSession, location: str) -> DataFrame:
    """Return the fact rows that the next daily load would append."""
    warehouse = trial_warehouse(spark, location)
    run_concurrently(
        spark,
        lambda: _ensure_fact_restored(warehouse),
        lambda: warehouse.transact(ensure_dimensions),
    )
    result = load_facts(warehouse).require()
    return warehouse.snapshot().scan(FACT, result.fact_folders)


def fact_load_backfill(
    spark: SparkSession,
    location: str,
    start: date = date(2021, 7, 1),
    end: date = date(2021, 9, 30),
) -> DataFrame:
    """Return the fact table backfilled from the invoice feed, with each row's merge action."""
    warehouse = trial_warehouse(spark, location)
    _, versions = run_concurrently(
        spark,
        lambda: warehouse.transact(_ensure_star),
        lambda: _get_versions_between(warehouse, start, end),
    )
    snapshot_before = warehouse.snapshot()
    result = load_facts(warehouse, start=start, end=end, invoices=versions).require()
    return with_merge_actions(
        FACT, snapshot_before, warehouse.snapshot(), result.fact_folders
    )


def fact_load_lookback(
    spark: SparkSession, location: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the fact rows a lookback load writes, given the feed's late and corrected invoices."""
    warehouse = trial_warehouse(spark, location)
    _, watermark, invoices = run_concurrently(
        spark,
        lambda: _ensure_fact_restored(warehouse),
        lambda: compute_watermark(warehouse.read(LOAD_LOG)),
        lambda: _read_corrected_invoices(warehouse),
    )
    snapshot_before = warehouse.snapshot()
    result = load_with_lookback(
        warehouse, days, invoices=invoices, with_mart=False
    ).require()
    facts = with_merge_actions(
        FACT, snapshot_before, warehouse.snapshot(), result.fact_folders
    )

    is_reopened = F.coalesce(
        F.col("date_id") <= date_key(day_literal(watermark)), F.lit(False)
    )
    return facts.filter(F.col("action") != "kept").select(
        "invoice_id",
        "action",
        "date_id",
        "quantity",
        "total",
        is_reopened.alias("reopened"),
    )


def backfill_plan(spark: SparkSession, location: str) -> DataFrame:
    """Return each month's range of loaded dates to backfill for late and corrected invoices."""
    warehouse = trial_warehouse(spark, location)
    _, invoices = run_concurrently(
        spark,
        lambda: _ensure_fact_restored(warehouse),
        lambda: _read_corrected_invoices(warehouse),
    )
    return find_stale_ranges(warehouse.snapshot(), invoices)


def mart_full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales mart fully rebuilt from the fact table, dimensions and calendar."""
    warehouse = trial_warehouse(spark, location)
    warehouse.transact(_ensure_star)
    rebuild_mart(warehouse)
    return warehouse.read(MART)


def mart_range_upsert(
    spark: SparkSession,
    location: str,
    start: date = date(2021, 10, 1),
    end: date = date(2021, 12, 31),
) -> DataFrame:
    """Return the mart after upserting one date range of the feed, with each row's merge action."""
    warehouse = trial_warehouse(spark, location)
    _, versions = run_concurrently(
        spark,
        lambda: warehouse.transact(_ensure_mart),
        lambda: _get_versions_between(warehouse, start, end),
    )
    snapshot_before = warehouse.snapshot()
    added_folders = upsert_mart(warehouse, versions)
    return with_merge_actions(
        MART, snapshot_before, warehouse.snapshot(), added_folders
    )


def _ensure_fact_restored(warehouse: Warehouse) -> None:
    if not warehouse.snapshot().has(FACT):
        restore_star(warehouse, with_mart=False)


def _ensure_star(tx: Transaction) -> None:
    steps = [] if tx.has(FACT) else [lambda: stage_facts(tx, LoadPlan(LoadMode.FULL))]
    run_concurrently(tx.spark, *steps, lambda: ensure_dimensions(tx))


def _ensure_mart(tx: Transaction) -> None:
    ensure_dimensions(tx)
    if not tx.has(MART):
        dimensions = MartDimensions(tx.read)
        facts, is_grouped = build_facts_for_plan(tx, LoadPlan(LoadMode.FULL))
        mart = dimensions.mart_rows(facts, keys_from=tx.read(NDS_INVOICE))
        tx.replace(MART, mart, is_grouped and dimensions.joins_in_place())


def _read_corrected_invoices(warehouse: Warehouse) -> DataFrame:
    return upsert_invoices(warehouse.read(NDS_INVOICE), warehouse.read(INVOICE_FEED))


def _get_versions_between(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    versions = get_latest_invoice_versions(warehouse.read(INVOICE_FEED))
    return materialise(versions.filter(is_in_date_range("invoice_date", start, end)))
