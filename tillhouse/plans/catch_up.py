"""Resumable historical load in quarterly slices, so an interruption loses at most one slice."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key
from tillhouse.plans.control import (
    LoadPlan,
    LoadMode,
    is_successful_run,
    compute_watermark,
    run_load,
)
from tillhouse.plans.loads import stage_load
from tillhouse.sources.warehouse import Warehouse, trial_warehouse
from tillhouse.tables import AMOUNT_SUM, FACT, LOAD_LOG, NDS_INVOICE, NDS_PRODUCT


def list_invoice_quarters(invoices: DataFrame, through: date = date.max) -> list[Row]:
    """Return sorted (quarter_end, first, last) rows. At most four rows per year are collected."""
    dates_df = (
        invoices.select("invoice_date")
        .filter(F.col("invoice_date") <= through)
        .distinct()
    )
    quarter_end = F.last_day(F.add_months(F.trunc("invoice_date", "quarter"), 2))
    quarters_df = dates_df.groupBy(quarter_end.alias("quarter_end")).agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")
    )
    return sorted(quarters_df.collect())


def plan_next_slice(quarters: list[Row], watermark: date | None) -> LoadPlan | None:
    """Plan a load from the day after the watermark through the next quarter that has invoices.

    Returns None if there is nothing left to load.
    """
    pending_quarters = [
        quarter for quarter in quarters if watermark is None or quarter.last > watermark
    ]
    if not pending_quarters:
        return None
    start = (
        pending_quarters[0].first
        if watermark is None
        else watermark + timedelta(days=1)
    )
    return LoadPlan(
        LoadMode.INCREMENTAL,
        start,
        min(pending_quarters[0].quarter_end, pending_quarters[-1].last),
    )


def load_slices(
    warehouse: Warehouse,
    *,
    through: date = date.max,
    with_mart: bool = True,
    run_date: date | None = None,
) -> Iterator[LoadPlan]:
    """Load one slice per iteration and yield its plan once it is committed with its log row.

    Each iteration reads the watermark from the log, so the job can be resumed at any point.
    Adopted invoices are first partitioned by month, so each slice reads only its own partitions.
    """
    if not warehouse.snapshot().is_laid_out(NDS_INVOICE):
        warehouse.transact(
            lambda tx: tx.replace(
                NDS_INVOICE, tx.read_grouped(NDS_INVOICE), grouped=True
            )
        )
    quarters = list_invoice_quarters(warehouse.read(NDS_INVOICE), through)
    stage_fn = partial(stage_load, with_mart=with_mart)
    while plan := plan_next_slice(
        quarters, compute_watermark(warehouse.read(LOAD_LOG))
    ):
        run_load(warehouse, lambda _: plan, stage_fn, run_date).require()
        yield plan


def catch_up(warehouse: Warehouse, with_mart: bool = True) -> list[LoadPlan]:
    """Load slices until no invoice is dated after the watermark, and return their plans."""
    return list(load_slices(warehouse, with_mart=with_mart))


def catch_up_in_slices(spark: SparkSession, location: str) -> DataFrame:
    """Run a catch-up into an empty fact table and return each slice with cumulative totals."""
    warehouse = trial_warehouse(spark, location, NDS_INVOICE, NDS_PRODUCT)
    catch_up(warehouse, with_mart=False)

    snapshot = warehouse.snapshot()
    slices_df = snapshot.read(LOAD_LOG).filter(is_successful_run())
    quarterly_totals_df = (
        snapshot.read(FACT)
        .groupBy(F.trunc(date_from_key("date_id"), "quarter").alias("quarter"))
        .agg(F.count("*").alias("rows_loaded"), F.sum("total").alias("total"))
    )
    # An unpartitioned window is safe here because there is only one row per quarter.
    quarter_window = Window.orderBy("quarter")
    return slices_df.join(
        quarterly_totals_df, F.trunc("end_date_nds", "quarter") == F.col("quarter")
    ).select(
        F.row_number().over(quarter_window).alias("round_no"),
        F.col("start_date_nds").alias("start_date"),
        F.col("end_date_nds").alias("end_date"),
        "rows_loaded",
        F.sum("rows_loaded").over(quarter_window).alias("fact_rows"),
        F.sum("total").over(quarter_window).cast(AMOUNT_SUM).alias("fact_total"),
    )
