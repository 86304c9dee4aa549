"""Daily sales summary per branch, maintained incrementally as invoice corrections arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.operators.lookup import prefilter_by_size
from tillhouse.operators.merge import merge_aggregates, filter_unprocessed
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    trial_warehouse,
)
from tillhouse.tables import (
    DAILY_SUMMARY,
    INVOICE_FEED,
    NDS_INVOICE,
    NDS_PRODUCT,
    SUMMARY_CORRECTIONS,
)
from tillhouse.views import (
    join_lookup_columns,
    get_latest_invoice_versions,
    is_in_calendar,
)

# Marker for the commit version whose invoices and prices the summary was built from.
BASELINE_MARKER = "daily summary basis"
SUMMARY_INPUT_COLUMNS = ("branch_id", "product_id", "invoice_date", "quantity")


def aggregate_daily_sales(invoices: DataFrame, tables: Snapshot) -> DataFrame:
    """Aggregate invoice count, units and revenue by branch and calendar day, weighted by `sign`."""
    in_calendar = invoices.filter(is_in_calendar(tables))
    return (
        join_lookup_columns(in_calendar, tables, NDS_PRODUCT, "unit_price")
        .withColumn("quantity", F.col("quantity").cast("bigint") * F.col("sign"))
        .groupBy("branch_id", F.col("invoice_date").alias("date"))
        .agg(
            F.sum("sign").alias("invoices"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
            F.zeroifnull(revenue()).alias("total"),
        )
    )


def build_daily_summary(warehouse: Warehouse) -> None:
    """Rebuild the summary from the current contents of `nds_invoice`."""

    def stage(tx: Transaction) -> None:
        tx.replace(
            DAILY_SUMMARY,
            aggregate_daily_sales(
                tx.read(NDS_INVOICE).withColumn("sign", F.lit(1)), tx
            ),
        )
        tx.drop(SUMMARY_CORRECTIONS)
        tx.marks[BASELINE_MARKER] = tx.version

    warehouse.transact(stage)


def correct_daily_summary(warehouse: Warehouse, feed: DataFrame) -> None:
    """Replace each feed invoice's contribution to the summary with that of its latest version.

    Applied versions are tracked, so duplicate or stale feed rows have no effect.
    """

    def stage(tx: Transaction) -> None:
        if BASELINE_MARKER not in tx.marks:
            raise ValueError("there is no daily summary to correct; build it first")
        baseline = warehouse.snapshot(tx.marks[BASELINE_MARKER])
        applied = tx.read(SUMMARY_CORRECTIONS)
        existing = applied.unionByName(
            baseline.read(NDS_INVOICE), allowMissingColumns=True
        )
        unprocessed = filter_unprocessed(
            tx, get_latest_invoice_versions(feed), "feed_id", SUMMARY_CORRECTIONS
        )
        incoming = tx.scan(
            SUMMARY_CORRECTIONS, tx.append(SUMMARY_CORRECTIONS, unprocessed)
        )
        deltas = aggregate_daily_sales(
            materialise(_build_signed_deltas(existing, incoming)), baseline
        )
        merge_aggregates(tx, DAILY_SUMMARY, deltas, keep=F.col("invoices") != 0)

    warehouse.transact(stage)


def daily_summary_upkeep(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily summary corrected by the feed, with each group's previous invoice count."""
    warehouse = trial_warehouse(spark, location)
    build_daily_summary(warehouse)
    before = warehouse.read(DAILY_SUMMARY)
    correct_daily_summary(warehouse, warehouse.read(INVOICE_FEED))
    after = warehouse.read(DAILY_SUMMARY)
    join_condition = [after[key].eqNullSafe(before[key]) for key in DAILY_SUMMARY.key]
    return after.join(before, join_condition, "left").select(
        after["*"], F.zeroifnull(before.invoices).alias("invoices_before")
    )


def _build_signed_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or newer incoming versions with `sign` 1, and those they supersede with -1."""

    def signed_struct(name: str, sign: int) -> Column:
        return F.struct(
            "feed_id", *SUMMARY_INPUT_COLUMNS, F.lit(sign).alias("sign")
        ).alias(name)

    ids = incoming.select("invoice_id")
    current = get_latest_invoice_versions(
        prefilter_by_size(existing, ids).join(ids, "invoice_id", "left_semi")
    )
    return (
        incoming.select("invoice_id", signed_struct("new", 1))
        .join(
            current.select("invoice_id", signed_struct("old", -1)), "invoice_id", "left"
        )
        .filter(F.isnull("old.feed_id") | (F.col("old.feed_id") < F.col("new.feed_id")))
        .select(F.inline(F.array_compact(F.array("new", "old"))))
        .drop("feed_id")
    )
