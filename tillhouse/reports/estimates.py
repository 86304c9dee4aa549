"""Fast reports based on sketches, heavy hitters and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.draws import SEED
from tillhouse.functions.money import cogs, add_tax
from tillhouse.operators.sampling import stratified_sample
from tillhouse.sources.warehouse import (
    Snapshot,
    Warehouse,
    open_tables,
    trial_warehouse,
)
from tillhouse.tables import AMOUNT, BUYER_SKETCHES, COST, NDS_INVOICE
from tillhouse.views import get_priced_sales, get_sales, with_city, with_line_name

# 2**14 registers give a standard error of 0.8% in 8 KB.
SKETCH_BITS = 14

# Grain names, indexed by the grouping ID of a cube over (branch_city, month).
GRAINS = ("city_month", "city", "month", "all")

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def buyer_sketches(tables: Snapshot) -> DataFrame:
    """Return the invoice count and a HyperLogLog sketch of customer IDs per city and month."""
    return (
        with_city(get_sales(tables), tables)
        .groupBy("branch_city", month_start("invoice_date").alias("month"))
        .agg(
            F.count("*").alias("invoices"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )


def store_buyer_sketches(warehouse: Warehouse) -> None:
    """Overwrite the stored sketches, which roll up to coarser grains without an invoice scan."""
    warehouse.transact(lambda tx: tx.replace(BUYER_SKETCHES, buyer_sketches(tx)))


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers at all four grains, merging sketches to avoid double counting."""
    grain = F.get(F.array(*map(F.lit, GRAINS)), F.grouping_id().cast("int"))
    return (
        sketches.cube("branch_city", "month")
        .agg(
            grain.alias("grain"),
            F.sum("invoices").alias("invoices"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("grain", "branch_city", "month", "invoices", "buyers")
    )


def approx_distinct_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers by city and month, by city, by month and overall."""
    warehouse = trial_warehouse(spark, location)
    store_buyer_sketches(warehouse)
    return roll_up_buyers(warehouse.read(BUYER_SKETCHES))


def approx_invoice_total_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of invoice totals per product line and year."""
    tables = open_tables(spark, location)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = (
        with_line_name(get_priced_sales(tables, "inner"), tables)
        .groupBy("product_line_name", F.year("invoice_date").alias("calendar_year"))
        .agg(
            F.count("*").alias("invoices"),
            F.percentile_approx(
                cogs().cast(COST), probabilities, PERCENTILE_ACCURACY
            ).alias("costs"),
        )
    )
    return quantiles.select("*", F.posexplode("costs").alias("place", "cost")).select(
        "product_line_name",
        "calendar_year",
        F.get(F.array(*map(F.lit, PERCENTILES)), "place").alias("percentile"),
        "invoices",
        add_tax(F.col("cost")).cast(AMOUNT).alias("total"),
    )


def frequent_products(
    spark: SparkSession, location: str, one_in: int = 200
) -> DataFrame:
    """Return the products that appear on at least 1 / `one_in` of a year's invoices.

    Counts are exact: partial aggregation already reduces a frequent product to one row per task,
    and the yearly totals reuse the same shuffle.
    """
    product_counts = (
        get_sales(open_tables(spark, location))
        .groupBy(F.year("invoice_date").alias("calendar_year"), "product_id")
        .agg(F.count("*").alias("invoices"))
    )
    # One row per calendar year, so this is small enough to broadcast.
    yearly_counts = product_counts.groupBy("calendar_year").agg(
        F.sum("invoices").alias("year_invoices")
    )
    is_frequent = F.col("invoices") * one_in >= F.col("year_invoices")
    return product_counts.join(F.broadcast(yearly_counts), "calendar_year").filter(
        is_frequent
    )


def stratified_invoice_sample(
    spark: SparkSession, location: str, one_in: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample per branch, with weights that sum to its invoice count."""
    invoices = open_tables(spark, location).read(NDS_INVOICE)
    projected = invoices.select("invoice_id", "branch_id", "invoice_date", "quantity")
    return stratified_sample(projected, "branch_id", "invoice_id", one_in, seed)
