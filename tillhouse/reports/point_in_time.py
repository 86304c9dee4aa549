"""Point-in-time reports that use historical prices or memberships instead of the stored values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import cogs, safe_divide, revenue, add_tax
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.lookup import prefilter_by_size
from tillhouse.plans.history import CUSTOMERS, PRODUCTS
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, open_tables
from tillhouse.tables import (
    AMOUNT,
    NDS_INVOICE,
    NDS_PRODUCT,
    PRICING_FIELDS,
    VALIDITY_FIELDS,
)
from tillhouse.views import get_priced_sales, get_sales, with_line_name


def invoice_price_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Price each invoice as of its date and compare the result with its stored-price total."""
    tables = open_tables(spark, location)
    price_history = PRODUCTS.versions(tables, stored_price="unit_price").selectExpr(
        "product_id",
        *VALIDITY_FIELDS,
        "unit_price AS price_as_of",
        "stored_price AS unit_price",
    )
    joined = join_as_of(
        tables.read(NDS_INVOICE),
        price_history,
        "product_id",
        "invoice_date",
        timeless=["unit_price"],
    )
    priced_invoices = joined.select(
        "invoice_id",
        "product_id",
        "invoice_date",
        "price_as_of",
        add_tax(F.col("quantity") * F.col("price_as_of"))
        .cast(AMOUNT)
        .alias("total_as_of"),
        add_tax(cogs()).cast(AMOUNT).alias("total_stored"),
    )
    difference = F.col("total_as_of") - F.col("total_stored")
    return priced_invoices.withColumn("difference", difference.cast(AMOUNT))


def sales_by_customer_type_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly sales by customer type as of the sale date, alongside the stored type."""
    tables = open_tables(spark, location)
    type_history = (
        CUSTOMERS.versions(tables, stored_type="customer_type")
        .filter(F.isnotnull("stored_type"))
        .selectExpr(
            "customer_id",
            *VALIDITY_FIELDS,
            "customer_type AS type_as_of",
            "stored_type",
        )
    )
    sales_with_type = join_as_of(
        get_priced_sales(tables),
        type_history,
        "customer_id",
        "invoice_date",
        timeless=["stored_type"],
        keys_from=get_sales(tables),
    )
    month = month_start("invoice_date").alias("month")
    return sales_with_type.groupBy(month, "type_as_of", "stored_type").agg(
        F.count("*").alias("invoices"),
        F.sum("quantity").alias("units"),
        revenue().alias("total"),
    )


def catalog_snapshot_as_of(
    spark: SparkSession, location: str, day: date = date(2020, 12, 31)
) -> DataFrame:
    """Return prices for `day`, both as known at end of day and as restated by backdated changes."""
    tables = open_tables(spark, location)
    updates = PRODUCTS.known_updates(tables)
    pricing = F.struct(*PRICING_FIELDS)
    order_key = F.struct("changed_on", "update_id")
    was_received = F.to_date("received_at") <= day
    latest_pricing = (
        updates.filter(F.col("changed_on") <= day)
        .groupBy("product_id")
        .agg(
            F.max_by(pricing, F.when(was_received, order_key)).alias("known_then"),
            F.max_by(pricing, order_key).alias("known_now"),
        )
    )
    active_products = tables.read(NDS_PRODUCT).filter(
        F.lit(day).between(*map(F.col, VALIDITY_FIELDS))
    )
    known_then = F.coalesce("known_then", pricing)
    known_now = F.coalesce("known_now", pricing)
    return with_line_name(
        active_products.join(latest_pricing, "product_id", "left"), tables
    ).select(
        "product_id",
        "product_line_name",
        known_then.unit_price.alias("price_known_then"),
        known_then.gross_margin_percentage.alias("margin_known_then"),
        known_now.unit_price.alias("price_known_now"),
        known_now.gross_margin_percentage.alias("margin_known_now"),
        (known_then != known_now).alias("restated"),
    )


def find_price_changes(tables: Snapshot) -> DataFrame:
    """Return (product_id, changed_on, old_price, new_price) for days with a net price change."""
    product_window = Window.partitionBy("product_id").orderBy("changed_on")
    old_price = F.coalesce(F.lag("new_price").over(product_window), "unit_price").alias(
        "old_price"
    )
    return (
        PRODUCTS.known_updates(tables)
        .groupBy("product_id", "changed_on")
        .agg(F.max_by("unit_price", "update_id").alias("new_price"))
        .join(tables.read(NDS_PRODUCT), "product_id")
        .select("product_id", "changed_on", old_price, "new_price")
        .filter("old_price <> new_price")
    )


def price_change_effect(
    spark: SparkSession, location: str, days: int = 28
) -> DataFrame:
    """Compare units sold in the `days` days before each price change and from its date onward.

    Sales are aggregated per product and day, then range-joined to the changes using bins of
    `days` days. Each change matches at most three bins of daily rows, however often the product
    is sold or repriced.
    """
    tables = open_tables(spark, location)
    changes = materialise(find_price_changes(tables))
    change_keys = ["product_id", "changed_on"]

    def bin_date(date_col: str, shift_days: int = 0) -> Column:
        return F.floor((F.unix_date(date_col) + shift_days) / days)

    bins = F.sequence(bin_date("changed_on", -days), bin_date("changed_on", days - 1))
    binned_changes = changes.withColumn("period", F.explode(bins))
    join_keys = ["product_id", "period"]
    binned_invoices = tables.read(NDS_INVOICE).withColumn(
        "period", bin_date("invoice_date")
    )
    day_offset = F.datediff("invoice_date", "changed_on")
    units = F.col("units")
    unit_totals = (
        prefilter_by_size(binned_invoices, binned_changes.select(*join_keys))
        .groupBy(*join_keys, "invoice_date")
        .agg(F.sum("quantity").alias("units"))
        .join(binned_changes, join_keys)
        .groupBy(*change_keys)
        .agg(
            F.sum(F.when(day_offset.between(-days, -1), units)).alias("units_before"),
            F.sum(F.when(day_offset.between(0, days - 1), units)).alias("units_after"),
        )
    )
    units_before = F.col("units_before")
    units_after = F.col("units_after")
    effects = changes.join(unit_totals, change_keys, "left").fillna(
        0, ["units_before", "units_after"]
    )
    return effects.withColumn(
        "units_ratio", F.when(units_before > 0, safe_divide(units_after, units_before))
    )
