"""Streaming upserts of hourly sales, customer tiers and current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import extract_hour
from tillhouse.functions.money import revenue
from tillhouse.operators.merge import merge_aggregates, patch, filter_unprocessed
from tillhouse.operators.versions import get_latest_records
from tillhouse.plans.dimensions import get_stored_tiers
from tillhouse.plans.history import PRODUCTS
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.runner import start_stream, run_stream_trial
from tillhouse.tables import (
    LIVE_CUSTOMERS,
    LIVE_HOURLY_SALES,
    LIVE_PRICES,
    NDS_CUSTOMER,
    NDS_INVOICE,
    NDS_PRODUCT,
    PRICING_FIELDS,
    PRODUCT_UPDATES,
)
from tillhouse.views import join_lookup_columns, is_in_calendar


def start_hourly_sales(
    warehouse: Warehouse, invoices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly sales per branch. Late invoices are aggregated by their event time."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        hourly_sales = (
            join_lookup_columns(
                batch_df.filter(is_in_calendar(tx)), tx, NDS_PRODUCT, "unit_price"
            )
            .groupBy(*LIVE_HOURLY_SALES.key)
            .agg(
                F.count("*").alias("invoices"),
                F.sum("quantity").alias("units"),
                revenue().alias("total"),
            )
        )
        merge_aggregates(tx, LIVE_HOURLY_SALES, hourly_sales)

    midnight = F.col("invoice_date").cast("timestamp_ntz")
    hour_start = (
        midnight + F.make_dt_interval(hours=extract_hour("invoice_time"))
    ).alias("hour_start")
    projected_df = invoices.select(
        "branch_id", "invoice_date", hour_start, "product_id", "quantity"
    )
    timestamped_df = projected_df.filter(F.isnotnull("hour_start"))
    return start_stream(warehouse, "hourly_sales", timestamped_df, process_batch, every)


def start_customer_tiers(
    warehouse: Warehouse, invoices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's lifetime units and tier, ignoring invoices of unknown customers."""
    tiers = get_stored_tiers(warehouse.snapshot())

    def aggregate_by_customer(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.groupBy("customer_id").agg(
            F.sum("invoices").alias("invoices"),
            F.sum("ltv").alias("ltv"),
            F.max("last_date").alias("last_date"),
        )

    def assign_tier(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.withColumn("customer_category", tiers.category(F.col("ltv")))

    def insert_new_customers(tx: Transaction) -> None:
        new_df = filter_unprocessed(
            tx, tx.read(NDS_CUSTOMER), "customer_id", LIVE_CUSTOMERS
        )
        initial_df = new_df.selectExpr(
            "customer_id", "0 AS invoices", "NULL AS ltv", "NULL AS last_date"
        )
        tx.append(LIVE_CUSTOMERS, assign_tier(initial_df))

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        deltas = aggregate_by_customer(batch_df).join(
            tx.read(NDS_CUSTOMER), "customer_id", "left_semi"
        )
        customer_ids = batch_df.select("customer_id").distinct()
        existing_df = tx.read(LIVE_CUSTOMERS).join(
            customer_ids, "customer_id", "left_semi"
        )
        patch(
            tx,
            LIVE_CUSTOMERS,
            assign_tier(
                aggregate_by_customer(deltas.union(existing_df.select(*deltas.columns)))
            ),
        )

    warehouse.transact(insert_new_customers)
    purchases = invoices.selectExpr(
        "customer_id", "1 AS invoices", "quantity AS ltv", "invoice_date AS last_date"
    )
    return start_stream(warehouse, "customer_tiers", purchases, process_batch, every)


def start_current_prices(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each product's latest price and margin. Backdated updates never overwrite them."""

    def insert_new_products(tx: Transaction) -> None:
        new_df = filter_unprocessed(tx, tx.read(NDS_PRODUCT), "product_id", LIVE_PRICES)
        initial_df = new_df.selectExpr(
            "*", "effective_from AS as_of", "NULL AS last_update_id"
        )
        tx.append(LIVE_PRICES, initial_df)

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        price_updates = PRODUCTS.counting(batch_df, tx).selectExpr(
            "product_id",
            *PRICING_FIELDS,
            "changed_on AS as_of",
            "update_id AS last_update_id",
        )
        product_ids = batch_df.select("product_id").distinct()
        candidates = price_updates.unionByName(
            tx.read(LIVE_PRICES).join(product_ids, "product_id", "left_semi")
        )
        patch(
            tx,
            LIVE_PRICES,
            get_latest_records(candidates, ["product_id"], ["as_of", "last_update_id"]),
        )

    warehouse.transact(insert_new_products)
    return start_stream(warehouse, "current_prices", updates, process_batch, every)


def stream_branch_hourly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Stream all normalised invoices and return hourly sales per branch."""
    warehouse = run_stream_trial(
        spark, location, start_hourly_sales, NDS_INVOICE, NDS_PRODUCT
    )
    return warehouse.read(LIVE_HOURLY_SALES)


def stream_customer_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Stream all normalised invoices and return each customer's lifetime units and tier."""
    warehouse = run_stream_trial(
        spark, location, start_customer_tiers, NDS_INVOICE, NDS_CUSTOMER
    )
    return warehouse.read(LIVE_CUSTOMERS)


def stream_current_prices(spark: SparkSession, location: str) -> DataFrame:
    """Stream all product updates and return the current price list."""
    warehouse = run_stream_trial(
        spark, location, start_current_prices, PRODUCT_UPDATES, NDS_PRODUCT
    )
    return warehouse.read(LIVE_PRICES)
