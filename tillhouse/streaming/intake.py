"""Streaming validation and deduplication of incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.lookup import prefilter_by_size
from tillhouse.operators.merge import merge_aggregates, get_partitions
from tillhouse.plans.ingest import sale_rejection_reason, cast_sales_fields
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.runner import start_stream, run_stream_trial
from tillhouse.tables import (
    ARRIVAL_COUNTS,
    CLEAN_SALES,
    INVOICE_FEED,
    RAW_INVOICES,
    REJECTED_ARRIVALS,
    STAGED_INVOICES,
)


def start_export_validation(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Route exported sales to `clean_sales` or quarantine, and count outcomes per day."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        outcome = F.coalesce(sale_rejection_reason(), F.lit("clean"))
        validated_df = (
            cast_sales_fields(batch_df)
            .withColumn("outcome", outcome)
            .drop("unreadable")
        )
        written_df = tx.route(
            validated_df, F.col("outcome") == "clean", CLEAN_SALES, REJECTED_ARRIVALS
        )
        by_day = written_df.groupBy(
            F.to_date("received_at").alias("arrival_date"), "outcome"
        )
        merge_aggregates(
            tx, ARRIVAL_COUNTS, by_day.agg(F.count("*").alias("row_count"))
        )

    return start_stream(warehouse, "export_validation", raw, process_batch, every)


def start_invoice_dedup(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed, appending the first delivery of each row to `staged_invoices`.

    Redelivered rows are exact duplicates, including `received_at`, so only that month's partition
    of the staging table is scanned, however late they arrive.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        deduplicated_df = batch_df.distinct()
        if tx.folders(STAGED_INVOICES):
            staged_df = tx.read(
                STAGED_INVOICES, get_partitions(STAGED_INVOICES, batch_df)
            )
            existing_df = prefilter_by_size(staged_df, batch_df.select("feed_id"))
            deduplicated_df = deduplicated_df.join(existing_df, "feed_id", "left_anti")
        tx.append(STAGED_INVOICES, deduplicated_df)

    return start_stream(warehouse, "invoice_dedup", feed, process_batch, every)


def stream_export_validation(spark: SparkSession, location: str) -> DataFrame:
    """Stream the full export and return row counts by arrival date and outcome."""
    return run_stream_trial(
        spark, location, start_export_validation, RAW_INVOICES
    ).read(ARRIVAL_COUNTS)


def stream_invoice_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Stream the full invoice feed and return the deduplicated staging table."""
    return run_stream_trial(spark, location, start_invoice_dedup, INVOICE_FEED).read(
        STAGED_INVOICES
    )
