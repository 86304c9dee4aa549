"""Stream invoices into the fact table and the live mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import cogs, add_tax
from tillhouse.operators.lookup import star_join, semi_join
from tillhouse.operators.merge import get_partitions, upsert
from tillhouse.operators.versions import get_latest_records
from tillhouse.plans.control import OK, LoadPlan, LoadMode, log_run
from tillhouse.plans.facts import fact_rows, merge_facts
from tillhouse.plans.loads import stage_batch
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tillhouse.streaming.runner import start_stream, run_stream_trial
from tillhouse.tables import (
    FACT,
    INVOICE_DETAIL_COLUMNS,
    INVOICE_FEED,
    INVOICE_PARENTS,
    LIVE_MART,
    NDS_INVOICE,
    NDS_PRODUCT,
    NDS_PRODUCT_LINE,
    REJECTED_INVOICES,
    VALIDITY_FIELDS,
)
from tillhouse.views import get_latest_invoice_versions, is_in_calendar, with_line_name


def start_fact_append(
    warehouse: Warehouse, invoices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Price incoming invoices, append each to the fact table once, and log each batch's date range.

    Invoices already in the fact table are skipped regardless of date, and those with a null ID are
    quarantined. If a mart exists, the new rows are added to it in the same commit.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        null_id_count, duplicate_count, *date_range = batch_df.selectExpr(
            "count(*) - count(invoice_id)",
            "count(invoice_id) - count(DISTINCT invoice_id)",
            "min(invoice_date)",
            "max(invoice_date) FILTER (WHERE invoice_date <= current_date())",
        ).first()
        if null_id_count:
            rejected_df = batch_df.selectExpr(
                "*", "NULL feed_id", "NULL received_at", "'id' reasons"
            )
            tx.append(REJECTED_INVOICES, rejected_df.filter(F.isnull("invoice_id")))
            batch_df = batch_df.dropna(subset="invoice_id")
        if duplicate_count:
            batch_df = get_latest_records(
                batch_df, ["invoice_id"], INVOICE_DETAIL_COLUMNS
            )

        def write_facts() -> list[str]:
            return merge_facts(
                tx, fact_rows(batch_df, tx), replace=False, keys_from=batch_df
            )

        run_concurrently(
            tx.spark,
            lambda: stage_batch(tx, write_facts),
            lambda: log_run(
                tx, LoadPlan(LoadMode.INCREMENTAL, *date_range), OK, run_date=None
            ),
        )

    return start_stream(warehouse, "fact_append", invoices, process_batch, every)


def build_streaming_mart_rows(
    versions: DataFrame, snapshot: Snapshot, keys_from: DataFrame
) -> DataFrame:
    """Build live mart rows by enriching invoice versions from the normalised tables."""
    lookups = {
        key: snapshot.read(table).drop(*VALIDITY_FIELDS)
        for key, table in INVOICE_PARENTS.items()
    }
    enriched_df = with_line_name(star_join(versions, lookups, keys_from), snapshot)
    renamed_df = enriched_df.withColumnsRenamed(
        {"gender": "customer_gender", "invoice_date": "date"}
    )
    return renamed_df.withColumn("total", add_tax(cogs())).to(LIVE_MART.schema)


def start_mart_upsert(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each invoice's latest version into `live_mart`. Older versions never overwrite it."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        in_calendar_df = batch_df.filter(is_in_calendar(tx))
        updates = get_latest_invoice_versions(in_calendar_df)
        partitions = None
        if tx.folders(LIVE_MART):
            # A single scan finds both the existing versions and their month partitions.
            matched_df = semi_join(
                tx.read(LIVE_MART), in_calendar_df.select("invoice_id")
            )
            existing_df = materialise(
                matched_df.selectExpr("invoice_id", "feed_id", "date")
            )
            partitions = get_partitions(LIVE_MART, existing_df)
            is_outdated = F.expr("invoice_id = stored_id AND feed_id <= stored_feed_id")
            stored_versions = existing_df.toDF(
                "stored_id", "stored_feed_id", "stored_date"
            )
            updates = updates.join(stored_versions, is_outdated, "left_anti")
        upsert(
            tx,
            LIVE_MART,
            build_streaming_mart_rows(updates, tx, keys_from=in_calendar_df),
            partitions=partitions,
        )

    return start_stream(warehouse, "mart_upsert", feed, process_batch, every)


def stream_fact_append(spark: SparkSession, location: str) -> DataFrame:
    """Stream all normalised invoices into an empty fact table and return it."""
    return run_stream_trial(
        spark, location, start_fact_append, NDS_INVOICE, NDS_PRODUCT
    ).read(FACT)


def stream_mart_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Stream the full invoice feed into an empty live mart and return it."""
    static_tables = (*INVOICE_PARENTS.values(), NDS_PRODUCT_LINE)
    return run_stream_trial(
        spark, location, start_mart_upsert, INVOICE_FEED, *static_tables
    ).read(LIVE_MART)
