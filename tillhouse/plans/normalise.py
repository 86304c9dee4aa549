"""Daily incremental load of new sales into the normalised layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.draws import SEED
from tillhouse.plans.ingest import read_typed_sales
from tillhouse.plans.invoices import stage_sales
from tillhouse.plans.master_data import SYNTHETIC_CUSTOMER_COUNT, stage_master_data
from tillhouse.sources.warehouse import Transaction, Warehouse, trial_warehouse
from tillhouse.tables import NORMALISED_LAYER, PRODUCT_KEYS, RAW_INVOICES, Table


def normalise_new_sales(
    warehouse: Warehouse,
    source: Table,
    *,
    extend_master_data: bool = True,
    by_line: bool = False,
    customers: int = SYNTHETIC_CUSTOMER_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Load the sales added to `source` since the last run; return them with their status.

    Missing branches and products are added in the same commit. Folders already processed are
    skipped. If old rows reappear in a new folder, e.g. after compaction, they are deduplicated
    against the sales journal. With `by_line`, each sale keeps its product line and city.
    """
    checkpoint_key = f"normalised {source.name} of commit"

    def stage(tx: Transaction) -> DataFrame:
        processed_folders = set(
            warehouse.snapshot(tx.marks.get(checkpoint_key, 0)).folders(source)
        )
        sales = read_typed_sales(tx, source, skip=processed_folders)
        if extend_master_data:
            stage_master_data(tx, sales, customers, seed)
        tx.marks[checkpoint_key] = tx.version
        return stage_sales(tx, sales, seed, by_line)

    return warehouse.transact(stage)


def daily_intake_summary(spark: SparkSession, location: str) -> DataFrame:
    """Trial-load exported sales with their master data, and summarise them by month and status."""
    warehouse = trial_warehouse(
        spark, location, RAW_INVOICES, PRODUCT_KEYS, *NORMALISED_LAYER
    )
    outcomes = normalise_new_sales(warehouse, RAW_INVOICES)
    return outcomes.groupBy(month_start("invoice_date").alias("month"), "status").agg(
        F.count("*").alias("sales"), F.sum("quantity").alias("units")
    )
