"""Full warehouse build from a sales export and the holidays table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import SEED
from tillhouse.plans.control import (
    OK,
    LoadPlan,
    LoadMode,
    LoadResult,
    get_invoice_date_range,
    log_run,
    run_job,
)
from tillhouse.plans.dimensions import stage_dimensions
from tillhouse.plans.history import CUSTOMERS, PRODUCTS
from tillhouse.plans.ingest import sale_rejection_reason, read_typed_sales
from tillhouse.plans.invoices import is_loaded, validate_sales
from tillhouse.plans.loads import stage_load
from tillhouse.plans.master_data import SYNTHETIC_CUSTOMER_COUNT, stage_master_data
from tillhouse.plans.matching import attach_foreign_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Transaction, Warehouse, trial_warehouse
from tillhouse.tables import (
    DIM_DATE,
    HOLIDAYS,
    INVOICE_FOREIGN_KEYS,
    MART,
    NDS_INVOICE,
    NORMALISED_LAYER,
    PRODUCT_KEYS,
    RAW_INVOICES,
    REJECTED_CORRECTIONS,
    REJECTED_INVOICES,
    REJECTED_SALES,
    SCREENED_INVOICES,
    SCREENED_SALES,
    VALID_CORRECTIONS,
)

# A build assigns new surrogate keys, so it drops tables that use the old ones, including journals.
KEYED_TABLES = (
    *NORMALISED_LAYER,
    PRODUCT_KEYS,
    MART,
    SCREENED_SALES,
    SCREENED_INVOICES,
    REJECTED_INVOICES,
    VALID_CORRECTIONS,
    REJECTED_CORRECTIONS,
    *(
        table
        for entity in (CUSTOMERS, PRODUCTS)
        for table in (entity.history, entity.ledger, entity.quarantine)
    ),
)


def build_warehouse(
    warehouse: Warehouse,
    sales_df: DataFrame,
    num_customers: int = SYNTHETIC_CUSTOMER_COUNT,
    seed: int = SEED,
    *,
    by_line: bool = False,
    through: date | None = None,
    run_date: date | None = None,
) -> LoadResult:
    """Rebuild the quarantine, normalised layer, dimensions, fact table and mart, and log the run.

    `sales_df` holds typed sales with a `row_id`. The build is a single commit and all randomness
    is seeded, so a rerun produces the same layers. Dates after `through` are not marked as
    loaded. With `by_line`, each sale keeps its original product line and city.
    """

    def stage_build(tx: Transaction) -> None:
        tx.drop(*KEYED_TABLES)
        unkeyed_df = sales_df.withColumns(
            dict.fromkeys(INVOICE_FOREIGN_KEYS, F.lit(None))
        )
        validation_df = validate_sales(tx, unkeyed_df, sale_rejection_reason())
        valid_df = validation_df.filter(is_loaded()).drop(*INVOICE_FOREIGN_KEYS)

        def plan_and_log() -> LoadPlan:
            plan = LoadPlan(LoadMode.FULL, *get_invoice_date_range(valid_df, through))
            log_run(tx, plan, OK, run_date)
            return plan

        def stage_normalised_layer() -> None:
            stage_master_data(tx, valid_df, num_customers, seed)
            tx.replace(NDS_INVOICE, attach_foreign_keys(valid_df, tx, seed, by_line))

        plan, *_ = run_concurrently(
            tx.spark,
            plan_and_log,
            stage_normalised_layer,
            lambda: tx.replace(REJECTED_SALES, validation_df.filter(~is_loaded())),
            lambda: stage_dimensions(tx, which=[DIM_DATE]),
        )
        stage_load(tx, plan)

    return run_job(warehouse, "warehouse build", stage_build, run_date)


def warehouse_build_from_export(
    spark: SparkSession, location: str, seed: int = SEED, by_line: bool = False
) -> DataFrame:
    """Build a trial warehouse from the sales export and return the mart's base columns."""
    warehouse = trial_warehouse(spark, location, RAW_INVOICES, HOLIDAYS)
    sales_df = read_typed_sales(warehouse.snapshot(), RAW_INVOICES)
    build_warehouse(warehouse, sales_df, seed=seed, by_line=by_line).require()
    return select_base_columns(warehouse.read(MART))


def warehouse_build_by_line(spark: SparkSession, location: str) -> DataFrame:
    """Run `warehouse_build_from_export`, preserving each sale's product line and city."""
    return warehouse_build_from_export(spark, location, by_line=True)


def select_base_columns(mart_df: DataFrame) -> DataFrame:
    """Select the mart columns that describe a sale, excluding derived measures."""
    return mart_df.select(
        "invoice_id",
        "branch_name",
        "branch_city",
        "customer_type",
        "customer_gender",
        "customer_category",
        "product_line_name",
        "date",
        "holiday",
        "time",
        "payment",
        "quantity",
        "unit_price",
        "total",
        "rating",
    )
