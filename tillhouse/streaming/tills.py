"""Stream till CSV files through all layers of an existing warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.control import (
    OK,
    LoadPlan,
    LoadMode,
    get_invoice_date_range,
    log_run,
)
from tillhouse.plans.facts import fact_rows, merge_facts
from tillhouse.plans.ingest import (
    ROW_IDS_PER_FILE,
    sale_rejection_reason,
    stage_lines,
    stage_skipped_files,
    read_typed_sales,
)
from tillhouse.plans.invoices import is_loaded, validate_sales
from tillhouse.plans.loads import stage_star
from tillhouse.plans.master_data import stage_master_data
from tillhouse.plans.matching import attach_foreign_keys
from tillhouse.session import (
    bind_to_session,
    get_session_with_settings,
    run_concurrently,
)
from tillhouse.sources.csv_files import SUFFIX, number_lines, scan_lines
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.runner import create_stream_reader, start_stream
from tillhouse.tables import (
    EXPORT_FILES,
    EXPORT_SALES,
    INVOICE_FOREIGN_KEYS,
    NDS_INVOICE,
    REJECTED_LINES,
)
from tillhouse.views import join_lookup_columns, get_max_key

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 64


def start_till_file_stream(
    warehouse: Warehouse,
    directory: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    suffix: str = SUFFIX,
) -> StreamingQuery:
    """Stream CSV files from a directory, loading each batch through to the mart in one commit.

    The first valid line of each invoice is loaded unless the invoice already exists. It retains its
    own branch, product line, price and margin, and any missing master data is inserted. Other lines
    go to `rejected_lines` with the rejection reason in `status`. Files with a different suffix are
    recorded in `skipped_files` at startup and on every batch.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        run_concurrently(
            tx.spark,
            lambda: stage_till_lines(tx, number_lines(batch_df)),
            lambda: stage_skipped_files(tx, directory, suffix),
        )

    # Cap listing parallelism: by default, every listing starts one task per subdirectory or file.
    listing_session = get_session_with_settings(
        warehouse.spark, {LISTING_TASKS_SETTING: str(LISTING_TASKS)}
    )
    lines = scan_lines(
        create_stream_reader(listing_session, files_per_batch), directory, suffix
    )
    stream_df = bind_to_session(warehouse.spark, lines)
    warehouse.transact(lambda tx: stage_skipped_files(tx, directory, suffix))
    return start_stream(warehouse, "till_files", stream_df, process_batch, every)


def stage_till_lines(tx: Transaction, lines: DataFrame) -> None:
    """Load numbered lines into the normalised layer, fact table and mart, quarantining rejects."""
    existing_dirs = set(tx.folders(EXPORT_SALES))
    first_row_id = (get_max_key(tx, EXPORT_FILES) + 1) * ROW_IDS_PER_FILE
    stage_lines(tx, lines)
    sales = read_typed_sales(tx, EXPORT_SALES, skip=existing_dirs).filter(
        F.col("row_id") >= first_row_id
    )
    sales_with_null_keys = sales.withColumns(
        dict.fromkeys(INVOICE_FOREIGN_KEYS, F.lit(None))
    )
    validated_df = validate_sales(tx, sales_with_null_keys, sale_rejection_reason())
    accepted_df = validated_df.filter(is_loaded()).drop(*INVOICE_FOREIGN_KEYS)

    def load_accepted_sales() -> None:
        stage_master_data(tx, accepted_df)
        new_dirs = tx.append(
            NDS_INVOICE, attach_foreign_keys(accepted_df, tx, by_line=True)
        )
        invoices = tx.scan(NDS_INVOICE, new_dirs)
        stored = invoices.select("invoice_id"), ()
        stage_star(
            tx, lambda: merge_facts(tx, fact_rows(invoices, tx), False, stored=stored)
        )

    def quarantine_rejected_sales() -> None:
        rejected_df = validated_df.filter(~is_loaded()).selectExpr(
            "*",
            f"row_id div {ROW_IDS_PER_FILE} AS file_no",
            f"row_id % {ROW_IDS_PER_FILE} AS line_no",
            "NULL AS line_text",
        )
        tx.append(
            REJECTED_LINES,
            join_lookup_columns(rejected_df, tx, EXPORT_FILES, "file_name"),
        )

    def log_load() -> None:
        log_run(
            tx,
            LoadPlan(
                LoadMode.INCREMENTAL, *get_invoice_date_range(accepted_df, date.today())
            ),
            OK,
            None,
        )

    run_concurrently(tx.spark, load_accepted_sales, quarantine_rejected_sales, log_load)
