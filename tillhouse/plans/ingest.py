"""Ingest point-of-sale CSV exports as typed sales records."""

from __future__ import annotations

import logging
from collections.abc import Container
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_lines import split_fields, unescape
from tillhouse.functions.rules import (
    all_matching_labels,
    violates_check,
    first_matching_label,
    any_null,
)
from tillhouse.functions.text_forms import FIELD_PATTERNS, parse_field
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.merge import delete, filter_unprocessed
from tillhouse.operators.sequence import add_row_numbers
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import SUFFIX, read_lines, skipped_files
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialise, measured
from tillhouse.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    open_tables,
    trial_warehouse,
)
from tillhouse.tables import (
    EXPORT_FILES,
    EXPORT_LINES,
    EXPORT_SALES,
    RAW_INVOICES,
    REJECTED_LINES,
    SALE_FIELDS,
    SKIPPED_FILES,
    Table,
)
from tillhouse.views import get_max_key

# Maps each field to its header in the point-of-sale export, trimmed and lowercased.
HEADERS = {
    "invoice_id": "invoice id",
    "branch_name": "branch",
    "branch_city": "city",
    "customer_type": "customer type",
    "gender": "gender",
    "product_line": "product line",
    "unit_price": "unit price",
    "quantity": "quantity",
    "invoice_date": "date",
    "invoice_time": "time",
    "payment": "payment",
    "gross_margin_percentage": "gross margin percentage",
    "rating": "rating",
}
OPTIONAL_FIELDS = ("invoice_date", "invoice_time", "payment", "rating")

# A CSV line's row id is its file number times this value, plus its line number. If the warehouse
# also loads `raw_invoices`, their row ids must stay below this value to avoid collisions.
ROW_IDS_PER_FILE = 10**11

logger = logging.getLogger(__name__)


def cast_sales_fields(raw_sales: DataFrame) -> DataFrame:
    """Cast the string fields of exported sales to their target types.

    Adds `unreadable`, the comma-separated names of the fields that failed to parse, and
    `bad_text`, their raw values as JSON.
    """
    raw_columns = {f"_{name}": F.col(name) for name in FIELD_PATTERNS}
    typed = raw_sales.withColumns(
        raw_columns | {name: parse_field(name) for name in SALE_FIELDS}
    )
    with_failures = typed.withColumns(
        {f"_{n}": F.when(F.isnull(n), F.col(f"_{n}")) for n in FIELD_PATTERNS}
    )
    flagged = with_failures.withColumn(
        "unreadable",
        all_matching_labels({n: F.col(f"_{n}") != "" for n in FIELD_PATTERNS}),
    )
    bad_text = F.to_json(
        F.struct(*(F.col(f"_{name}").alias(name) for name in FIELD_PATTERNS))
    )
    return flagged.withColumn(
        "bad_text", F.when(F.col("unreadable") != "", bad_text)
    ).drop(*raw_columns)


def is_invalid_invoice_id() -> Column:
    """Check whether the invoice id is null or does not match the format 999-99-9999."""
    return any_null("invoice_id") | violates_check("invoice_id")


def sale_rejection_reason() -> Column:
    """Return the first row-level rejection reason for a typed sale, or null if it is valid."""
    required = [name for name in SALE_FIELDS if name not in OPTIONAL_FIELDS]
    rejection_rules = {
        "unreadable": F.col("unreadable") != "",
        "bad_id": is_invalid_invoice_id(),
        "incomplete": any_null(*required),
        "bad_value": violates_check("customer_type", "gender", "payment", "rating"),
    }
    return first_matching_label(rejection_rules)


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header field count and the index of each known field (-1 if absent)."""
    names = F.transform(
        split_fields(F.col("line_text")), lambda name: F.lower(F.trim(name))
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", names.alias("names")
    )
    indexes = [
        (F.array_position("names", header) - 1).cast("int").alias(field)
        for field, header in HEADERS.items()
    ]
    field_count = F.array_size("names")
    return headers.select(
        "file_name", field_count.alias("_width"), F.struct(*indexes).alias("_index")
    )


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed sale with `status` 'ok', 'unreadable' or 'malformed'.

    Each file is parsed using its own header. Headers are joined on as a lookup, so even a single
    large file is parsed in parallel. `line_text` is retained only for invalid lines.
    """
    data_lines = lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    with_headers = lookup_join(
        data_lines, measured(parse_file_headers(lines)), "file_name"
    )
    well_formed_fields = F.when(
        F.array_size("_split") == F.col("_width"), F.col("_split")
    )
    raw_sales = (
        with_headers.withColumn("_split", split_fields(F.col("line_text")))
        .withColumn("_fields", well_formed_fields)
        .withColumns(
            {name: unescape(F.get("_fields", f"_index.{name}")) for name in HEADERS}
        )
    )
    rejection_rules = {
        "malformed": F.isnull("_fields"),
        "unreadable": F.col("unreadable") != "",
    }
    parsed = cast_sales_fields(raw_sales).withColumn(
        "status", first_matching_label(rejection_rules, "ok")
    )
    rejected_text = F.when(F.col("status") != "ok", F.col("line_text")).alias(
        "line_text"
    )
    return parsed.select("file_name", "line_no", "status", *SALE_FIELDS, rejected_text)


def stage_lines(tx: Transaction, lines: DataFrame) -> DataFrame:
    """Write valid lines to `export_sales`, quarantine the rest, and return both.

    A file redelivered under the same name replaces its previously ingested lines.
    """
    files = lines.select("file_name").distinct()
    if tx.has(EXPORT_FILES):
        redelivered = materialise(
            files.join(tx.read(EXPORT_FILES), "file_name", "left_semi")
        )
        if not redelivered.isEmpty():
            delete(tx, EXPORT_SALES, redelivered)
            delete(tx, REJECTED_LINES, redelivered)

    def assign_file_numbers() -> None:
        numbered = add_row_numbers(
            files, ["file_name"], "file_no", get_max_key(tx, EXPORT_FILES)
        )
        tx.append(EXPORT_FILES, numbered)

    def parse_and_route() -> DataFrame:
        return tx.route(
            parse_export(lines), F.col("status") == "ok", EXPORT_SALES, REJECTED_LINES
        )

    return run_concurrently(tx.spark, parse_and_route, assign_file_numbers)[0].drop(
        "line_text"
    )


def stage_skipped_files(tx: Transaction, folder: str, suffix: str = SUFFIX) -> None:
    """Log a warning about the folder's skipped files and record each once in `skipped_files`."""
    if paths := skipped_files(tx.spark, folder, suffix):
        logger.warning(
            "%d files under %s are skipped, such as %s", len(paths), folder, paths[0]
        )
        skipped = create_local_dataframe(tx.spark, zip(paths), SKIPPED_FILES.schema)
        if not (
            new_files := filter_unprocessed(tx, skipped, "file_name", SKIPPED_FILES)
        ).isEmpty():
            tx.append(SKIPPED_FILES, new_files)


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Run `stage_lines` in one transaction on lines from a table such as `export_lines`."""
    return warehouse.transact(lambda tx: stage_lines(tx, lines))


def ingest_folder(warehouse: Warehouse, folder: str, suffix: str = SUFFIX) -> DataFrame:
    """Run `stage_lines` in one transaction on a folder's CSV files, and report skipped files."""
    lines = read_lines(warehouse.spark, folder, suffix)

    def stage(tx: Transaction) -> DataFrame:
        steps = partial(stage_lines, tx, lines), partial(
            stage_skipped_files, tx, folder, suffix
        )
        return run_concurrently(tx.spark, *steps)[0]

    return warehouse.transact(stage)


def read_typed_sales(
    tables: Snapshot, source: Table, skip: Container[str] = ()
) -> DataFrame:
    """Read `raw_invoices`, `export_sales` or `clean_sales` in the schema that the loads expect.

    `skip` lists folders to exclude. CSV lines get row ids in arrival order; lines of a
    redelivered file get new ids, so the loads revalidate them.
    """
    sales = tables.scan(
        source, [folder for folder in tables.folders(source) if folder not in skip]
    )
    if source is RAW_INVOICES:
        return cast_sales_fields(sales)
    if source is EXPORT_SALES:
        files = (
            tables.read(EXPORT_FILES)
            .groupBy("file_name")
            .agg(F.max("file_no").alias("number"))
        )
        row_id = F.col("number") * ROW_IDS_PER_FILE + F.col("line_no")
        sales = lookup_join(sales, files, "file_name").withColumn("row_id", row_id)
    return sales.selectExpr(
        "row_id", *SALE_FIELDS, "'' AS unreadable", "string(NULL) AS bad_text"
    )


def export_lines_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the CSV lines in `export_lines` and return typed rows with a status for each line."""
    warehouse = trial_warehouse(spark, location)
    return ingest_lines(warehouse, warehouse.read(EXPORT_LINES))


def raw_invoice_typing(spark: SparkSession, location: str) -> DataFrame:
    """Return exported sales with typed columns and the names of fields that failed to parse."""
    typed = read_typed_sales(open_tables(spark, location), RAW_INVOICES)
    return typed.select("row_id", *SALE_FIELDS, "unreadable")
