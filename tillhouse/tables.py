"""Schemas, keys and partitioning for every table that the warehouse reads or writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

PRICE = DecimalType(10, 2)
MARGIN = DecimalType(12, 9)
RATING = DecimalType(3, 1)
COST = DecimalType(18, 2)
AMOUNT = DecimalType(18, 4)
INCOME = DecimalType(18, 6)
COST_SUM = DecimalType(38, 2)
AMOUNT_SUM = DecimalType(38, 4)
INCOME_SUM = DecimalType(38, 6)


def partition_by_month(column: str) -> str:
    """Return a SQL expression for monthly partitions (yyyymm). Null dates map to partition 0."""
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


@dataclass(frozen=True)
class Table:
    """A table definition.

    `required` lists the columns that must not be null. `layout` partitions the table into
    directories: it is a SQL expression that returns a row's partition number.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    layout: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def schema(*base_tables: Table, **columns: DataType) -> StructType:
    """Build a schema from the columns of `base_tables`, followed by `columns`."""
    fields = [field for table in base_tables for field in table.schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Fields of a sale in the till exports and of an invoice in the normalised layer.
SALE_FIELDS = {
    "invoice_id": TEXT,
    "branch_name": TEXT,
    "branch_city": TEXT,
    "customer_type": TEXT,
    "gender": TEXT,
    "product_line": TEXT,
    "unit_price": PRICE,
    "quantity": INT,
    "invoice_date": DATE,
    "invoice_time": TEXT,
    "payment": TEXT,
    "gross_margin_percentage": MARGIN,
    "rating": RATING,
}
INVOICE_FOREIGN_KEYS = {
    "branch_id": BIGINT,
    "customer_id": BIGINT,
    "product_id": BIGINT,
}
INVOICE_FIELDS = {
    "invoice_id": TEXT,
    **INVOICE_FOREIGN_KEYS,
    "quantity": INT,
    "invoice_date": DATE,
    "invoice_time": TEXT,
    "payment": TEXT,
    "rating": RATING,
}
INVOICE_DETAIL_COLUMNS = [name for name in INVOICE_FIELDS if name != "invoice_id"]
VALIDITY_FIELDS = {"effective_from": DATE, "effective_to": DATE}
PRICING_FIELDS = {"unit_price": PRICE, "gross_margin_percentage": MARGIN}
DAY_FIELDS = dict.fromkeys(
    ("day", "week_number", "month", "year", "week_day", "holiday"), INT
)
MEASURES = {
    "quantity": INT,
    "tax": AMOUNT,
    "total": AMOUNT,
    "time": TEXT,
    "payment": TEXT,
    **PRICING_FIELDS,
    "cogs": COST,
    "gross_income": INCOME,
    "rating": RATING,
}

# Raw exports and feeds.

EXPORT_LINES = Table(
    "export_lines", schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
)
RAW_INVOICES = Table(
    "raw_invoices",
    schema(
        row_id=BIGINT, **dict.fromkeys(SALE_FIELDS, TEXT), received_at=TIMESTAMP_NTZ
    ),
)
INVOICE_FEED = Table(
    "invoice_feed", schema(feed_id=BIGINT, **INVOICE_FIELDS, received_at=TIMESTAMP_NTZ)
)
CUSTOMER_UPDATES = Table(
    "customer_updates",
    schema(
        update_id=BIGINT,
        customer_id=BIGINT,
        customer_type=TEXT,
        gender=TEXT,
        changed_on=DATE,
        received_at=TIMESTAMP_NTZ,
    ),
)
PRODUCT_UPDATES = Table(
    "product_updates",
    schema(
        update_id=BIGINT,
        product_id=BIGINT,
        **PRICING_FIELDS,
        changed_on=DATE,
        received_at=TIMESTAMP_NTZ,
    ),
)
HOLIDAYS = Table("holidays", schema(holiday_date=DATE, holiday_name=TEXT))

# Staging. `fault` and `reasons` record which row-level validation rules failed. `bad_text` holds
# the raw values of a sale's unparseable fields as JSON.

EXPORT_FILES = Table(
    "export_files", schema(file_name=TEXT, file_no=BIGINT), key=("file_no",)
)
EXPORT_SALES = Table(
    "export_sales",
    schema(file_name=TEXT, line_no=BIGINT, **SALE_FIELDS),
    key=("file_name", "line_no"),
)
CLEAN_SALES = Table(
    "clean_sales", schema(row_id=BIGINT, **SALE_FIELDS, received_at=TIMESTAMP_NTZ)
)
SCREENED_SALES = Table(
    "screened_sales",
    schema(
        row_id=BIGINT, **SALE_FIELDS, **INVOICE_FOREIGN_KEYS, fault=TEXT, bad_text=TEXT
    ),
    key=("row_id",),
)
SCREENED_INVOICES = Table(
    "screened_invoices", schema(INVOICE_FEED, reasons=TEXT), key=("feed_id",)
)
VALID_CORRECTIONS = Table("valid_corrections", schema(INVOICE_FEED), key=("feed_id",))
STAGED_INVOICES = Table(
    "staged_invoices",
    schema(INVOICE_FEED),
    key=("feed_id",),
    layout=partition_by_month("received_at"),
)
PRODUCT_KEYS = Table(
    "product_keys",
    schema(
        product_line=TEXT,
        **PRICING_FIELDS,
        product_id=BIGINT,
        is_new=BOOLEAN,
        first_row_id=BIGINT,
    ),
    key=("product_line", *PRICING_FIELDS),
)

# Quarantine: rejected rows and their rejection reasons.

REJECTED_LINES = Table(
    "rejected_lines", schema(EXPORT_LINES, status=TEXT, **SALE_FIELDS)
)
SKIPPED_FILES = Table("skipped_files", schema(file_name=TEXT), key=("file_name",))
REJECTED_IMPORTS = Table(
    "rejected_imports",
    schema(table_name=TEXT, row_key=TEXT, broken_columns=TEXT, row_json=TEXT),
)
REJECTED_SALES = Table(
    "rejected_sales",
    schema(row_id=BIGINT, **SALE_FIELDS, status=TEXT, bad_text=TEXT),
    key=("row_id",),
)
REJECTED_ARRIVALS = Table(
    "rejected_arrivals", schema(CLEAN_SALES, outcome=TEXT, bad_text=TEXT)
)
REJECTED_INVOICES = Table(
    "rejected_invoices", schema(INVOICE_FEED, reasons=TEXT), key=("feed_id",)
)
REJECTED_CORRECTIONS = Table(
    "rejected_corrections", schema(REJECTED_INVOICES), key=("feed_id",)
)
REJECTED_CUSTOMER_UPDATES = Table(
    "rejected_customer_updates",
    schema(CUSTOMER_UPDATES, reason=TEXT),
    key=("update_id",),
)
REJECTED_PRODUCT_UPDATES = Table(
    "rejected_product_updates", schema(PRODUCT_UPDATES, reason=TEXT), key=("update_id",)
)

# The normalised layer.

NDS_INVOICE = Table(
    "nds_invoice",
    schema(**INVOICE_FIELDS),
    key=("invoice_id",),
    required=("invoice_id", "customer_id", "product_id", "quantity"),
    layout=partition_by_month("invoice_date"),
)
NDS_CUSTOMER = Table(
    "nds_customer",
    schema(customer_id=BIGINT, customer_type=TEXT, gender=TEXT, **VALIDITY_FIELDS),
    key=("customer_id",),
    required=("customer_id", "customer_type", "gender", *VALIDITY_FIELDS),
)
NDS_BRANCH = Table(
    "nds_branch",
    schema(branch_id=BIGINT, branch_name=TEXT, branch_city=TEXT),
    key=("branch_id",),
    required=("branch_id", "branch_name", "branch_city"),
)
NDS_PRODUCT_LINE = Table(
    "nds_product_line",
    schema(product_line_id=BIGINT, product_line_name=TEXT),
    key=("product_line_id",),
    required=("product_line_id", "product_line_name"),
)
NDS_PRODUCT = Table(
    "nds_product",
    schema(
        product_id=BIGINT, product_line_id=BIGINT, **PRICING_FIELDS, **VALIDITY_FIELDS
    ),
    key=("product_id",),
    required=("product_id", "product_line_id", *PRICING_FIELDS, *VALIDITY_FIELDS),
)
INVOICE_PARENTS = {
    "branch_id": NDS_BRANCH,
    "customer_id": NDS_CUSTOMER,
    "product_id": NDS_PRODUCT,
}

# SCD Type 2 history, and the ledgers of accepted updates from which it is derived.

CUSTOMER_HISTORY = Table(
    "customer_history",
    schema(
        customer_id=BIGINT,
        version_no=INT,
        customer_type=TEXT,
        gender=TEXT,
        **VALIDITY_FIELDS,
        is_current=BOOLEAN,
    ),
    key=("customer_id", "version_no"),
)
PRODUCT_HISTORY = Table(
    "product_history",
    schema(
        product_id=BIGINT, **VALIDITY_FIELDS, product_line_id=BIGINT, **PRICING_FIELDS
    ),
    key=("product_id", "effective_from"),
)
CUSTOMER_LEDGER = Table("customer_ledger", schema(CUSTOMER_UPDATES), key=("update_id",))
PRODUCT_LEDGER = Table("product_ledger", schema(PRODUCT_UPDATES), key=("update_id",))

# The star schema and the mart.

DIM_CUSTOMER = Table(
    "dim_customer",
    schema(
        customer_id=BIGINT,
        customer_type=TEXT,
        gender=TEXT,
        customer_category=TEXT,
        **VALIDITY_FIELDS,
    ),
    key=("customer_id",),
)
DIM_BRANCH = Table(
    "dim_branch", schema(NDS_BRANCH, name_too_long=BOOLEAN), key=("branch_id",)
)
DIM_PRODUCT = Table(
    "dim_product",
    schema(product_id=BIGINT, product_line_name=TEXT, **VALIDITY_FIELDS),
    key=("product_id",),
)
DIM_DATE = Table(
    "dim_date", schema(id=INT, date=DATE, ansi_date=TEXT, **DAY_FIELDS), key=("id",)
)
FACT = Table(
    "fact_invoice",
    schema(invoice_id=TEXT, **INVOICE_FOREIGN_KEYS, date_id=INT, **MEASURES),
    key=("invoice_id",),
    layout="coalesce(date_id div 100, 0)",
)
MART = Table(
    "mart_sales",
    schema(
        invoice_id=TEXT,
        branch_name=TEXT,
        branch_city=TEXT,
        customer_type=TEXT,
        customer_gender=TEXT,
        customer_category=TEXT,
        product_line_name=TEXT,
        date=DATE,
        **DAY_FIELDS,
        **MEASURES,
    ),
    key=("invoice_id",),
    layout=partition_by_month("date"),
)

# Load control.

LOAD_LOG = Table(
    "load_log",
    schema(load_date=DATE, start_date_nds=DATE, end_date_nds=DATE, status=TEXT),
)
ERROR_LOG = Table("error_log", schema(logged_on=DATE, job=TEXT, message=TEXT))
FACT_ORPHANS = Table(
    "fact_orphans",
    schema(invoice_id=TEXT, date_id=INT, column_name=TEXT, missing_key=BIGINT),
    key=("invoice_id", "column_name"),
    layout=FACT.layout,
)
UNMATCHED_FACTS = Table("stray_facts", schema(invoice_id=TEXT, date_id=INT))
RETIERED_CUSTOMERS = Table("retiered_customers", schema(customer_id=BIGINT))
ADJUSTMENTS = Table(
    "adjustments",
    schema(
        invoice_id=TEXT,
        date=DATE,
        customer_type=TEXT,
        customer_gender=TEXT,
        **PRICING_FIELDS,
        total=AMOUNT,
        total_change=AMOUNT,
    ),
)

# Summary tables.

DAILY_SUMMARY = Table(
    "daily_summary",
    schema(
        branch_id=BIGINT, date=DATE, invoices=BIGINT, units=BIGINT, total=AMOUNT_SUM
    ),
    key=("branch_id", "date"),
    layout="year(date)",
)
SUMMARY_CORRECTIONS = Table(
    "summary_corrections", schema(INVOICE_FEED), key=("invoice_id",)
)
BUYER_SKETCHES = Table(
    "buyer_sketches",
    schema(branch_city=TEXT, month=DATE, invoices=BIGINT, sketch=BinaryType()),
    key=("branch_city", "month"),
)

# Tables maintained by streaming queries.

ARRIVAL_COUNTS = Table(
    "arrival_counts",
    schema(arrival_date=DATE, outcome=TEXT, row_count=BIGINT),
    key=("arrival_date", "outcome"),
)
LIVE_MART = Table(
    "live_mart",
    schema(
        invoice_id=TEXT,
        feed_id=BIGINT,
        branch_name=TEXT,
        branch_city=TEXT,
        customer_type=TEXT,
        customer_gender=TEXT,
        product_line_name=TEXT,
        date=DATE,
        quantity=INT,
        total=AMOUNT,
        payment=TEXT,
        rating=RATING,
    ),
    key=("invoice_id",),
    layout=partition_by_month("date"),
)
LIVE_HOURLY_SALES = Table(
    "live_hourly_sales",
    schema(
        branch_id=BIGINT,
        hour_start=TIMESTAMP_NTZ,
        invoices=BIGINT,
        units=BIGINT,
        total=AMOUNT_SUM,
    ),
    key=("branch_id", "hour_start"),
    layout=partition_by_month("hour_start"),
)
LIVE_CUSTOMERS = Table(
    "live_customers",
    schema(
        customer_id=BIGINT,
        invoices=BIGINT,
        ltv=BIGINT,
        last_date=DATE,
        customer_category=TEXT,
    ),
    key=("customer_id",),
)
LIVE_PRICES = Table(
    "live_prices",
    schema(product_id=BIGINT, **PRICING_FIELDS, as_of=DATE, last_update_id=BIGINT),
    key=("product_id",),
)

MASTER_DATA = (NDS_BRANCH, NDS_CUSTOMER, NDS_PRODUCT_LINE, NDS_PRODUCT)
NORMALISED_LAYER = (*MASTER_DATA, NDS_INVOICE)
INPUTS = (
    EXPORT_LINES,
    RAW_INVOICES,
    INVOICE_FEED,
    CUSTOMER_UPDATES,
    PRODUCT_UPDATES,
    HOLIDAYS,
    LOAD_LOG,
    *NORMALISED_LAYER,
)
TABLES_BY_NAME = {
    table.name: table for table in list(vars().values()) if isinstance(table, Table)
}
