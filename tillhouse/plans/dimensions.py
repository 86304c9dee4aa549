"""The star schema's calendar, customer, branch and product dimensions."""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    iso_weekday,
    iso_year,
)
from tillhouse.functions.tiers import DEFAULT_TIER_THRESHOLDS, Tiers
from tillhouse.plans.control import LoadResult, run_job
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    trial_warehouse,
)
from tillhouse.tables import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    HOLIDAYS,
    NDS_BRANCH,
    NDS_CUSTOMER,
    NDS_INVOICE,
    NDS_PRODUCT,
    NDS_PRODUCT_LINE,
    RETIERED_CUSTOMERS,
    VALIDITY_FIELDS,
    Table,
)
from tillhouse.views import (
    CALENDAR_BOUND_KEYS,
    get_calendar_range,
    get_customers_with_units,
    union_with_label,
    with_holiday_flag,
    with_line_name,
)

DIMENSIONS = {"customer": DIM_CUSTOMER, "branch": DIM_BRANCH, "product": DIM_PRODUCT}

# A dimension is stale when the folder lists of its sources no longer match its stored checksum.
DIMENSION_SOURCES = {
    DIM_DATE: (HOLIDAYS,),
    DIM_CUSTOMER: (NDS_CUSTOMER,),
    DIM_BRANCH: (NDS_BRANCH,),
    DIM_PRODUCT: (NDS_PRODUCT, NDS_PRODUCT_LINE),
}

# Every load broadcasts these columns. Sorting by them on write improves broadcast compression.
MART_ATTRIBUTES = {
    DIM_CUSTOMER: ("customer_type", "gender", "customer_category"),
    DIM_PRODUCT: ("product_line_name",),
}

# Marker keys for the tier thresholds and the checksum of the invoice folders used for tiering.
LOW_MARK = "low tier bound"
HIGH_MARK = "high tier bound"
UNITS_MARK = "source of tiers"


def generate_dates(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Generate a `date` column with one row per day from `first` to `last`, inclusive."""
    if first > last:
        raise ValueError(f"the calendar cannot run from {first} back to {last}")
    offsets = spark.range((last - first).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )


def build_dim_date(tables: Snapshot, first: date, last: date) -> DataFrame:
    """Build the date dimension with one row per day, sorted by date.

    `day`, `week_number` and `year` are ISO values, while `month` is the calendar month: 2016-01-01
    falls in month 1 of year 2015. Group by `year` only together with `week_number`.
    """
    calendar = with_holiday_flag(
        generate_dates(tables.spark, first, last), tables
    ).select(
        date_key("date").alias("id"),
        "date",
        F.col("date").cast("string").alias("ansi_date"),
        iso_weekday("date").alias("day"),
        F.weekofyear("date").alias("week_number"),
        F.month("date").alias("month"),
        iso_year("date").alias("year"),
        (iso_weekday("date") <= 5).cast("int").alias("week_day"),
        "holiday",
    )
    return calendar.coalesce(1).sortWithinPartitions("date")


def build_dim_customer(
    tables: Snapshot, tiers: Tiers = DEFAULT_TIER_THRESHOLDS, as_of: date | None = None
) -> DataFrame:
    """Build the customer dimension, tiered by lifetime units (through `as_of`, if given)."""
    category = tiers.category(F.col("ltv"))
    return get_customers_with_units(tables, as_of).withColumn(
        "customer_category", category
    )


def build_dim_branch(tables: Snapshot) -> DataFrame:
    """Build the branch dimension, flagging names longer than the expected single letter."""
    is_too_long = F.length(F.rtrim("branch_name")) > 1
    return tables.read(NDS_BRANCH).withColumn("name_too_long", is_too_long)


def build_dim_product(tables: Snapshot) -> DataFrame:
    """Build the product dimension with line names. Price and margin belong to the fact table."""
    return with_line_name(tables.read(NDS_PRODUCT), tables)


def get_stored_tiers(tables: Snapshot) -> Tiers:
    """Return the tier thresholds from the last dimension load, falling back to the defaults."""
    return Tiers(
        tables.marks.get(LOW_MARK, DEFAULT_TIER_THRESHOLDS.low),
        tables.marks.get(HIGH_MARK, DEFAULT_TIER_THRESHOLDS.high),
    )


def stage_calendar(tx: Transaction, first: date, last: date) -> None:
    """Overwrite the date dimension and record its date range."""
    _write_dimension(tx, DIM_DATE, build_dim_date(tx, first, last))
    tx.marks.update(zip(CALENDAR_BOUND_KEYS, (first.toordinal(), last.toordinal())))


def stage_customers(
    tx: Transaction, tiers: Tiers | None = None, as_of: date | None = None
) -> None:
    """Overwrite the customer dimension and, if a mart exists, record tier changes."""
    tiers = tiers or get_stored_tiers(tx)
    previous_folders = tx.folders(DIM_CUSTOMER)
    _write_dimension(tx, DIM_CUSTOMER, build_dim_customer(tx, tiers, as_of))
    invoice_checksum = 0 if as_of else _source_checksum(tx, [NDS_INVOICE])
    tx.marks.update(
        {LOW_MARK: tiers.low, HIGH_MARK: tiers.high, UNITS_MARK: invoice_checksum}
    )
    if tx.has(RETIERED_CUSTOMERS):
        old = tx.scan(DIM_CUSTOMER, previous_folders)
        new = tx.read(DIM_CUSTOMER)
        changed = new.join(old, ["customer_id", "customer_category"], "left_anti")
        tx.append(RETIERED_CUSTOMERS, changed)


def stage_dimensions(
    tx: Transaction,
    tiers: Tiers | None = None,
    as_of: date | None = None,
    which: Iterable[Table] = DIMENSIONS.values(),
) -> None:
    """Overwrite the dimensions in `which` (customer, branch and product by default)."""
    steps = {
        DIM_DATE: lambda: stage_calendar(tx, *get_calendar_range(tx)),
        DIM_CUSTOMER: partial(stage_customers, tx, tiers, as_of),
        DIM_BRANCH: lambda: _write_dimension(tx, DIM_BRANCH, build_dim_branch(tx)),
        DIM_PRODUCT: lambda: _write_dimension(tx, DIM_PRODUCT, build_dim_product(tx)),
    }
    run_concurrently(tx.spark, *(steps[dimension] for dimension in which))


def ensure_dimensions(tx: Transaction, retier: bool = False) -> None:
    """Build each dimension that is missing, or whose master data or holidays have changed.

    Otherwise, mart rows for a new product or branch would permanently lack their names. Tiers can
    change with every invoice and need a full scan, so new invoices refresh them only with `retier`.
    """
    stale = {
        dimension
        for dimension, sources in DIMENSION_SOURCES.items()
        if not tx.has(dimension)
        or tx.marks.get(_source_marker_key(dimension)) != _source_checksum(tx, sources)
    }
    if retier and tx.marks.get(UNITS_MARK) != _source_checksum(tx, [NDS_INVOICE]):
        stale.add(DIM_CUSTOMER)
    stage_dimensions(tx, which=stale)


def load_calendar(
    warehouse: Warehouse, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> None:
    """Overwrite the stored date dimension."""
    warehouse.transact(lambda tx: stage_calendar(tx, first, last))


def load_dimensions(
    warehouse: Warehouse,
    tiers: Tiers | None = None,
    *,
    as_of: date | None = None,
    run_date: date | None = None,
) -> LoadResult:
    """Atomically overwrite the customer, branch and product dimensions, logging any failure.

    Tier thresholds passed here are persisted for later loads.
    """
    return run_job(
        warehouse,
        "dimension load",
        lambda tx: stage_dimensions(tx, tiers, as_of),
        run_date,
    )


def calendar_dim_build(
    spark: SparkSession,
    location: str,
    first: date = CALENDAR_START,
    last: date = CALENDAR_END,
) -> DataFrame:
    """Return the date dimension with its date key, ISO week fields, weekday and holiday flags."""
    warehouse = trial_warehouse(spark, location)
    load_calendar(warehouse, first, last)
    return warehouse.read(DIM_DATE)


def dimension_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the customer, branch and product dimensions and return the union of their rows."""
    warehouse = trial_warehouse(spark, location)
    load_dimensions(warehouse).require()
    snapshot = warehouse.snapshot()
    return union_with_label(
        "dimension", {name: snapshot.read(t) for name, t in DIMENSIONS.items()}
    ).select(
        "dimension",
        "id",
        "customer_type",
        "gender",
        "customer_category",
        "branch_name",
        "branch_city",
        "name_too_long",
        "product_line_name",
        *VALIDITY_FIELDS,
    )


def _write_dimension(tx: Transaction, dimension: Table, df: DataFrame) -> None:
    if dimension in MART_ATTRIBUTES:
        df = df.sortWithinPartitions(*MART_ATTRIBUTES[dimension], *dimension.key)
    tx.replace(dimension, df)
    tx.marks[_source_marker_key(dimension)] = _source_checksum(
        tx, DIMENSION_SOURCES[dimension]
    )


def _source_marker_key(dimension: Table) -> str:
    return f"source of {dimension.name}"


def _source_checksum(tables: Snapshot, sources: Iterable[Table]) -> int:
    return zlib.crc32(repr([tables.folders(table) for table in sources]).encode())
