"""Views of the normalised layer shared by loads, reports and models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR_END, CALENDAR_START, day_literal
from tillhouse.functions.money import revenue
from tillhouse.operators.lookup import lookup_join, anti_join
from tillhouse.operators.versions import get_latest_records
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot
from tillhouse.tables import (
    DIM_DATE,
    HOLIDAYS,
    NDS_BRANCH,
    NDS_CUSTOMER,
    NDS_INVOICE,
    NDS_PRODUCT,
    NDS_PRODUCT_LINE,
    PRICING_FIELDS,
    Table,
)

# Keys in `Snapshot.marks` for the date dimension's start and end dates, stored as ordinals.
CALENDAR_BOUND_KEYS = "calendar start", "calendar end"


def get_calendar_range(snapshot: Snapshot) -> tuple[date, date]:
    """Return the date dimension's start and end dates, or the default range if it is empty."""
    if not snapshot.folders(DIM_DATE):
        return CALENDAR_START, CALENDAR_END
    if snapshot.marks.keys() >= set(CALENDAR_BOUND_KEYS):
        return tuple(
            date.fromordinal(snapshot.marks[key]) for key in CALENDAR_BOUND_KEYS
        )
    return tuple(snapshot.read(DIM_DATE).agg(F.min("date"), F.max("date")).first())


def is_in_calendar(
    snapshot: Snapshot, date_col: Column | str = "invoice_date"
) -> Column:
    """Return whether `date_col` is within the calendar range, or null if the date is null."""
    return F.to_date(date_col).between(*map(day_literal, get_calendar_range(snapshot)))


def join_lookup_columns(
    df: DataFrame, snapshot: Snapshot, table: Table, *columns: str, how: str = "left"
) -> DataFrame:
    """Join `columns` from `table` on its key. By default, null or unmatched keys yield nulls."""
    return lookup_join(
        df, snapshot.read(table).select(*table.key, *columns), table.key, how
    )


def with_city(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    return join_lookup_columns(df, snapshot, NDS_BRANCH, "branch_city")


def with_line_name(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    return join_lookup_columns(df, snapshot, NDS_PRODUCT_LINE, "product_line_name")


def with_holiday_flag(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add `holiday`: 1 if `date` is a holiday, else 0. Duplicate holiday entries are ignored."""
    holidays = (
        snapshot.read(HOLIDAYS)
        .selectExpr("holiday_date AS date", "1 AS holiday")
        .distinct()
    )
    return lookup_join(df, holidays, "date").fillna({"holiday": 0})


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, storing each label in `label_col` and aliasing each first column to `id`."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), df[0].alias("id"), *df.columns[1:])
        for label, df in dfs_by_label.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def get_max_key(snapshot: Snapshot, table: Table, column: str | None = None) -> int:
    """Return the maximum of `column` (default: the numeric key), or 0 if the table is empty."""
    if not snapshot.folders(table):
        return 0
    return snapshot.read(table).agg(F.max(column or table.key[0])).first()[0] or 0


def get_customers_with_units(
    snapshot: Snapshot, as_of: date | None = None
) -> DataFrame:
    """Return customers with their total units purchased as `ltv`, null if they have no invoices.

    If `as_of` is given, invoices dated after it are excluded.
    """
    invoices = snapshot.read(NDS_INVOICE)
    if as_of is not None:
        invoices = invoices.filter(
            F.isnull("invoice_date") | (F.col("invoice_date") <= as_of)
        )
    units_per_customer = invoices.groupBy("customer_id").agg(
        F.sum("quantity").alias("ltv")
    )
    return snapshot.read(NDS_CUSTOMER).join(units_per_customer, "customer_id", "left")


def get_sales(snapshot: Snapshot) -> DataFrame:
    """Return the invoices used in reports, filtered to the calendar range to match the mart."""
    return snapshot.read(NDS_INVOICE).filter(is_in_calendar(snapshot))


def get_priced_sales(snapshot: Snapshot, how: str = "left") -> DataFrame:
    """Return sales with product line ID, price and margin; "inner" drops unmatched sales."""
    return join_lookup_columns(
        get_sales(snapshot),
        snapshot,
        NDS_PRODUCT,
        "product_line_id",
        *PRICING_FIELDS,
        how=how,
    )


def aggregate_daily_city_sales(snapshot: Snapshot) -> DataFrame:
    """Return (branch_city, date, invoices, total) for each city and date with sales."""
    return (
        with_city(get_priced_sales(snapshot), snapshot)
        .groupBy("branch_city", F.col("invoice_date").alias("date"))
        .agg(F.count("*").alias("invoices"), F.zeroifnull(revenue()).alias("total"))
    )


def buyer_profiles(snapshot: Snapshot) -> DataFrame:
    """Return (customer_id, recency_days, invoices, total) per buyer, materialised for reuse.

    Recency is the number of days between the customer's last sale and the latest sale overall.
    """
    buyers = materialise(
        get_priced_sales(snapshot)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_date"),
            F.count("*").alias("invoices"),
            F.zeroifnull(revenue()).alias("total"),
        )
    )
    (latest_sale_date,) = buyers.agg(F.max("last_date")).first()
    recency = F.datediff(day_literal(latest_sale_date), "last_date")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "invoices", "total"
    )


def count_invoices_per_day(invoices: DataFrame) -> DataFrame:
    """Return (invoice_date, invoices), counting undated invoices under a null date."""
    return invoices.groupBy("invoice_date").agg(F.count("*").alias("invoices"))


def get_latest_invoice_versions(feed: DataFrame) -> DataFrame:
    """Return the latest record (highest feed_id) for each invoice in a feed, without validation."""
    return get_latest_records(
        feed.filter(F.isnotnull("invoice_id")), ["invoice_id"], ["feed_id"]
    )


def upsert_invoices(invoices: DataFrame, feed: DataFrame) -> DataFrame:
    """Return `invoices` with the feed's latest versions upserted by invoice_id."""
    latest_versions = materialise(
        get_latest_invoice_versions(feed).select(*invoices.columns)
    )
    return anti_join(invoices, latest_versions.select("invoice_id")).unionByName(
        latest_versions
    )
