"""Constraint, referential integrity and validity checks on stored tables and pending feed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.rules import (
    CHECKS,
    violates_check,
    first_matching_label,
    any_null,
)
from tillhouse.operators.constraints import find_orphans
from tillhouse.operators.lookup import star_join
from tillhouse.plans.dimensions import generate_dates
from tillhouse.sources.warehouse import open_tables
from tillhouse.tables import (
    CUSTOMER_UPDATES,
    INVOICE_FEED,
    INVOICE_PARENTS,
    NDS_CUSTOMER,
    NDS_INVOICE,
    NDS_PRODUCT,
    NDS_PRODUCT_LINE,
    PRICING_FIELDS,
    PRODUCT_UPDATES,
    VALIDITY_FIELDS,
    Table,
)
from tillhouse.views import get_calendar_range

# The columns of each feed that map to a non-nullable target column.
REQUIRED_COLUMNS_BY_FEED = {
    INVOICE_FEED: NDS_INVOICE.required,
    CUSTOMER_UPDATES: ("customer_type", "gender", "changed_on"),
    PRODUCT_UPDATES: (*PRICING_FIELDS, "changed_on"),
}


def constraint_violation_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the pending feed rows that would violate each not-null and check constraint."""
    tables = open_tables(spark, location)
    reports = (
        _count_violations(feed, tables.read(feed)) for feed in REQUIRED_COLUMNS_BY_FEED
    )
    return reduce(DataFrame.union, reports)


def foreign_key_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Find foreign keys in stored or pending rows with no match in the parent table or calendar."""
    tables = open_tables(spark, location)

    def read_primary_keys(parent: Table) -> DataFrame:
        return tables.read(parent).select(*parent.key)

    def read_foreign_keys(table: Table, columns: list[str]) -> DataFrame:
        """Read foreign keys. Feeds have no primary key, so their redeliveries are deduplicated."""
        df = tables.read(table).select(table.columns[0], *columns)
        if "invoice_date" in columns:
            df = df.withColumn("invoice_date", date_key("invoice_date"))
        return df if table.key else df.distinct()

    invoice_parents = {
        key: read_primary_keys(parent) for key, parent in INVOICE_PARENTS.items()
    }
    calendar_dates = generate_dates(spark, *get_calendar_range(tables))
    invoice_parents["invoice_date"] = calendar_dates.select(
        date_key("date").alias("id")
    )
    parents_by_table = {
        NDS_INVOICE: invoice_parents,
        INVOICE_FEED: invoice_parents,
        PRODUCT_UPDATES: {"product_id": read_primary_keys(NDS_PRODUCT)},
        NDS_PRODUCT: {"product_line_id": read_primary_keys(NDS_PRODUCT_LINE)},
    }
    reports = (
        find_orphans(read_foreign_keys(table, list(parents)), parents).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, parents in parents_by_table.items()
    )
    return reduce(DataFrame.union, reports)


def validity_window_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find invoices dated outside the validity window of their customer or product."""
    tables = open_tables(spark, location)
    entities = {"customer": NDS_CUSTOMER, "product": NDS_PRODUCT}
    validity_lookups = {
        table.key[0]: tables.read(table).select(
            *table.key, F.struct(*VALIDITY_FIELDS).alias(entity)
        )
        for entity, table in entities.items()
    }
    dated_invoices = tables.read(NDS_INVOICE).filter(F.isnotnull("invoice_date"))
    joined = star_join(dated_invoices, validity_lookups)
    checks = joined.select(
        "invoice_id", F.inline(F.array(*map(_build_validity_check, entities)))
    )
    return checks.filter(F.isnotnull("problem"))


def _count_violations(feed: Table, df: DataFrame) -> DataFrame:
    rules = [
        (column, "not_null", any_null(column))
        for column in REQUIRED_COLUMNS_BY_FEED[feed]
    ]
    rules += [
        (name, "check", violates_check(name)) for name in feed.columns if name in CHECKS
    ]

    # Project before deduplicating redeliveries so only the id and one flag per rule are shuffled.
    flags = [
        is_violated.alias(f"{column}_{rule}") for column, rule, is_violated in rules
    ]
    deduplicated = df.select(F.col(feed.columns[0]).alias("id"), *flags).distinct()
    rule_stats = [
        F.struct(
            F.lit(feed.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(f"{column}_{rule}").alias("rows_failed"),
            F.min(F.when(F.col(f"{column}_{rule}"), F.col("id"))).alias(
                "first_failed_id"
            ),
        )
        for column, rule, _ in rules
    ]
    return deduplicated.agg(F.array(*rule_stats).alias("lines")).select(
        F.inline("lines")
    )


def _build_validity_check(entity: str) -> Column:
    days_early = F.datediff(f"{entity}.effective_from", "invoice_date")
    days_late = F.datediff("invoice_date", f"{entity}.effective_to")
    return F.struct(
        F.lit(entity).alias("entity"),
        F.col(f"{entity}_id").alias("entity_id"),
        "invoice_date",
        first_matching_label(
            {"too_early": days_early > 0, "too_late": days_late > 0}
        ).alias("problem"),
        F.when(days_early > 0, days_early).otherwise(days_late).alias("days_outside"),
    )
