"""Data quality checks on the stored normalised layer, for example after importing it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import CHECKS, violates_check, any_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import open_tables
from tillhouse.tables import (
    NDS_BRANCH,
    NDS_INVOICE,
    NDS_PRODUCT,
    NDS_PRODUCT_LINE,
    NORMALISED_LAYER,
    PRICING_FIELDS,
    Table,
)
from tillhouse.views import union_with_label

# Rows of a master table that match on these columns represent the same entity.
NATURAL_KEYS = {
    NDS_BRANCH: ("branch_name", "branch_city"),
    NDS_PRODUCT_LINE: ("product_line_name",),
    NDS_PRODUCT: ("product_line_id", *PRICING_FIELDS),
}


def stored_constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of each unique, not-null, check and validity rule in the normalised layer.

    For 'unique', every row after the first for a given key counts as a violation.
    """
    tables = open_tables(spark, location)
    reports = (
        _count_violations(table, tables.read(table)) for table in NORMALISED_LAYER
    )
    return reduce(DataFrame.union, reports)


def duplicate_master_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate branches, product lines and products, with the id to keep and invoice count."""
    tables = open_tables(spark, location)
    invoices = tables.read(NDS_INVOICE)
    count = F.count("*").alias("invoices")
    by_product = materialise(invoices.groupBy("product_id").agg(count))
    by_line = by_product.join(tables.read(NDS_PRODUCT), "product_id").groupBy(
        "product_line_id"
    )
    usage = {
        NDS_BRANCH: invoices.groupBy("branch_id").agg(count),
        NDS_PRODUCT_LINE: by_line.agg(F.sum("invoices").alias("invoices")),
        NDS_PRODUCT: by_product,
    }

    def find_duplicates(table: Table) -> DataFrame:
        df, (key,), natural_key = tables.read(table), table.key, NATURAL_KEYS[table]
        groups = df.groupBy(*natural_key).agg(
            F.min(key).alias("keep_id"), F.count("*").alias("copies")
        )
        duplicates = lookup_join(df, groups.filter("copies > 1"), natural_key, "inner")
        with_usage = duplicates.filter(F.col(key) != F.col("keep_id")).join(
            usage[table], key, "left"
        )
        return with_usage.select(
            key, "keep_id", "copies", F.zeroifnull("invoices").alias("invoices")
        )

    return union_with_label(
        "entity",
        {table.name.removeprefix("nds_"): find_duplicates(table) for table in usage},
    )


def _count_violations(table: Table, df: DataFrame) -> DataFrame:
    (key,) = table.key
    violations = {(column, "not_null"): any_null(column) for column in table.required}
    violations |= {
        (name, "check"): violates_check(name)
        for name in table.columns
        if name in CHECKS
    }
    if "effective_to" in table.columns:
        violations["effective_to", "validity"] = F.col("effective_to") < F.col(
            "effective_from"
        )
    violation_counts = {
        rule: F.count_if(condition) for rule, condition in violations.items()
    }
    rule_stats = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            count.alias("rows"),
        )
        for (column, rule), count in violation_counts.items()
    )
    row_checks = df.agg(F.array(*rule_stats).alias("lines")).select(F.inline("lines"))

    # Check uniqueness in a separate aggregation so that only the keys are shuffled.
    unique_check = df.agg(
        F.lit(key), F.lit("unique"), F.count(key) - F.count_distinct(key)
    )
    report = row_checks.union(unique_check).toDF("column_name", "rule", "rows_failed")
    return report.select(F.lit(table.name).alias("table_name"), "*")
