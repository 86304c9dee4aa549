"""Resolve each sale's customer, branch and product keys from the attributes in the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import SEED, draw
from tillhouse.functions.rules import first_matching_label
from tillhouse.functions.text_forms import parse_field
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sampling import CandidatePools
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialise, measured
from tillhouse.sources.warehouse import Snapshot, open_tables
from tillhouse.tables import (
    NDS_BRANCH,
    NDS_CUSTOMER,
    NDS_PRODUCT,
    NDS_PRODUCT_LINE,
    PRICING_FIELDS,
    RAW_INVOICES,
)
from tillhouse.views import join_lookup_columns

CUSTOMER_ATTRIBUTES = ["customer_type", "gender"]


def read_products_with_lines(tables: Snapshot) -> DataFrame:
    """Read products with their product line name, dropping those with no matching line."""
    products = tables.read(NDS_PRODUCT)
    return join_lookup_columns(
        products, tables, NDS_PRODUCT_LINE, "product_line_name", how="inner"
    )


def pick_product_per_price(tables: Snapshot, seed: int = SEED) -> DataFrame:
    """Pick one random product per unit price, and count the products and lines at that price."""
    sort_key = F.struct(
        draw("product", seed, "product_id"), "product_id", "product_line_name"
    )
    return (
        read_products_with_lines(tables)
        .groupBy("unit_price", "product_line_name")
        .agg(F.min(sort_key).alias("pick"), F.count("*").alias("products"))
        .groupBy("unit_price")
        .agg(
            F.min("pick").product_id.alias("product_id"),
            F.min("pick").product_line_name.alias("product_line_name"),
            F.sum("products").alias("candidates"),
            F.count("*").alias("line_count"),
        )
    )


def build_customer_pools(tables: Snapshot) -> CandidatePools:
    """Group customers into candidate pools by type and gender, the attributes a sale provides."""
    return CandidatePools(tables.read(NDS_CUSTOMER), CUSTOMER_ATTRIBUTES, "customer_id")


def attach_foreign_keys(
    sales: DataFrame, tables: Snapshot, seed: int = SEED, by_line: bool = False
) -> DataFrame:
    """Add product, customer and branch ids to typed sales; unmatched ids are null.

    The customer is sampled from those with the same type and gender. The product is the one picked
    for the sale's price, and the branch is sampled from those with the same name, so a sale's
    product line and city may change. `by_line` preserves both: see `match_branch_and_product`.
    """
    if by_line:
        keyed_sales, pools = run_concurrently(
            tables.spark,
            lambda: match_branch_and_product(sales, tables),
            lambda: build_customer_pools(tables),
        )
        return pools.assign(keyed_sales, "row_id", seed, keys_from=sales).drop(
            "candidates"
        )
    products, *pools = run_concurrently(
        tables.spark,
        lambda: measured(
            pick_product_per_price(tables, seed).select("unit_price", "product_id")
        ),
        lambda: build_customer_pools(tables),
        lambda: CandidatePools(tables.read(NDS_BRANCH), ["branch_name"], "branch_id"),
    )
    keyed_sales = lookup_join(sales, products, "unit_price")
    for pool in pools:
        keyed_sales = pool.assign(keyed_sales, "row_id", seed, keys_from=sales).drop(
            "candidates"
        )
    return keyed_sales


def match_branch_and_product(sales: DataFrame, tables: Snapshot) -> DataFrame:
    """Look up each sale's branch id by name and city, and its product id by line and price.

    Products that also match the sale's margin take priority. Ties resolve to the lowest id.
    """
    branch_keys = ["branch_name", "branch_city"]
    product_keys = ["product_line", "unit_price"]
    branches = (
        tables.read(NDS_BRANCH)
        .groupBy(*branch_keys)
        .agg(F.min("branch_id").alias("branch_id"))
    )
    exact_lookup = materialise(
        read_products_with_lines(tables)
        .groupBy(F.col("product_line_name").alias("product_line"), *PRICING_FIELDS)
        .agg(F.min("product_id").alias("_same_margin"))
    )
    fallback_lookup = exact_lookup.groupBy(*product_keys).agg(
        F.min("_same_margin").alias("_same_price")
    )
    keyed_sales = sales
    for lookup in (branches, exact_lookup, fallback_lookup):
        keyed_sales = lookup_join(
            keyed_sales, lookup, lookup.columns[:-1], keys_from=sales
        )
    product_id = F.coalesce("_same_margin", "_same_price").alias("product_id")
    return keyed_sales.select(*sales.columns, "branch_id", product_id)


def match_products(sales: DataFrame, tables: Snapshot) -> DataFrame:
    """Match typed sales to the lowest product id by line and price, falling back to price only.

    `match_kind` names the rule that matched, and `candidates` counts the products it matched.
    """
    by_line = materialise(
        read_products_with_lines(tables)
        .groupBy(F.col("product_line_name").alias("product_line"), "unit_price")
        .agg(F.count("*").alias("candidates"), F.min("product_id").alias("product_id"))
    )
    by_price = by_line.groupBy("unit_price").agg(
        F.sum("candidates").alias("candidates"),
        F.min("product_id").alias("product_id"),
        F.min_by("product_line", "product_id").alias("product_line"),
    )
    match = F.struct("candidates", "product_id", "product_line")
    exact_lookup = by_line.select(
        "product_line", "unit_price", match.alias("line_and_price")
    )
    fallback_lookup = measured(by_price.select("unit_price", match.alias("price_only")))

    joined = lookup_join(sales, exact_lookup, ["product_line", "unit_price"])
    joined = lookup_join(joined, fallback_lookup, "unit_price", keys_from=sales)
    match_kinds = ("line_and_price", "price_only")
    best_match = F.coalesce(*match_kinds)
    return joined.select(
        *sales.columns,
        first_matching_label(
            {kind: F.isnotnull(kind) for kind in match_kinds}, "none"
        ).alias("match_kind"),
        F.zeroifnull(best_match.candidates).alias("candidates"),
        best_match.product_id.alias("product_id"),
        best_match.product_line.alias("product_line_name"),
    )


def product_pick_per_price(
    spark: SparkSession, location: str, seed: int = SEED
) -> DataFrame:
    """Return the product that the invoice load picks for each price, with candidate counts."""
    return pick_product_per_price(open_tables(spark, location), seed)


def product_match_by_line_and_price(spark: SparkSession, location: str) -> DataFrame:
    """Match each exported sale to a product, preferring one in the same product line."""
    tables = open_tables(spark, location)
    sales = tables.read(RAW_INVOICES).select(
        "row_id", parse_field("product_line"), parse_field("unit_price")
    )
    return match_products(sales, tables).drop("product_line", "unit_price")


def customer_random_assignment(
    spark: SparkSession, location: str, seed: int = SEED
) -> DataFrame:
    """Distribute anonymous exported sales uniformly over customers of the same type and gender."""
    tables = open_tables(spark, location)
    sales = tables.read(RAW_INVOICES).select("row_id", *CUSTOMER_ATTRIBUTES)
    return build_customer_pools(tables).assign(sales, "row_id", seed)
