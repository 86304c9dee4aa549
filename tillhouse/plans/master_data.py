"""Derive master data (branches, product lines, products and customers) from sales."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import OPEN_END_DATE
from tillhouse.functions.draws import SEED, draw
from tillhouse.functions.rules import violates_check, any_null
from tillhouse.operators.constraints import validate_constraints
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sequence import add_row_numbers
from tillhouse.plans.ingest import read_typed_sales
from tillhouse.plans.matching import CUSTOMER_ATTRIBUTES, read_products_with_lines
from tillhouse.session import run_concurrently
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    trial_warehouse,
)
from tillhouse.tables import (
    NDS_BRANCH,
    NDS_CUSTOMER,
    NDS_PRODUCT,
    NDS_PRODUCT_LINE,
    PRICING_FIELDS,
    PRODUCT_KEYS,
    RAW_INVOICES,
    VALIDITY_FIELDS,
    Table,
)
from tillhouse.views import get_max_key, union_with_label

# Exports have no customer id, so the initial load generates this many synthetic customers.
SYNTHETIC_CUSTOMER_COUNT = 50

# Effective-from dates for customers and products derived from sales.
CUSTOMERS_VALID_FROM = date(2018, 1, 1)
PRODUCTS_VALID_FROM = date(2019, 1, 1)

# The export columns that form the natural keys of a branch and a product.
BRANCH_ATTRIBUTES = ["branch_name", "branch_city"]
PRODUCT_ATTRIBUTES = ["product_line", *PRICING_FIELDS]


def extract_master_attributes(sales: DataFrame) -> DataFrame:
    """Extract the distinct master data attributes from typed sales in a single pass.

    Each row holds the attributes of a branch, product or customer segment, with its lowest
    `row_id`. The result can be used in place of the sales when deriving master data.
    """
    grouping_sets = [BRANCH_ATTRIBUTES, PRODUCT_ATTRIBUTES, CUSTOMER_ATTRIBUTES]
    grouped = sales.groupingSets(
        grouping_sets, *BRANCH_ATTRIBUTES, *PRODUCT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES
    )
    return materialise(grouped.agg(F.min("row_id").alias("row_id")))


def get_first_occurrences(sales: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each distinct combination of non-null `attributes`, with its `first_row_id`."""
    # Check for nulls inside the aggregate, as a filter would parse the attribute strings twice.
    first_row_id = F.min(F.when(~any_null(*attributes), F.col("row_id")))
    return (
        sales.groupBy(*attributes)
        .agg(first_row_id.alias("first_row_id"))
        .dropna(subset="first_row_id")
    )


def derive_new_entities(
    sales: DataFrame, existing: DataFrame, tables: Snapshot, table: Table
) -> DataFrame:
    """Return the entities in `sales` that are missing from `existing`, matching on its columns.

    They are assigned the table's next surrogate keys, in order of first appearance.
    """
    natural_key = existing.columns
    new_entities = get_first_occurrences(sales, natural_key).join(
        existing.distinct(), natural_key, "left_anti"
    )
    return add_row_numbers(
        new_entities, ["first_row_id"], table.key[0], get_max_key(tables, table)
    )


def generate_new_customers(
    sales: DataFrame, tables: Snapshot, count: int, seed: int = SEED
) -> DataFrame:
    """Generate a customer for each valid (type, gender) segment in `sales` that has none yet.

    An initial load pads the result to `count` customers, assigning the extra ones random segments.
    """
    existing_segments = (
        tables.read(NDS_CUSTOMER).select(*CUSTOMER_ATTRIBUTES).distinct()
    )
    valid_segments = (
        sales.select(*CUSTOMER_ATTRIBUTES)
        .dropna()
        .filter(~violates_check(*CUSTOMER_ATTRIBUTES))
    )
    # Safe to collect: the check constraints on type and gender allow at most four segments.
    segments = sorted(
        valid_segments.distinct()
        .join(existing_segments, CUSTOMER_ATTRIBUTES, "left_anti")
        .collect()
    )
    random.Random(seed).shuffle(segments)
    segment_lookup = create_local_dataframe(
        tables.spark,
        [(index, *segment) for index, segment in enumerate(segments)],
        "kind bigint, customer_type string, gender string",
    )

    max_key = get_max_key(tables, NDS_CUSTOMER)
    random_segment = F.pmod(
        draw("customer kind", seed, "id"), F.lit(max(len(segments), 1))
    )
    customers = tables.spark.range(
        max(len(segments), 0 if max_key else count), numPartitions=1
    ).select(
        (F.col("id") + max_key + 1).alias("customer_id"),
        F.when(F.col("id") < len(segments), F.col("id"))
        .otherwise(random_segment)
        .alias("kind"),
    )
    return customers.join(F.broadcast(segment_lookup), "kind").withColumns(
        _validity_columns(CUSTOMERS_VALID_FROM)
    )


def stage_product_keys(tx: Transaction, sales: DataFrame) -> None:
    """Add any unmapped products in the typed sales to the key map.

    A product already in `nds_product` reuses its lowest id there. New products get consecutive keys
    after the highest key in use, in order of first appearance.
    """
    existing_products = (
        read_products_with_lines(tx)
        .groupBy(F.col("product_line_name").alias("product_line"), *PRICING_FIELDS)
        .agg(F.min("product_id").alias("product_id"))
    )
    unmapped = (
        get_first_occurrences(sales, PRODUCT_ATTRIBUTES)
        .join(tx.read(PRODUCT_KEYS), PRODUCT_ATTRIBUTES, "left_anti")
        .join(existing_products, PRODUCT_ATTRIBUTES, "left")
    )
    max_key = max(
        get_max_key(tx, table, "product_id") for table in (NDS_PRODUCT, PRODUCT_KEYS)
    )
    new_first_order = [F.isnotnull("product_id"), "first_row_id"]
    keys = add_row_numbers(unmapped, new_first_order, "next_id", max_key).withColumns(
        {
            "is_new": F.isnull("product_id"),
            "product_id": F.coalesce("product_id", "next_id"),
        }
    )
    tx.append(PRODUCT_KEYS, keys)


def assign_product_keys(warehouse: Warehouse, sales: DataFrame) -> None:
    """Reserve surrogate keys for the products in typed sales. Assigned keys never change."""
    warehouse.transact(lambda tx: stage_product_keys(tx, sales))


def derive_master_data(
    tx: Transaction, sales: DataFrame, customer_count: int, seed: int
) -> dict[Table, DataFrame]:
    """Derive the rows missing from the four master tables from typed sales; extend the key map."""
    attributes = extract_master_attributes(sales)
    existing_branches = tx.read(NDS_BRANCH).select(*BRANCH_ATTRIBUTES)
    existing_lines = tx.read(NDS_PRODUCT_LINE).toDF("product_line_id", "product_line")
    branches, customers, lines, _ = run_concurrently(
        tx.spark,
        lambda: derive_new_entities(attributes, existing_branches, tx, NDS_BRANCH),
        lambda: generate_new_customers(attributes, tx, customer_count, seed),
        lambda: derive_new_entities(
            attributes, existing_lines.select("product_line"), tx, NDS_PRODUCT_LINE
        ),
        lambda: stage_product_keys(tx, attributes),
    )
    line_ids = (
        existing_lines.unionByName(lines.drop("first_row_id"))
        .groupBy("product_line")
        .agg(F.min("product_line_id").alias("product_line_id"))
    )
    missing_products = tx.read(PRODUCT_KEYS).join(
        tx.read(NDS_PRODUCT), "product_id", "left_anti"
    )
    products = lookup_join(missing_products, line_ids, "product_line", "inner")
    return {
        NDS_BRANCH: branches,
        NDS_CUSTOMER: customers,
        NDS_PRODUCT_LINE: lines.withColumnRenamed("product_line", "product_line_name"),
        NDS_PRODUCT: products.withColumns(_validity_columns(PRODUCTS_VALID_FROM)),
    }


def stage_master_data(
    tx: Transaction,
    sales: DataFrame,
    customer_count: int = SYNTHETIC_CUSTOMER_COUNT,
    seed: int = SEED,
) -> dict[Table, DataFrame]:
    """Validate and append the missing master data rows, and return the rows written per table."""

    def append_rows(table: Table, df: DataFrame) -> tuple[Table, DataFrame]:
        folders = tx.write(table, df)
        # Leave the listing unchanged if there are no new rows, to avoid rebuilding the dimension.
        if not (written := tx.scan(table, folders)).isEmpty():
            validate_constraints(table, written)
            tx.swap(table, [], folders)
        return table, written

    new_rows = derive_master_data(tx, sales, customer_count, seed)
    return dict(
        run_concurrently(
            tx.spark, *(partial(append_rows, *entry) for entry in new_rows.items())
        )
    )


def load_master_data(
    warehouse: Warehouse,
    sales: DataFrame,
    customer_count: int = SYNTHETIC_CUSTOMER_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Load the four master tables from typed sales in one commit; return the new rows.

    The load is idempotent: existing rows keep their keys, and replayed sales add nothing.
    """
    new_rows = warehouse.transact(
        lambda tx: stage_master_data(tx, sales, customer_count, seed)
    )
    entities = {table.name.removeprefix("nds_"): df for table, df in new_rows.items()}
    return union_with_label("entity", entities).select(
        "entity",
        "id",
        "branch_name",
        "branch_city",
        "product_line_name",
        "product_line_id",
        *PRICING_FIELDS,
        *CUSTOMER_ATTRIBUTES,
        *VALIDITY_FIELDS,
    )


def nds_reference_load(
    spark: SparkSession, location: str, seed: int = SEED
) -> DataFrame:
    """Return the master data rows created by an initial load of the export."""
    warehouse = trial_warehouse(spark, location, RAW_INVOICES)
    return load_master_data(
        warehouse, read_typed_sales(warehouse.snapshot(), RAW_INVOICES), seed=seed
    )


def master_data_extension(
    spark: SparkSession, location: str, seed: int = SEED
) -> DataFrame:
    """Return the rows that the export adds to the existing master data."""
    warehouse = trial_warehouse(spark, location)
    return load_master_data(
        warehouse, read_typed_sales(warehouse.snapshot(), RAW_INVOICES), seed=seed
    )


def product_key_assignment(spark: SparkSession, location: str) -> DataFrame:
    """Return the surrogate key of every product in the export, and whether it is new."""
    warehouse = trial_warehouse(spark, location)
    assign_product_keys(warehouse, read_typed_sales(warehouse.snapshot(), RAW_INVOICES))
    return warehouse.read(PRODUCT_KEYS)


def _validity_columns(effective_from: date) -> dict[str, Column]:
    return {
        "effective_from": F.lit(effective_from),
        "effective_to": F.lit(OPEN_END_DATE),
    }
