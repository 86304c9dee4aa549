"""Tests for master data, matching and invoice table loads."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.compare import assert_same_rows, fetch_rows
from tests.samples import make_df, invoice, invoice_id
from tillhouse.functions.dates import OPEN_END_DATE
from tillhouse.plain_sql import read_statement
from tillhouse.plans import master_data, matching
from tillhouse.plans.imports import import_tables
from tillhouse.plans.ingest import cast_sales_fields
from tillhouse.plans.invoices import (
    apply_feed,
    bulk_load,
    nds_invoice_load,
    nds_invoice_upsert,
)
from tillhouse.tables import (
    MASTER_DATA,
    RAW_INVOICES,
)

NEW_MASTER_ROWS_SQL = read_statement("tillhouse.plans", "new_master_rows")
SALE_STATUSES_SQL = read_statement("tillhouse.plans", "sale_statuses")


def make_typed_sales_df(spark, *rows):
    return cast_sales_fields(make_df(spark, RAW_INVOICES, rows))


def fetch_rows_by_key(folder, sql):
    return {key: tuple(values) for key, *values in fetch_rows(folder, sql)}


@pytest.fixture(params=["ordinary", "odd"])
def source(request, spark, spark_at_scale, small_dir, odd_dir):
    return (
        (spark, small_dir) if request.param == "ordinary" else (spark_at_scale, odd_dir)
    )


def test_initial_load_assigns_ids_in_first_seen_order_and_generates_customers(source):
    created = master_data.nds_reference_load(*source).collect()
    derived = [row[:8] for row in created if row.entity != "customer"]
    assert_same_rows(
        derived, fetch_rows(source[1], NEW_MASTER_ROWS_SQL, emptied=MASTER_DATA)
    )

    customers = [row for row in created if row.entity == "customer"]
    assert sorted(row.id for row in customers) == list(range(1, 51))
    assert len({(row.customer_type, row.gender) for row in customers}) == 4
    assert {(row.entity, row.effective_from, row.effective_to) for row in created} == {
        ("branch", None, None),
        ("product_line", None, None),
        ("customer", date(2018, 1, 1), OPEN_END_DATE),
        ("product", date(2019, 1, 1), OPEN_END_DATE),
    }


def test_master_data_extension_adds_only_new_rows(source):
    added = [row[:8] for row in master_data.master_data_extension(*source).collect()]
    assert added
    assert_same_rows(added, fetch_rows(source[1], NEW_MASTER_ROWS_SQL))


def test_product_is_sampled_uniformly_for_each_price(spark, large_dir):
    candidates = defaultdict(dict)
    products_sql = "SELECT unit_price, product_id, product_line_name FROM products"
    for price, product, line in fetch_rows(
        large_dir, f"{products_sql} WHERE product_line_name IS NOT NULL"
    ):
        candidates[price][product] = line

    picks = matching.product_pick_per_price(spark, large_dir).collect()
    assert sorted(pick.unit_price for pick in picks) == sorted(candidates)
    for price, product, line, count, line_count in picks:
        line_by_product = candidates[price]
        assert (line, count, line_count) == (
            line_by_product[product],
            len(line_by_product),
            len(set(line_by_product.values())),
        )
    ambiguous = [pick for pick in picks if pick.candidates > 1]
    expected = sum(1 / pick.candidates for pick in ambiguous)
    for extremum in (min, max):
        hits = sum(
            pick.product_id == extremum(candidates[pick.unit_price])
            for pick in ambiguous
        )
        assert abs(hits - expected) < 4 * math.sqrt(expected)


def test_sales_are_assigned_uniformly_to_matching_customers(spark, large_dir):
    attributes = fetch_rows_by_key(
        large_dir, "SELECT customer_id, customer_type, gender FROM nds_customer"
    )
    pool_sizes = Counter(attributes.values())
    assigned = matching.customer_random_assignment(spark, large_dir).collect()
    raw_sales = fetch_rows(
        large_dir, "SELECT row_id, customer_type, gender FROM raw_invoices"
    )
    assert_same_rows([row[:3] for row in assigned], raw_sales)
    for row in assigned:
        assert row.candidates == pool_sizes[row[1:3]]
        assert (
            attributes[row.customer_id] == row[1:3]
            if row.candidates
            else row.customer_id is None
        )

    for pool_key, size in pool_sizes.items():
        counts = Counter(row.customer_id for row in assigned if row[1:3] == pool_key)
        mean = counts.total() / size
        assert max(counts.values()) <= mean + 6 * math.sqrt(mean) + 10
        assert len(counts) >= 0.95 * size * (1 - math.exp(-mean))


def test_invoice_load_resolves_foreign_keys_or_reports_rejection_reason(source):
    folder = source[1]
    outcomes = nds_invoice_load(*source).collect()
    assert_same_rows(
        [row[:3] + row[6:] for row in outcomes], fetch_rows(folder, SALE_STATUSES_SQL)
    )

    match_columns = "branch_name, customer_type, gender, unit_price"
    expected = fetch_rows_by_key(
        folder, f"SELECT row_id, {match_columns} FROM typed_sales"
    )
    branches = fetch_rows_by_key(
        folder, "SELECT branch_id, branch_name FROM nds_branch"
    )
    customers = fetch_rows_by_key(
        folder, "SELECT customer_id, customer_type, gender FROM nds_customer"
    )
    product_join = "nds_product JOIN nds_product_line USING (product_line_id)"
    prices = fetch_rows_by_key(
        folder, f"SELECT product_id, unit_price FROM {product_join}"
    )
    loaded = [row for row in outcomes if row.status == "loaded"]
    for row in loaded:
        actual = (
            branches[row.branch_id]
            + customers[row.customer_id]
            + prices[row.product_id]
        )
        assert actual == expected[row.row_id]
    products = {row.product_id for row in loaded}
    assert len({prices[product] for product in products}) == len(products) > 1
    assert {row[3:6] for row in outcomes if row.status != "loaded"} == {
        (None, None, None)
    }
