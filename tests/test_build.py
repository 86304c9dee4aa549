"""End-to-end tests for building the warehouse from an export."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, fetch_rows, collect_sorted_rows
from tillhouse.plain_sql import read_statement
from tillhouse.plans.build import (
    build_warehouse,
    warehouse_build_by_line,
    warehouse_build_from_export,
)
from tillhouse.plans.ingest import read_typed_sales
from tillhouse.plans.invoices import apply_feed

LOADED_SALES_SQL = read_statement("tillhouse.plans", "first_valid_sales")


def assert_mart_matches_loaded_sales(mart_df, data_dir, source):
    from_clause = f"FROM ({LOADED_SALES_SQL}) WHERE source = '{source}'"
    actual = mart_df.drop(
        "branch_city", "customer_category", "product_line_name"
    ).collect()
    assert len(actual) > 20
    columns = (
        "invoice_id, branch_name, customer_type, gender, date, holiday, invoice_time, "
    )
    columns += "payment, quantity, unit_price, total, rating"
    assert_same_rows(
        actual,
        fetch_rows(data_dir, f"SELECT {columns} {from_clause} AND date IS NOT NULL"),
    )

    source_branches = set(
        fetch_rows(data_dir, f"SELECT branch_name, branch_city {from_clause}")
    )
    source_products = set(
        fetch_rows(data_dir, f"SELECT unit_price, product_line {from_clause}")
    )
    mart_products = set(collect_sorted_rows(mart_df, "unit_price", "product_line_name"))
    assert (
        set(collect_sorted_rows(mart_df, "branch_name", "branch_city"))
        <= source_branches
    )
    assert mart_products <= source_products and len(dict(mart_products)) == len(
        mart_products
    )
    assert set(collect_sorted_rows(mart_df, "customer_category")) <= {
        ("new",),
        ("constant",),
        ("gold",),
    }


@pytest.mark.parametrize(
    "fixtures", [("spark", "small_dir"), ("spark_at_scale", "odd_dir")]
)
def test_mart_matches_loaded_sales(request, fixtures):
    session, data_dir = map(request.getfixturevalue, fixtures)
    assert_mart_matches_loaded_sales(
        warehouse_build_from_export(session, data_dir), data_dir, "raw"
    )


def test_build_by_line_preserves_product_line_and_city(spark, small_dir):
    mart_df = warehouse_build_by_line(spark, small_dir)
    actual = collect_sorted_rows(
        mart_df, "invoice_id", "branch_city", "product_line_name", "total"
    )
    from_clause = f"FROM ({LOADED_SALES_SQL}) WHERE source = 'raw' AND date IS NOT NULL"
    expected = fetch_rows(
        small_dir, f"SELECT invoice_id, branch_city, product_line, total {from_clause}"
    )
    assert_same_rows(actual, expected)
