"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from datetime import date

from tests.compare import get_physical_plan
from tests.samples import invoice
from tillhouse.plans.imports import import_tables
from tillhouse.plans.ingest import raw_invoice_typing
from tillhouse.reports.dashboard import dashboard_filtered_kpis
from tillhouse.reports.places import branch_monthly_statement
from tillhouse.reports.products import top_products_per_branch


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def get_invoice_scan(df):
    """Return the physical plan's invoice scan node, expecting exactly one."""
    (scan,) = (
        node for node in get_physical_plan(df).split("\n\n") if "/nds_invoice" in node
    )
    return scan


def test_report_prunes_columns_and_pushes_down_date_filter(any_spark, odd_dir):
    scan = get_invoice_scan(branch_monthly_statement(any_spark, odd_dir))
    assert (
        "struct<branch_id:bigint,product_id:bigint,quantity:int,invoice_date:date>"
        in scan
    )
    assert "GreaterThanOrEqual(invoice_date,2010-01-01)" in scan


def test_dashboard_filters_are_pushed_down(any_spark, odd_dir):
    scan = get_invoice_scan(
        dashboard_filtered_kpis(any_spark, odd_dir, payments=["Cash"])
    )
    assert (
        "EqualTo(payment,Cash)" in scan
        and "LessThanOrEqual(invoice_date,2020-12-31)" in scan
    )


def test_type_casting_does_not_shuffle(spark, small_dir):
    assert count_shuffles(raw_invoice_typing(spark, small_dir)) == 0


def test_top_products_applies_partial_limit_before_ranking_shuffle(spark, small_dir):
    report_df = top_products_per_branch(spark, small_dir)
    assert count_shuffles(
        report_df
    ) == 2 and "row_number(), 5, Partial" in get_physical_plan(report_df)
