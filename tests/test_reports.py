"""Test reports, audits and their parameters against hand-calculated examples."""

from __future__ import annotations

from datetime import date

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import invoice
from tillhouse.audits.load_health import late_invoices_missed, load_coverage_gaps
from tillhouse.audits.stored import stored_constraint_audit
from tillhouse.reports import (
    customers,
    dashboard,
    places,
    point_in_time,
    products,
    trends,
)


def make_sales_rows(*days, **values):
    return [{"invoice_date": day, **values} for day in days]


def test_week_over_week_ratio_spans_year_boundaries_but_not_gaps(spark, folder_of):
    invoices = make_sales_rows(
        "2019-12-30", "2021-01-03", "2021-01-04", "2021-01-10", "2021-01-18"
    )
    trend_df = trends.iso_weekly_sales_trend(spark, folder_of(nds_invoice=invoices))
    assert collect_sorted_rows(trend_df, "year", "week_number", "week_ratio") == [
        (2020, 1, None),
        (2020, 53, None),
        (2021, 1, 2.0),
        (2021, 3, None),
    ]


def test_abc_class_revenue_thresholds_are_inclusive(spark, folder_of):
    invoices = [
        {"product_id": n, "quantity": q} for n, q in enumerate([5, 80, 15, -7], 1)
    ]
    folder = folder_of(nds_product=[{}] * 5, nds_invoice=invoices)
    classes_df = products.product_abc_classes(spark, folder)
    assert collect_sorted_rows(
        classes_df, "position", "product_id", "abc_class", "cumulative_share"
    ) == [
        (1, 2, "A", 0.8),
        (2, 3, "B", 0.95),
        (3, 1, "C", 1.0),
        (4, 5, "none", None),
        (5, 4, "none", None),
    ]


def test_top_products_breaks_ties_by_lowest_id(spark, folder_of):
    folder = folder_of(nds_invoice=[{"product_id": 2}, {"quantity": 2}])
    assert collect_sorted_rows(
        products.top_products_per_branch(spark, folder, top=1), "product_id"
    ) == [(1,)]


def test_affinity_deduplicates_product_lines_per_basket(spark, folder_of):
    invoices = make_sales_rows(
        "2021-03-01", "2021-03-02", "2021-04-01"
    ) + make_sales_rows("2021-03-31", product_id=2)
    assert_same_rows(
        products.product_line_affinity(
            spark, folder_of(nds_invoice=invoices)
        ).collect(),
        [
            ("Food", "Toys", 2, 1, 1, 0.5, 0.5, 1.0),
            ("Toys", "Food", 1, 2, 1, 0.5, 1.0, 1.0),
        ],
    )


def test_rating_percentiles_are_not_interpolated(spark, folder_of):
    invoices = [{"rating": rating} for rating in (None, *map(str, range(1, 11)))]
    report_df = places.rating_distribution(spark, folder_of(nds_invoice=invoices))
    metrics = collect_sorted_rows(
        report_df, "invoices", "rated", "p10_rating", "median_rating", "low_share"
    )
    assert metrics == [(11, 10, 1, 5, 0.4)]


def test_customer_tiers_accept_custom_thresholds(spark, folder_of):
    tiers_df = customers.customer_tiers_strict(
        spark, folder_of(nds_invoice=[{"quantity": 3}]), 3, 5
    )
    assert collect_sorted_rows(tiers_df) == [
        (1, 3, "gold", "constant", True),
        (2, None, "gold", "none", True),
    ]


def test_sale_is_counted_in_both_overlapping_periods(spark, folder_of):
    invoices = make_sales_rows(
        "2020-06-01", "2021-06-01", customer_id=2
    ) + make_sales_rows("2021-06-01")
    filters = date(2020, 1, 1), date(2021, 12, 31), "Normal", ["Cash"]
    kpis_df = dashboard.dashboard_filtered_kpis(
        spark, folder_of(nds_invoice=invoices), *filters
    )
    assert collect_sorted_rows(kpis_df, "period", "invoices") == [
        ("current", 2),
        ("year_before", 1),
    ]


def test_price_change_effect_respects_window_boundaries(spark, folder_of):
    invoices = [
        {"invoice_date": date(2021, 3, day), "quantity": 10**day} for day in range(1, 7)
    ]
    updates = [
        {"changed_on": day, "unit_price": "12"} for day in ("2021-03-04", "2021-03-05")
    ]
    folder = folder_of(nds_invoice=invoices, product_updates=updates)
    effects_df = point_in_time.price_change_effect(spark, folder, days=2)
    assert collect_sorted_rows(effects_df) == [
        (1, date(2021, 3, 4), 10, 12, 1100, 110_000, 100.0)
    ]


def test_backdated_price_is_flagged_as_restated(spark, folder_of):
    updates = [
        {"unit_price": "11", "received_at": "2021-03-01 23:59:59"},
        {"unit_price": "12", "received_at": "2021-03-02"},
    ]
    folder = folder_of(product_updates=updates)
    snapshot_df = point_in_time.catalog_snapshot_as_of(spark, folder, date(2021, 3, 1))
    actual = collect_sorted_rows(
        snapshot_df, "price_known_then", "price_known_now", "restated"
    )
    assert actual == [(11, 12, True), (20, 20, False)]


def test_audits_detect_load_gaps_and_late_arriving_invoices(spark, folder_of):
    def march(day):
        return date(2021, 3, day)

    def make_log_entry(start_day, end_day, status="ok"):
        date_range = {
            "start_date_nds": march(start_day),
            "end_date_nds": march(end_day),
        }
        return {**date_range, "load_date": march(end_day + 1), "status": status}

    folder = folder_of(
        nds_invoice=make_sales_rows(march(1), march(4), march(12)),
        load_log=[
            make_log_entry(1, 2),
            make_log_entry(3, 5, "disk full"),
            make_log_entry(5, 3),
            make_log_entry(6, 9),
            make_log_entry(7, 8),
        ],
        invoice_feed=[
            invoice(n, march(9), received_at=f"2021-03-{n:02d}") for n in (9, 10, 20)
        ],
    )
    assert collect_sorted_rows(load_coverage_gaps(spark, folder)) == [
        (march(3), march(5), 3, 1, True),
        (march(10), march(12), 3, 1, False),
    ]
    assert collect_sorted_rows(late_invoices_missed(spark, folder)) == [
        (march(9), 2, 2, 2, 11)
    ]


def test_stored_audit_checks_constraints_not_enforced_by_parquet(spark, folder_of):
    invoices = [invoice(1), invoice(1), invoice(1, quantity=None), {"invoice_id": None}]
    audit_df = stored_constraint_audit(spark, folder_of(nds_invoice=invoices))
    assert collect_sorted_rows(audit_df.filter("rows_failed > 0")) == [
        ("nds_invoice", "invoice_id", "not_null", 1),
        ("nds_invoice", "invoice_id", "unique", 2),
        ("nds_invoice", "quantity", "not_null", 1),
    ]
