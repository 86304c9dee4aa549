"""Test sketch-based and sample-based estimates against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.compare import fetch_rows
from tillhouse.plain_sql import read_statement
from tillhouse.reports import estimates

EXACT_DISTINCT_CUSTOMERS_SQL = read_statement(
    "tillhouse.reports", "exact_distinct_customers"
)


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_is_within_tolerance_at_every_grain(spark, folder):
    exact = {
        row[:3]: row[3:] for row in fetch_rows(folder, EXACT_DISTINCT_CUSTOMERS_SQL)
    }
    estimated = estimates.approx_distinct_customers(spark, folder).collect()
    assert Counter(row[:3] for row in estimated) == Counter(list(exact))
    for row in estimated:
        invoice_count, customer_count = exact[row[:3]]
        assert row.invoices == invoice_count
        assert row.buyers == pytest.approx(customer_count, rel=0.03)


def test_percentiles_are_within_rank_error(spark, folder):
    totals_by_group = defaultdict(list)
    totals_sql = "SELECT total, product_line_name, year(invoice_date) FROM sales WHERE total NOT NULL"
    for total, *group in sorted(fetch_rows(folder, totals_sql), key=lambda row: row[0]):
        totals_by_group[tuple(group)].append(total)

    estimated = estimates.approx_invoice_total_quantiles(spark, folder).collect()
    expected_keys = [
        (*group, percentile)
        for group in totals_by_group
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert Counter(row[:3] for row in estimated) == Counter(expected_keys)
    for row in estimated:
        totals = totals_by_group[row[:2]]
        rank = row.percentile / 100 * len(totals)
        tolerance = 0.002 * len(totals) + 1
        assert row.invoices == len(totals) and totals[0] <= row.total <= totals[-1]
        assert (
            bisect_left(totals, row.total) - tolerance
            <= rank
            <= bisect_right(totals, row.total) + tolerance
        )


def test_stratified_sample_represents_every_branch_and_period(spark, folder):
    invoices = fetch_rows(
        folder, "SELECT invoice_id, branch_id, invoice_date, quantity FROM stored"
    )
    sample = estimates.stratified_invoice_sample(spark, folder).collect()
    assert len({row[:4] for row in sample} & set(invoices)) == len(sample)

    stratum_sizes = Counter(branch for _, branch, _, _ in invoices)
    sample_sizes = Counter(row.branch_id for row in sample)
    assert sample_sizes == {
        branch: math.ceil(size / 100) for branch, size in stratum_sizes.items()
    }
    for row in sample:
        assert row.stratum_rows == stratum_sizes[row.branch_id]
        assert row.weight == stratum_sizes[row.branch_id] / sample_sizes[row.branch_id]

    daily_counts = Counter(day for _, _, day, _ in invoices if day)
    cumulative_error = 0
    for day in sorted(daily_counts):
        cumulative_error += (
            sum(row.weight for row in sample if row[2] == day) - daily_counts[day]
        )
        assert abs(cumulative_error) <= 25 * math.sqrt(len(invoices))
