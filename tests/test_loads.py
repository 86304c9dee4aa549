"""Tests for star schema loads: stored data, load logs and state after a failure."""

from __future__ import annotations
from datetime import date, timedelta

import pytest
from tests.samples import invoice, invoice_id
from tillhouse.audits.load_health import layer_reconciliation
from tillhouse.plans import loads
from tillhouse.plans.catch_up import load_slices
from tillhouse.plans.control import (
    LoadError,
    LoadMode,
    InvalidLoadArgumentsError,
    resolve_load_mode,
)
from tillhouse.plans.dimensions import (
    calendar_dim_build,
    load_calendar,
    load_dimensions,
)
from tillhouse.plans.invoices import apply_feed
from tillhouse.plans.loads import load_facts, load_with_lookback
from tillhouse.plans.mart import rebuild_mart, refresh_tiers
from tillhouse.plans.repair import repair_star
from tillhouse.reports.products import sales_by_product_line

JAN, FEB, MAR, JUL = (date(2021, month, 15) for month in (1, 2, 3, 7))
DAY = timedelta(days=1)


def get_changed_tables(before, after):
    return {
        name
        for name in after.listing
        if before.listing.get(name) != after.listing[name]
    }


@pytest.mark.parametrize(
    ("call", "mode"),
    [
        ((), LoadMode.INCREMENTAL),
        (("1",), LoadMode.FULL),
        (("1", JAN), LoadMode.FULL),
        (("1", JAN, FEB), LoadMode.FULL),
        (("0", JAN, FEB), LoadMode.BACKFILL),
    ],
)
def test_load_mode_is_resolved_from_arguments(call, mode):
    assert resolve_load_mode(*call) is mode


def test_calendar_dimension_uses_iso_weeks(spark, folder_of):
    folder = folder_of(holidays=[{"holiday_date": "2016-01-01"}] * 2)
    days = calendar_dim_build(
        spark, folder, date(2015, 12, 1), date(2021, 1, 31)
    ).collect()
    assert [row.date for row in days] == [
        date(2015, 12, 1) + n * DAY for n in range(1889)
    ]
    assert all(
        (row.year, row.week_number, row.day) == row.date.isocalendar() for row in days
    )
    holidays = [tuple(row) for row in days if row.holiday]
    assert holidays == [
        (20160101, date(2016, 1, 1), "2016-01-01", 5, 53, 1, 2015, 1, 1)
    ]
