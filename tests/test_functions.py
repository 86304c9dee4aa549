"""Tests for column expressions. The malformed numbers, dates and CSV lines are synthetic."""

from __future__ import annotations

import csv
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.csv_lines import split_fields, unescape
from tillhouse.functions.dates import date_key, day_literal, date_from_key, extract_hour
from tillhouse.functions.money import cogs, gross_income, compute_tax, add_tax
from tillhouse.functions.rules import violates_check
from tillhouse.functions.text_forms import parse_field
from tillhouse.functions.tiers import DEFAULT_TIER_THRESHOLDS, Tiers
from tillhouse.sources.frames import create_local_dataframe

HIGH_PRECISION_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)
PRICING_SCHEMA = (
    "quantity int, unit_price decimal(10,2), gross_margin_percentage decimal(12,9)"
)


def evaluate(spark, expr, schema, values):
    """Evaluate `expr` on a single-column DataFrame of `values` and map each input to its result."""
    return dict(
        create_local_dataframe(spark, [(v,) for v in values], schema)
        .select("*", expr)
        .collect()
    )


@pytest.mark.parametrize(
    ("sale", "measures"),
    [
        ("3 10.01 12.5", "30.03 1.5015 31.5315 3.941438"),
        ("-3 10.01 12.5", "-30.03 -1.5015 -31.5315 -3.941438"),
        ("0 10.01 12.5", "0 0 0 0"),
    ],
)
def test_computes_sales_measures(spark, sale, measures):
    quantity, price, margin = map(Decimal, sale.split())
    sale_df = create_local_dataframe(
        spark, [(int(quantity), price, margin)], PRICING_SCHEMA
    )
    actual = sale_df.select(
        cogs(), compute_tax(cogs()), add_tax(cogs()), gross_income()
    ).first()
    assert list(actual) == list(map(Decimal, measures.split()))


def test_gross_income_is_rounded_only_once(spark):
    rng = Random(0)

    def make_random_decimal(precision, scale):
        return Decimal(rng.randrange(1 - 10**precision, 10**precision)).scaleb(-scale)

    quantities = rng.sample(range(-(2**31), 2**31), 500)
    sales = [
        (quantity, make_random_decimal(10, 2), make_random_decimal(12, 9))
        for quantity in quantities
    ]
    result_df = create_local_dataframe(spark, sales, PRICING_SCHEMA).select(
        "*", gross_income()
    )
    for quantity, price, margin, income in result_df.collect():
        exact = HIGH_PRECISION_CONTEXT.multiply(
            quantity * price, margin * Decimal("0.0105")
        )
        assert income == HIGH_PRECISION_CONTEXT.quantize(exact, Decimal("1e-6"))


def test_assigns_tiers_at_threshold_boundaries(spark):
    ltv_values = [-1, 49, 50, 51, 100, 101, None]
    tiers = evaluate(
        spark, DEFAULT_TIER_THRESHOLDS.category(F.col("ltv")), "ltv long", ltv_values
    )
    strict_tiers = evaluate(
        spark,
        DEFAULT_TIER_THRESHOLDS.strict_category(F.col("ltv")),
        "ltv long",
        ltv_values,
    )
    assert [
        tiers[ltv] for ltv in ltv_values
    ] == "new new gold constant constant gold gold".split()
    assert [
        strict_tiers[ltv] for ltv in ltv_values
    ] == "new new constant constant constant gold none".split()


def test_rejects_reversed_tier_thresholds():
    with pytest.raises(ValueError, match="exceeds"):
        Tiers(100, 50)


@pytest.mark.parametrize(
    ("field", "values"),
    [
        ("quantity", {" 7 ": 7, "-0": 0, "007": 7, "-2147483648": -(2**31)}),
        (
            "quantity",
            dict.fromkeys(
                ["", " ", "+5", "2.0", "1e3", "2147483648", "٣", "7\n", "\t7"]
            ),
        ),
        (
            "rating",
            {
                "6.25": Decimal("6.3"),
                "-6.25": Decimal("-6.3"),
                "99.94": Decimal("99.9"),
            },
        ),
        ("rating", dict.fromkeys(["99.95", ".5", "5.", "12,5", "NaN", "9" * 50])),
        ("unit_price", {"0" * 50 + "1.004" + "9" * 50: Decimal("1.00")}),
        (
            "invoice_date",
            {"1/5/2019": date(2019, 1, 5), " 01/05/0019 ": date(19, 1, 5)},
        ),
        (
            "invoice_date",
            dict.fromkeys("2/30/2020 2/29/2021 1/5/19 0/1/2020 1/1/0000".split()),
        ),
        (
            "invoice_time",
            {"9:05": "09:05:00", "9:05:07": "09:05:07", " 23:59 ": "23:59:00"},
        ),
        ("invoice_time", dict.fromkeys(["24:00", "7:5", "12:30:60", "12", "012:30"])),
        ("payment", {" Cash ": " Cash ", "": None, None: None}),
    ],
)
def test_parses_raw_text_fields(spark, field, values):
    assert evaluate(spark, parse_field(field), f"{field} string", values) == values


def test_split_fields_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_strict_csv(line):
        if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),)*', line + ","):
            return None
        return next(csv.reader([line], strict=True))

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    fields = F.transform(split_fields(F.col("line")), unescape)
    assert evaluate(spark, fields, "line string", lines) == {
        line: parse_strict_csv(line) for line in lines
    }


def test_long_quoted_field_is_not_truncated(spark):
    text = 'say "hi", ' * 100_000
    line = 'a,"' + text.replace('"', '""') + '",b'
    fields = F.transform(split_fields(F.col("line")), unescape)
    assert evaluate(spark, fields, "line string", [line])[line] == ["a", text, "b"]


@pytest.mark.parametrize(
    ("column", "passing", "breaking"),
    [
        (
            "invoice_id string",
            ["100-00-0001"],
            ["10-00-0001", "100-00-0001\n", "１００-00-0001"],
        ),
        ("payment string", ["Cash", "Credit card", "Ewallet"], ["cash", "Cash ", ""]),
        ("rating decimal(3,1)", [Decimal(10), Decimal(-1)], [Decimal("10.1")]),
    ],
)
def test_check_constraints_flag_violations_and_allow_nulls(
    spark, column, passing, breaking
):
    actual = evaluate(
        spark, violates_check(column.split()[0]), column, [None, *passing, *breaking]
    )
    assert actual == dict.fromkeys([None, *passing], False) | dict.fromkeys(
        breaking, True
    )


def test_date_keys_round_trip(spark):
    dates = [
        date.min,
        date.max,
        *(date(2019, 12, 20) + timedelta(n) for n in range(80)),
    ]
    keys = evaluate(spark, date_key("day"), "day date", dates)
    assert keys[date(2020, 2, 29)] == 20200229
    assert evaluate(spark, date_from_key("id"), "id int", keys.values()) == {
        keys[d]: d for d in dates
    }


def test_day_literal_supports_full_date_range_and_null(spark):
    dates = [date.min, date(19, 3, 5), date(1582, 10, 10), date.max, None]
    assert list(spark.range(1).select(*map(day_literal, dates)).first()) == dates


def test_extract_hour_returns_null_for_invalid_times(spark):
    expected_hours = {
        "00:00:00": 0,
        "23:59:59": 23,
        "24:00:00": None,
        "9:00:00": None,
        "09:00": None,
    }
    assert (
        evaluate(spark, extract_hour("time"), "time string", expected_hours)
        == expected_hours
    )
