"""Test model fits against brute force, and predictions against baselines on holdout sales."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, fetch_rows, collect_sorted_rows
from tests.odd_tables import make_edge_case_tables
from tests.samples import invoice
from tillhouse.models.elasticity import price_elasticity_by_line
from tillhouse.models.forecast import city_revenue_forecast
from tillhouse.models.lapse import customer_lapse_prediction
from tillhouse.models.outliers import invoice_outlier_clipping
from tillhouse.models.ratings import rating_prediction
from tillhouse.models.seasonality import seasonal_sales_factors
from tillhouse.models.segments import customer_segments
from tillhouse.plain_sql import read_statement

BUYER_PROFILES_SQL = read_statement("tillhouse.models", "buyer_profiles")
LAPSE_OUTCOMES_SQL = read_statement("tillhouse.models", "lapse_outcomes")
RATING_BASELINE_SQL = read_statement("tillhouse.models", "rating_baseline")
FORECAST_BASELINE_SQL = read_statement("tillhouse.models", "forecast_baseline")


@pytest.fixture(params=["ordinary", "odd"])
def source(request, spark, spark_at_scale, small_dir, odd_dir):
    return (
        (spark, small_dir) if request.param == "ordinary" else (spark_at_scale, odd_dir)
    )


def fetch_grouped_rows(folder, sql):
    groups = defaultdict(list)
    for key, value in fetch_rows(folder, sql):
        groups[key].append(value)
    return groups


def column_to_array(rows, index):
    return np.array([row[index] for row in rows], dtype=float)


def test_sigma_clipping_matches_exact_brute_force(source):
    def compute_moments(totals):
        mean = Fraction(sum(totals)) / len(totals)
        return mean, sum((Fraction(total) - mean) ** 2 for total in totals) / len(
            totals
        )

    def sigma_clip(product_line, totals):
        retained, passes = totals, 0
        while passes < 10:
            mean, variance = compute_moments(retained)
            inliers = [
                total
                for total in retained
                if (Fraction(total) - mean) ** 2 <= 16 * variance
            ]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        mean, variance = compute_moments(retained)
        counts = len(totals), len(totals) - len(retained), passes
        return (
            product_line,
            *counts,
            min(retained),
            max(retained),
            float(mean),
            math.sqrt(variance),
        )

    totals_by_line = fetch_grouped_rows(
        source[1], "SELECT product_line_name, total FROM sales WHERE total IS NOT NULL"
    )
    assert_same_rows(
        invoice_outlier_clipping(*source).collect(),
        map(sigma_clip, totals_by_line, totals_by_line.values()),
    )


@pytest.mark.parametrize(("equal_totals", "removed"), [(16, 0), (17, 1)])
def test_clipping_keeps_totals_at_exactly_four_sigma(
    spark, folder_of, equal_totals, removed
):
    folder = folder_of(
        nds_product=[{"unit_price": "99999999.98"}, {"unit_price": "99999999.99"}],
        nds_invoice=[{"product_id": 2}] + [{}] * equal_totals,
    )
    assert collect_sorted_rows(invoice_outlier_clipping(spark, folder), "removed") == [
        (removed,)
    ]


def test_clipping_stops_after_max_passes(spark, folder_of):
    folder = folder_of(
        nds_invoice=[{"quantity": 10**n} for n in range(1, 6)] + [{}] * 30
    )
    clipped_df = invoice_outlier_clipping(spark, folder, most_passes=2)
    assert collect_sorted_rows(clipped_df, "removed", "highest_kept") == [(2, 10_500)]


def test_seasonal_factors_match_brute_force(source):
    holidays = {
        day for (day,) in fetch_rows(source[1], "SELECT holiday_date FROM holidays")
    }

    def get_cell(day):
        return day.month, day.isoweekday(), int(day in holidays)

    def fit(branch, sale_dates):
        first, last = min(sale_dates), max(sale_dates)
        day_counts = Counter(
            get_cell(first + timedelta(n)) for n in range((last - first).days + 1)
        )
        invoice_counts = Counter(map(get_cell, sale_dates))
        expected = dict.fromkeys(day_counts, 1.0)
        for axis in (1, 0, 2) * 20:
            observed, fitted = Counter(), Counter()
            for cell in day_counts:
                observed[cell[axis]] += invoice_counts[cell]
                fitted[cell[axis]] += day_counts[cell] * expected[cell]
            for cell in day_counts:
                expected[cell] *= (
                    fitted[cell[axis]] and observed[cell[axis]] / fitted[cell[axis]]
                )
        return [
            (branch, *cell, day_counts[cell], invoice_counts[cell], expected[cell])
            for cell in day_counts
        ]

    dates_by_branch = fetch_grouped_rows(
        source[1], "SELECT branch_id, invoice_date FROM sales WHERE branch_id NOT NULL"
    )
    expected_rows = [
        row for branch, dates in dates_by_branch.items() for row in fit(branch, dates)
    ]
    assert_same_rows(seasonal_sales_factors(*source).collect(), expected_rows)


def test_elasticity_handles_constant_price_or_quantity(spark, folder_of):
    lines = [
        {"product_line_name": name} for name in ("halving", "one price", "one quantity")
    ]
    products = [
        {"product_line_id": n, "unit_price": p}
        for n in (1, 2, 3)
        for p in ("0.1", "0.2")
    ]
    sales = [(1, 8), (2, 4), (3, 1), (3, 2), (3, 3), (5, 7), (6, 7), (6, 7)]
    invoices = [
        {"product_id": product, "quantity": quantity} for product, quantity in sales
    ]
    folder = folder_of(
        nds_product_line=lines, nds_product=products, nds_invoice=invoices
    )
    fits = (
        price_elasticity_by_line(spark, folder)
        .drop("observations", "intercept")
        .collect()
    )
    expected = [
        ("halving", -1.0, 1.0),
        ("one price", None, None),
        ("one quantity", 0.0, None),
    ]
    assert_same_rows(fits, expected)


def test_segment_inertia_is_close_to_best_reference_k_means_run(spark, large_dir):
    buyers = customer_segments(spark, large_dir).collect()
    assert_same_rows(
        [row[:4] for row in buyers], fetch_rows(large_dir, BUYER_PROFILES_SQL)
    )
    features = (
        np.log(column_to_array(buyers, 1)),
        np.log1p(column_to_array(buyers, 2).clip(0)),
        column_to_array(buyers, 3),
    )
    points = np.column_stack(
        [(values - values.mean()) / values.std() for values in features]
    )

    def compute_sq_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels):
        return np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )

    def compute_reference_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(50):
            centroids = compute_centroids(
                compute_sq_distances(centroids).argmin(axis=1)
            )
        return compute_sq_distances(centroids).min(axis=1).sum()

    segments = column_to_array(buyers, 4).astype(int)
    sq_distances = compute_sq_distances(compute_centroids(segments))
    assert set(segments) == set(range(5))
    assert (sq_distances.argmin(axis=1) == segments).mean() >= 0.99
    assert sq_distances[np.arange(len(points)), segments].sum() <= 1.05 * min(
        map(compute_reference_inertia, range(10))
    )


def test_segments_do_not_depend_on_partitioning(spark, spark_at_scale, odd_dir):
    first, second = (
        collect_sorted_rows(customer_segments(s, odd_dir))
        for s in (spark, spark_at_scale)
    )
    assert first == second


def test_predicted_ratings_are_no_worse_than_branch_and_line_means(spark, large_dir):
    baseline = sorted(fetch_rows(large_dir, RATING_BASELINE_SQL))
    predicted = collect_sorted_rows(rating_prediction(spark, large_dir))
    assert [row[:2] for row in predicted] == [row[:2] for row in baseline]

    def compute_rmse(rows):
        return math.sqrt(
            np.nanmean((column_to_array(rows, 1) - column_to_array(rows, 2)) ** 2)
        )

    assert compute_rmse(predicted) <= compute_rmse(baseline)


def test_every_holdout_sale_gets_a_rating_within_training_range(source):
    baseline = sorted(fetch_rows(source[1], RATING_BASELINE_SQL))
    predicted = collect_sorted_rows(rating_prediction(*source))
    assert [row[:2] for row in predicted] == [row[:2] for row in baseline]
    min_rating, max_rating = map(float, baseline[0][3:])
    assert all(min_rating <= rating <= max_rating for _, _, rating in predicted)


def test_single_training_rating_is_predicted_for_unseen_categories(spark, folder_of):
    holdout = invoice(
        2, "2021-07-01", branch_id=None, product_id=9, customer_id=9, payment="Cheque"
    )
    predicted_df = rating_prediction(
        spark, folder_of(nds_invoice=[invoice(1), holdout])
    )
    assert collect_sorted_rows(predicted_df, "predicted_rating") == [(7.5,)]


def test_lapse_probabilities_match_recency_auc_and_beat_base_rate(spark, large_dir):
    buyers = customer_lapse_prediction(spark, large_dir).collect()
    recency, lapsed, probability = (
        column_to_array(buyers, index) for index in (1, 2, 3)
    )

    def compute_auc(scores):
        ranks = pd.Series(scores).rank().to_numpy()
        positives = lapsed.sum()
        return (ranks[lapsed == 1].mean() - (positives + 1) / 2) / (
            len(lapsed) - positives
        )

    assert compute_auc(probability) >= compute_auc(recency) - 0.01
    assert ((probability - lapsed) ** 2).mean() < lapsed.var()


def test_every_buyer_before_cutoff_gets_a_lapse_probability(source):
    buyers = customer_lapse_prediction(*source).collect()
    assert_same_rows(
        [row[:3] for row in buyers], fetch_rows(source[1], LAPSE_OUTCOMES_SQL)
    )
    assert all(0 <= row.lapse_probability <= 1 for row in buyers)


def test_forecast_beats_trailing_mean_baseline(spark, large_dir):
    baseline = sorted(fetch_rows(large_dir, FORECAST_BASELINE_SQL))
    forecast = collect_sorted_rows(city_revenue_forecast(spark, large_dir))
    assert [row[:3] for row in forecast] == [row[:3] for row in baseline]

    def compute_mae(rows):
        return np.abs(column_to_array(rows, 2) - column_to_array(rows, 3)).mean()

    assert compute_mae(forecast) < compute_mae(baseline)


def test_forecast_accounts_for_small_cities_and_oldest_year(spark, folder_of):
    def forecast_revenue(*extra_days):
        days = [date(2016, 1, 1) + timedelta(5 * n) for n in range(433)]
        sales = [{"invoice_date": day} for day in (*days, *extra_days)]
        rows = collect_sorted_rows(
            city_revenue_forecast(spark, folder_of(nds_invoice=sales))
        )
        return column_to_array(rows, 3).sum()

    assert forecast_revenue() == pytest.approx(28 / 5 * 10.5, rel=0.1)
    assert (
        forecast_revenue(*[date(2016, 12, day) for day in range(1, 32)] * 3)
        > 1.05 * forecast_revenue()
    )


def test_every_known_city_gets_a_finite_forecast(source):
    forecast = city_revenue_forecast(*source).collect()
    actuals = [row[:3] for row in fetch_rows(source[1], FORECAST_BASELINE_SQL)]
    assert_same_rows([row[:3] for row in forecast], actuals)
    assert all(0 <= row.forecast_total < math.inf for row in forecast)


@pytest.mark.parametrize(
    ("model", "cut", "outcome"),
    [
        (rating_prediction, "2021-07-01", "rating"),
        (customer_lapse_prediction, "2021-07-01", "lapsed"),
        (city_revenue_forecast, "2021-12-04", "actual_total"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, odd_dir, folder_of, model, cut, outcome
):
    tables = make_edge_case_tables()
    overrides = (
        {"rating": "0.5"} if outcome == "rating" else {"customer_id": 2, "quantity": 99}
    )
    tables["nds_invoice"] = [
        row | overrides if str(row.get("invoice_date") or "") >= cut else row
        for row in tables["nds_invoice"]
    ]
    original_df, altered_df = (
        model(spark, folder) for folder in (odd_dir, folder_of(**tables))
    )
    assert collect_sorted_rows(original_df, outcome) != collect_sorted_rows(
        altered_df, outcome
    )
    assert_same_rows(
        original_df.drop(outcome).collect(), altered_df.drop(outcome).collect()
    )
