"""Daily revenue forecasting by city.

The daily forecast is the chain's expected invoice count (traffic), times the city's share of it,
times the city's revenue per invoice. Traffic is pooled across cities because the combined counts
are far less noisy than one city's revenue. All days before the cutoff are used, with
exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.plans.dimensions import generate_dates
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, open_tables
from tillhouse.views import (
    get_calendar_range,
    aggregate_daily_city_sales,
    with_holiday_flag,
)

DAYS_PER_YEAR = 365.25
NEWTON_STEPS = 50

# Winsorise daily revenue per invoice at these quantiles, so a few huge sales do not inflate it.
USUAL_VALUES = 0.05, 0.85


def forecast_traffic(
    daily_sales: DataFrame,
    tables: Snapshot,
    cut: date,
    end_date: date,
    half_life: float,
    penalty: float,
) -> DataFrame:
    """Return (date, traffic) through `end_date` from a chain-wide Poisson regression.

    The model is fitted on days before `cut`, with weekday, holiday, trend and yearly Fourier
    terms. A ridge `penalty`, equivalent to that many days of data, shrinks coefficients that a
    short history cannot identify towards 0. The fit uses one row per calendar day, regardless of
    sales volume.
    """
    spark = tables.spark
    start_date = min(get_calendar_range(tables)[0], cut)
    counts = daily_sales.filter(F.col("date") < cut).groupBy("date").sum("invoices")
    calendar = with_holiday_flag(generate_dates(spark, start_date, end_date), tables)
    chain_counts = calendar.join(counts, "date", "left").fillna(0)
    days, holiday, invoices = zip(*sorted(chain_counts.collect()))

    offsets = np.array([(day - cut).days for day in days])
    invoices = np.array(invoices)
    weights = (
        2 ** (np.minimum(offsets, 0) / half_life)
        * (offsets < 0)
        * (np.cumsum(invoices) > 0)
    )
    weekday = np.eye(7)[[day.weekday() for day in days]]
    harmonics = [
        fn(2 * np.pi * n * offsets / DAYS_PER_YEAR)
        for n in (1, 2)
        for fn in (np.sin, np.cos)
    ]
    design = np.column_stack(
        [np.ones(len(days)), weekday, holiday, offsets / DAYS_PER_YEAR, *harmonics]
    )

    baseline = np.average(invoices, weights=weights) if weights.any() else 1.0
    coefs = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        expected = np.exp(design @ coefs)
        gradient = (
            design.T @ (weights * (invoices / baseline - expected)) - penalty * coefs
        )
        neg_hessian = design.T * (weights * expected) @ design + penalty * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        coefs += step / max(abs(design[weights > 0] @ step).max(initial=0), 1)
    traffic = baseline * np.exp(design @ coefs)
    return create_local_dataframe(
        spark, zip(days, traffic), "date date, traffic double"
    )


def city_revenue_forecast(
    spark: SparkSession,
    location: str,
    cut: date = date(2021, 12, 4),
    days: int = 28,
    traffic_half_life: float = 2 * DAYS_PER_YEAR,
    city_half_life: float = 56,
    penalty: float = 2.0,
) -> DataFrame:
    """Return forecast and actual revenue per city for `days` days starting at `cut`.

    The forecast is fitted on sales before `cut`. Weights halve every `traffic_half_life` days for
    chain-wide traffic, and every `city_half_life` days for a city's share and revenue per invoice.
    """
    tables = open_tables(spark, location)
    end_date = cut + timedelta(days - 1)
    daily_sales = materialise(
        aggregate_daily_city_sales(tables).filter(F.isnotnull("branch_city"))
    )
    traffic = forecast_traffic(
        daily_sales, tables, cut, end_date, traffic_half_life, penalty
    )

    city_window = Window.partitionBy("branch_city")
    in_history = F.col("date") < cut
    avg_value = F.when(in_history, F.col("total").cast("double") / F.col("invoices"))
    series = (
        daily_sales.filter(in_history)
        .groupBy("branch_city")
        .agg(F.explode(F.sequence(F.min("date"), F.lit(end_date))).alias("date"))
        .join(daily_sales, ["branch_city", "date"], "left")
        .join(F.broadcast(traffic), "date")
        .withColumn("usual", F.percentile(avg_value, USUAL_VALUES).over(city_window))
    )
    weight = F.when(
        in_history, F.pow(2, F.datediff("date", F.lit(cut)) / city_half_life)
    )
    winsorised = F.col("invoices") * F.least(
        F.greatest(avg_value, F.get("usual", 0)), F.get("usual", 1)
    )
    revenue_sum, traffic_sum = (
        F.sum(weight * metric).over(city_window)
        for metric in (winsorised, F.col("traffic"))
    )
    forecast = F.greatest(F.try_divide(revenue_sum, traffic_sum), F.lit(0.0)) * F.col(
        "traffic"
    )
    columns = F.zeroifnull("total").alias("actual_total"), forecast.alias(
        "forecast_total"
    )
    return series.select("branch_city", "date", *columns).filter(~in_history)
