"""Sales time series reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_literal, iso_weekday, iso_year
from tillhouse.functions.money import safe_divide, revenue
from tillhouse.functions.rules import first_matching_label
from tillhouse.operators.series import fill_missing_dates
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, open_tables
from tillhouse.views import (
    aggregate_daily_city_sales,
    get_priced_sales,
    with_holiday_flag,
    with_line_name,
)


def iso_weekly_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per product line and ISO week, with a week-over-week comparison."""
    week_start = F.trunc("invoice_date", "week").alias("week_start")
    weekly_sales = _aggregate_by_product_line(open_tables(spark, location), week_start)
    line_window = Window.partitionBy("product_line_name").orderBy(
        F.unix_date("week_start")
    )
    trend = weekly_sales.select(
        "product_line_name",
        iso_year("week_start").alias("year"),
        F.weekofyear("week_start").alias("week_number"),
        "week_start",
        "invoices",
        "total",
        F.max("total").over(line_window.rangeBetween(-7, -7)).alias("previous_total"),
    )
    return trend.withColumn(
        "week_ratio", safe_divide(F.col("total"), F.col("previous_total"))
    )


def daily_sales_moving_average(spark: SparkSession, location: str) -> DataFrame:
    """Return gap-filled daily revenue per city, with 7- and 28-day averages and a running total."""
    series = fill_missing_dates(
        aggregate_daily_city_sales(open_tables(spark, location)), ["branch_city"]
    )
    city_window = Window.partitionBy("branch_city").orderBy("date")
    running_total = F.col("running_total")

    def moving_average(days: int) -> Column:
        rolling_sum = running_total - F.zeroifnull(
            F.lag(running_total, days).over(city_window)
        )
        return F.when(
            F.row_number().over(city_window) >= days, rolling_sum.cast("double") / days
        )

    return series.withColumn("running_total", F.sum("total").over(city_window)).select(
        *series.columns,
        moving_average(7).alias("avg_7d"),
        moving_average(28).alias("avg_28d"),
        running_total,
    )


def holiday_sales_uplift(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product line's average daily revenue on holidays and weekends with workdays."""
    tables = open_tables(spark, location)
    daily_sales = materialise(
        _aggregate_by_product_line(tables, F.col("invoice_date").alias("date"))
    )
    min_date, max_date = map(
        day_literal, daily_sales.agg(F.min("date"), F.max("date")).first()
    )
    series = with_holiday_flag(
        fill_missing_dates(daily_sales, ["product_line_name"], min_date, max_date),
        tables,
    )

    day_kind_rules = {
        "holiday": F.col("holiday") == 1,
        "weekend": iso_weekday("date") > 5,
    }
    day_kind = first_matching_label(day_kind_rules, "workday").alias("day_kind")
    totals = series.groupBy("product_line_name", day_kind).agg(
        F.count("*").alias("days"),
        F.sum("invoices").alias("invoices"),
        F.zeroifnull(F.sum("total")).alias("total"),
    )
    daily_avg = safe_divide(F.col("total"), F.col("days"))
    workday_avg = F.max(F.when(F.col("day_kind") == "workday", daily_avg))
    uplift = safe_divide(
        daily_avg, workday_avg.over(Window.partitionBy("product_line_name"))
    )
    return totals.withColumns({"total_per_day": daily_avg, "uplift": uplift})


def _aggregate_by_product_line(tables: Snapshot, period: Column) -> DataFrame:
    return (
        with_line_name(get_priced_sales(tables), tables)
        .groupBy("product_line_name", period)
        .agg(F.count("*").alias("invoices"), revenue().alias("total"))
    )
