"""Sales reports by city and branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    extract_hour,
    iso_weekday,
    month_index,
    month_start,
)
from tillhouse.functions.money import cogs, safe_divide, revenue, compute_tax, add_tax
from tillhouse.functions.rules import PAYMENT_METHODS, first_matching_label
from tillhouse.sources.warehouse import open_tables
from tillhouse.tables import AMOUNT_SUM, COST_SUM, NDS_BRANCH
from tillhouse.views import (
    join_lookup_columns,
    get_priced_sales,
    get_sales,
    with_city,
    with_line_name,
)

POOR_RATING_THRESHOLD = 5


def branch_monthly_statement(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly cost, tax and revenue per branch, with year-to-date and prior-year revenue."""
    cost = F.sum(cogs())
    tables = open_tables(spark, location)
    monthly_sales = (
        get_priced_sales(tables)
        .groupBy("branch_id", month_start("invoice_date").alias("month"))
        .agg(
            F.count("*").alias("invoices"),
            cost.cast(COST_SUM).alias("cogs"),
            compute_tax(cost).cast(AMOUNT_SUM).alias("tax"),
            add_tax(cost).cast(AMOUNT_SUM).alias("total"),
        )
    )
    ytd_window = Window.partitionBy("branch_id", F.year("month")).orderBy("month")
    branch_window = Window.partitionBy("branch_id").orderBy(month_index("month"))
    statement = join_lookup_columns(
        monthly_sales, tables, NDS_BRANCH, "branch_name", "branch_city"
    ).withColumn(
        "total_year_before", F.max("total").over(branch_window.rangeBetween(-12, -12))
    )
    return statement.select(
        "branch_id",
        "month",
        "branch_name",
        "branch_city",
        "invoices",
        "cogs",
        "tax",
        "total",
        F.sum("total").over(ytd_window).alias("total_ytd"),
        "total_year_before",
        safe_divide(F.col("total"), F.col("total_year_before")).alias("year_ratio"),
    )


def sales_rollup_by_place(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales by city, branch name and product line. Depth 0 is the grand total."""
    tables = open_tables(spark, location)
    branch_line_sales = (
        get_priced_sales(tables)
        .groupBy("branch_id", "product_line_id")
        .agg(
            F.count("*").alias("invoices"),
            F.sum("quantity").alias("units"),
            revenue().alias("total"),
        )
    )
    levels = ["branch_city", "branch_name", "product_line_name"]
    metrics = ["invoices", "units", "total"]
    enriched = with_line_name(
        join_lookup_columns(
            branch_line_sales, tables, NDS_BRANCH, "branch_city", "branch_name"
        ),
        tables,
    )
    depth = len(levels) - F.bit_count(F.grouping_id())
    totals = enriched.rollup(*levels).agg(
        depth.alias("depth"), *(F.sum(c).alias(c) for c in metrics)
    )
    return totals.select("depth", *levels, *metrics)


def weekday_hour_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Return city sales by weekday and hour, with each slot's share and rank, for till staffing."""
    tables = open_tables(spark, location)
    hourly_sales = (
        with_city(get_sales(tables), tables)
        .groupBy(
            "branch_city",
            iso_weekday("invoice_date").alias("day"),
            extract_hour("invoice_time").alias("hour"),
        )
        .agg(F.count("*").alias("invoices"), F.sum("quantity").alias("units"))
        .filter(F.isnotnull("hour"))
    )
    city_window = Window.partitionBy("branch_city")
    return hourly_sales.select(
        "*",
        (F.col("invoices") / F.sum("invoices").over(city_window)).alias("city_share"),
        F.rank().over(city_window.orderBy(F.desc("invoices"))).alias("busy_rank"),
    )


def payment_mix_by_city(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue by payment method per city and month, with the cashless share of invoices."""
    tables = open_tables(spark, location)
    known_methods = dict(zip(("cash", "card", "ewallet"), PAYMENT_METHODS))
    method = first_matching_label(
        {name: F.col("payment") == value for name, value in known_methods.items()},
        "other",
    )
    sales_by_method = (
        get_priced_sales(tables)
        .groupBy(
            "branch_id",
            month_start("invoice_date").alias("month"),
            method.alias("means"),
        )
        .agg(F.count("*").alias("invoices"), revenue().alias("total"))
    )

    def sum_for_methods(metric: str, *methods: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("means").isin(*methods), F.col(metric))))

    cashless_share = safe_divide(
        sum_for_methods("invoices", "card", "ewallet"),
        sum_for_methods("invoices", *known_methods),
    )
    return (
        with_city(sales_by_method, tables)
        .groupBy("branch_city", "month")
        .agg(
            F.sum("invoices").alias("invoices"),
            *(
                sum_for_methods("total", name).alias(f"{name}_total")
                for name in (*known_methods, "other")
            ),
            cashless_share.alias("cashless_share"),
        )
    )


def rating_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Return rating mean, stddev, p10, median and poor-rating share per city and product line.

    Ratings have fewer than 2,000 possible values, so exact percentiles are computed from a
    histogram without sorting each group's sales.
    """
    tables = open_tables(spark, location)
    group_cols = ["branch_city", "product_line_name"]
    counts = (
        get_priced_sales(tables)
        .groupBy("branch_id", "product_line_id", "rating")
        .count()
    )
    histogram = with_line_name(with_city(counts, tables), tables)

    rating = F.col("rating")
    frequency = F.when(rating.isNotNull(), F.col("count"))
    window = Window.partitionBy(*group_cols)
    cumulative_histogram = histogram.withColumns(
        {
            "through": F.sum(frequency).over(window.orderBy("rating")),
            "all_votes": F.sum(frequency).over(window),
            "mean": safe_divide(
                F.sum(frequency * rating).over(window), F.sum(frequency).over(window)
            ),
        }
    )

    def compute_quantile(denominator: int) -> Column:
        return F.min(
            F.when(F.col("through") * denominator >= F.col("all_votes"), rating)
        )

    sum_squared_deviations = F.sum(
        frequency * (rating.cast("double") - F.col("mean")) ** 2
    )
    poor_rating_count = F.sum(
        F.when(rating < POOR_RATING_THRESHOLD, frequency).otherwise(0)
    )
    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("invoices"),
        F.zeroifnull(F.sum(frequency)).alias("rated"),
        F.max("mean").alias("avg_rating"),
        F.sqrt(safe_divide(sum_squared_deviations, F.sum(frequency) - 1)).alias(
            "sd_rating"
        ),
        compute_quantile(10).alias("p10_rating"),
        compute_quantile(2).alias("median_rating"),
        safe_divide(poor_rating_count, F.sum(frequency)).alias("low_share"),
    )
