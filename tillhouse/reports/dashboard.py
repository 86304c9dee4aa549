"""Chart extracts and KPIs for the sales dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import extract_hour, month_key_range, month_start
from tillhouse.functions.money import safe_divide, revenue
from tillhouse.functions.rules import any_of
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.mart import read_or_derive_mart
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.warehouse import open_tables
from tillhouse.tables import (
    AMOUNT_SUM,
    INCOME_SUM,
    NDS_CUSTOMER,
    NDS_INVOICE,
    NDS_PRODUCT,
)

# Maps each chart to its axis column and optional series column.
CHARTS_OVER_TIME = {
    "headline": (),
    "monthly_sales": ("calendar_month",),
    "sales_by_weekday": ("day", "holiday"),
    "sales_by_hour": ("hour",),
}
CHARTS_BY_ATTRIBUTE = {
    "sales_by_branch": ("branch_city", "branch_name"),
    "sales_by_product_line": ("product_line_name", "customer_gender"),
    "sales_by_payment": ("payment",),
    "sales_by_customer_tier": ("customer_category", "customer_type"),
}


def build_chart_extracts(mart: DataFrame) -> DataFrame:
    """Build (chart, label, series, metrics) rows for all charts in a single pass over the mart.

    Sales are pre-aggregated with one grouping set for each of the two chart groups. Charts are
    rolled up from those aggregates, so the work per sale does not grow with the number of charts.
    """
    chart_groups = (CHARTS_OVER_TIME, CHARTS_BY_ATTRIBUTE)
    time_cols, attribute_cols = (
        [c for axes in charts.values() for c in axes] for charts in chart_groups
    )
    sum_exprs = [
        F.sum(c).alias(c) for c in ("quantity", "total", "gross_income", "rating")
    ]
    pre_aggregated = (
        mart.withColumns(
            {"calendar_month": month_start("date"), "hour": extract_hour("time")}
        )
        .groupingSets([time_cols, attribute_cols], *time_cols, *attribute_cols)
        .agg(
            (F.grouping(time_cols[0]) == 0).alias("over_time"),
            F.count("*").alias("invoices"),
            F.count("rating").alias("rated"),
            *sum_exprs,
        )
    )
    points = F.when(F.col("over_time"), _chart_points(chart_groups[0])).otherwise(
        _chart_points(chart_groups[1])
    )
    return (
        pre_aggregated.select("*", F.inline(points))
        .groupBy("chart", "label", "series")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.sum("quantity").alias("units"),
            F.sum("total").cast(AMOUNT_SUM).alias("total"),
            F.sum("gross_income").cast(INCOME_SUM).alias("gross_income"),
            safe_divide(F.sum("rating"), F.sum("rated")).alias("avg_rating"),
        )
    )


def dashboard_chart_extracts(spark: SparkSession, location: str) -> DataFrame:
    """Return the dataset for each chart on the sales dashboard."""
    return build_chart_extracts(read_or_derive_mart(open_tables(spark, location)))


def dashboard_filtered_kpis(
    spark: SparkSession,
    location: str,
    start: date = date(2021, 10, 1),
    end: date = date(2021, 12, 31),
    customer_type: str = "Member",
    payments: Sequence[str] = ("Credit card", "Ewallet"),
) -> DataFrame:
    """Return KPIs for the filtered sales in the given period and the same period a year earlier."""
    tables = open_tables(spark, location)
    invoice_date = F.col("invoice_date")
    periods = {
        "current": invoice_date.between(start, end),
        "year_before": invoice_date.between(
            F.add_months(F.lit(start), -12), F.add_months(F.lit(end), -12)
        ),
    }
    customers = tables.read(NDS_CUSTOMER).filter(
        F.col("customer_type") == customer_type
    )
    invoice_filter = F.col("payment").isin(*payments) & any_of(periods.values())
    month_keys = {
        month - years * 100 for month in month_key_range(start, end) for years in (0, 1)
    }
    invoices = tables.read(NDS_INVOICE, month_keys).filter(invoice_filter)
    customer_invoices = lookup_join(
        invoices, customers.select("customer_id"), "customer_id", "inner"
    )
    prices = tables.read(NDS_PRODUCT).select("product_id", "unit_price")

    # A period longer than a year overlaps the prior-year period; sales in the overlap count in both.
    period_labels = F.array(
        *(F.when(in_period, name) for name, in_period in periods.items())
    )
    kpis = (
        lookup_join(customer_invoices, prices, "product_id", keys_from=invoices)
        .withColumn("period", F.explode(period_labels))
        .filter(F.isnotnull("period"))
        .groupBy("period")
        .agg(
            F.count("*").alias("invoices"),
            F.count_distinct("customer_id").alias("buyers"),
            F.count_distinct("branch_id").alias("branches"),
            F.sum("quantity").alias("units"),
            revenue().alias("total"),
            safe_divide(revenue(), F.count("unit_price")).alias("avg_total"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        )
    )
    all_periods = create_local_dataframe(
        spark, [(name,) for name in periods], "period string"
    )
    return all_periods.join(kpis, "period", "left").fillna(
        0, ["invoices", "buyers", "branches"]
    )


def _chart_points(charts: Mapping[str, Sequence[str]]) -> Column:
    """Map a pre-aggregated row to an array with one (chart, label, series) struct per chart."""

    def build_point(chart: str, label: str = "NULL", series: str = "NULL") -> Column:
        return F.expr(
            f"struct('{chart}' chart, string({label}) label, string({series}) series)"
        )

    return F.array(*(build_point(chart, *axes) for chart, axes in charts.items()))
