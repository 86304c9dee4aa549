"""Customer tier, RFM score, cohort and segment reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.money import safe_divide, revenue
from tillhouse.functions.tiers import DEFAULT_TIER_THRESHOLDS, Tiers
from tillhouse.operators.sequence import add_quantile_scores
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, open_tables
from tillhouse.tables import NDS_CUSTOMER, NDS_INVOICE, NDS_PRODUCT
from tillhouse.views import (
    join_lookup_columns,
    buyer_profiles,
    get_customers_with_units,
    is_in_calendar,
    get_sales,
)


def customer_tiers_strict(
    spark: SparkSession,
    location: str,
    low: int = DEFAULT_TIER_THRESHOLDS.low,
    high: int = DEFAULT_TIER_THRESHOLDS.high,
) -> DataFrame:
    """Return each customer's lifetime units and tier under the warehouse and gapless rules."""
    thresholds, units = Tiers(low, high), F.col("ltv")
    stored_tier = thresholds.category(units)
    strict_tier = thresholds.strict_category(units)
    return get_customers_with_units(open_tables(spark, location)).select(
        "customer_id",
        "ltv",
        stored_tier.alias("customer_category"),
        strict_tier.alias("strict_category"),
        (stored_tier != strict_tier).alias("differs"),
    )


def customer_tier_migration(spark: SparkSession, location: str) -> DataFrame:
    """Count active customers by month and tier transition, including unchanged tiers."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    prior_units = F.sum("units").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    customer_months = _aggregate_customer_months(
        open_tables(spark, location)
    ).withColumn("before", prior_units)

    units_before = F.col("before")
    from_tier = F.when(units_before.isNull(), "none").otherwise(
        DEFAULT_TIER_THRESHOLDS.category(units_before)
    )
    to_tier = DEFAULT_TIER_THRESHOLDS.category(
        F.zeroifnull(units_before) + F.col("units")
    )
    return customer_months.groupBy(
        "month", from_tier.alias("from_tier"), to_tier.alias("to_tier")
    ).agg(F.count("*").alias("customers"), F.sum("units").alias("units"))


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by month of first purchase."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    month_offset = (month_index("month") - month_index("cohort_month")).alias("since")
    cohort_activity = materialise(
        _aggregate_customer_months(open_tables(spark, location))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", month_offset)
        .agg(F.count("*").alias("customers"), F.sum("invoices").alias("invoices"))
    )

    # Fill gaps by exploding each active month over the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort_month").orderBy("since")
    cohort_start = month_index("cohort_month")
    max_offset = (
        cohort_activity.agg(F.max(cohort_start + F.col("since"))).scalar()
        - cohort_start
    )
    month_ranges = cohort_activity.withColumns(
        {
            "cohort_size": F.first("customers").over(cohort_window),
            "until": F.coalesce(F.lead("since").over(cohort_window) - 1, max_offset),
        }
    )

    def zero_if_inactive(metric: str) -> Column:
        return F.when(F.col("months_since") == F.col("since"), F.col(metric)).otherwise(
            0
        )

    return month_ranges.withColumn(
        "months_since", F.explode(F.sequence("since", "until"))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        zero_if_inactive("customers").alias("active_customers"),
        zero_if_inactive("invoices").alias("invoices"),
        (zero_if_inactive("customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("invoices"),
        "m_score": F.col("total"),
    }
    return add_quantile_scores(
        buyer_profiles(open_tables(spark, location)), score_inputs, levels=5
    )


def customer_segment_cube(spark: SparkSession, location: str) -> DataFrame:
    """Return sales and distinct buyers by customer type, gender and tier, with all subtotals.

    Each customer's tier and sales are computed in a single pass. A customer belongs to exactly
    one segment, so buyer counts are additive and the cube needs no distinct count.
    """
    tables = open_tables(spark, location)
    is_sale = is_in_calendar(tables)
    buyers = (
        join_lookup_columns(tables.read(NDS_INVOICE), tables, NDS_PRODUCT, "unit_price")
        .groupBy("customer_id")
        .agg(
            F.sum("quantity").alias("ltv"),
            F.count_if(is_sale).alias("invoices"),
            F.count_if(is_sale & F.isnotnull("unit_price")).alias("priced"),
            revenue(is_sale).alias("total"),
        )
        .filter(F.col("invoices") > 0)
    )
    enriched_buyers = buyers.join(
        tables.read(NDS_CUSTOMER), "customer_id", "left"
    ).withColumns(
        {
            "customer_gender": F.col("gender"),
            "customer_category": F.when(
                F.isnotnull("customer_type"),
                DEFAULT_TIER_THRESHOLDS.category(F.col("ltv")),
            ),
            "buyers": F.lit(1),
        }
    )
    segment_cols = ["customer_type", "customer_gender", "customer_category"]
    sum_exprs = [
        F.sum(metric).alias(metric)
        for metric in ("invoices", "buyers", "priced", "total")
    ]
    segments = enriched_buyers.groupBy(*segment_cols).agg(*sum_exprs)
    cube = segments.cube(*segment_cols).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sum_exprs
    )
    avg_total = safe_divide(F.col("total"), F.col("priced")).alias("avg_total")
    return cube.select(
        "rolled_up", *segment_cols, "invoices", "buyers", "total", avg_total
    )


def _aggregate_customer_months(tables: Snapshot) -> DataFrame:
    """Aggregate sales by customer and month, giving at most a few hundred rows per customer."""
    return (
        get_sales(tables)
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(F.count("*").alias("invoices"), F.sum("quantity").alias("units"))
    )
