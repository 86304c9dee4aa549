"""Sales reports by product and product line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    cogs,
    gross_income,
    safe_divide,
    compute_tax,
    add_tax,
)
from tillhouse.functions.rules import first_matching_label
from tillhouse.operators.sequence import add_group_positions
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import open_tables
from tillhouse.tables import (
    AMOUNT_SUM,
    COST_SUM,
    INCOME_SUM,
    NDS_PRODUCT,
    NDS_PRODUCT_LINE,
)
from tillhouse.views import (
    join_lookup_columns,
    get_priced_sales,
    get_sales,
    with_line_name,
)

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of the
# products ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def sales_by_product_line(spark: SparkSession, location: str) -> DataFrame:
    """Return volume, cost, tax, revenue, gross income and average rating per product line."""
    tables = open_tables(spark, location)
    cost = F.sum(cogs())
    line_totals = materialise(
        with_line_name(get_priced_sales(tables), tables)
        .groupBy("product_line_name")
        .agg(
            F.count("*").alias("invoices"),
            F.sum("quantity").alias("units"),
            cost.cast(COST_SUM).alias("cogs"),
            compute_tax(cost).cast(AMOUNT_SUM).alias("tax"),
            add_tax(cost).cast(AMOUNT_SUM).alias("total"),
            F.sum(gross_income()).cast(INCOME_SUM).alias("gross_income"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        )
    )
    grand_total = line_totals.agg(F.sum("total")).scalar()
    return line_totals.withColumn(
        "total_share", safe_divide(F.col("total"), grand_total)
    )


def top_products_per_branch(
    spark: SparkSession, location: str, top: int = 5
) -> DataFrame:
    """Return the top products by gross income for each branch and calendar year.

    Spark also applies the rank limit before the window shuffle, so even a large branch shuffles
    only `top` rows per year from each task.
    """
    tables = open_tables(spark, location)
    year = F.year("invoice_date").alias("calendar_year")
    product_income = (
        get_priced_sales(tables, "inner")
        .filter(F.isnotnull("branch_id"))
        .groupBy("branch_id", year, "product_id", "product_line_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(gross_income()).cast(INCOME_SUM).alias("gross_income"),
        )
    )
    group_cols = ["branch_id", "calendar_year"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("gross_income"), "product_id"
    )
    ranked = product_income.withColumn("position", F.row_number().over(rank_window))
    return with_line_name(ranked.filter(F.col("position") <= top), tables).select(
        *group_cols,
        "position",
        "product_id",
        "product_line_name",
        "units",
        "gross_income",
    )


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative share."""
    tables = open_tables(spark, location)
    units_sold = (
        get_sales(tables).groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    )
    product_sales = tables.read(NDS_PRODUCT).join(units_sold, "product_id", "left")
    product_revenue = F.zeroifnull(add_tax(cogs())).cast(AMOUNT_SUM)
    products = materialise(
        product_sales.select("product_id", product_revenue.alias("total"))
    )

    total = F.col("total")
    grand_total = products.filter(total > 0).agg(F.sum(total)).scalar()
    ranked = add_group_positions(products, [-total, "product_id"], running="total")
    preceding_total = F.col("running") - total
    class_rules = {
        name: preceding_total * 100 < F.col("grand") * threshold
        for name, threshold in ABC_THRESHOLDS.items()
    }
    return ranked.withColumn("grand", grand_total).select(
        "product_id",
        "total",
        "position",
        F.when(total > 0, safe_divide(F.col("running"), F.col("grand"))).alias(
            "cumulative_share"
        ),
        first_matching_label({"none": total <= 0, **class_rules}, "C").alias(
            "abc_class"
        ),
    )


def product_line_affinity(spark: SparkSession, location: str) -> DataFrame:
    """Return support, confidence and lift for product line pairs in customer-month baskets.

    Baskets contain distinct product lines, so their size is bounded by the number of lines.
    Identical baskets are counted first, so pairs are generated only once per distinct basket.
    """
    tables = open_tables(spark, location)
    purchases = get_priced_sales(tables, "inner").filter(F.col("quantity") > 0)
    basket_counts = materialise(
        join_lookup_columns(
            purchases, tables, NDS_PRODUCT_LINE, "product_line_name", how="inner"
        )
        .groupBy("customer_id", month_start("invoice_date"))
        .agg(F.sort_array(F.collect_set("product_line_name")).alias("lines"))
        .groupBy("lines")
        .agg(F.count("*").alias("baskets"))
    )
    pairs = (
        basket_counts.withColumn("line_a", F.explode("lines"))
        .withColumn("line_b", F.explode("lines"))
        .groupBy("line_a", "line_b")
        .agg(F.sum("baskets").alias("baskets_both"))
    )

    # A self-pair gives the number of baskets containing that product line.
    is_self_pair = F.col("line_a") == F.col("line_b")
    pair_count = F.col("baskets_both")
    line_basket_count = F.max(F.when(is_self_pair, pair_count))
    pair_stats = pairs.select(
        "line_a",
        "line_b",
        line_basket_count.over(Window.partitionBy("line_a")).alias("baskets_a"),
        line_basket_count.over(Window.partitionBy("line_b")).alias("baskets_b"),
        pair_count,
    )
    total_baskets = basket_counts.agg(F.sum("baskets")).scalar()
    confidence = pair_count / F.col("baskets_a")
    return pair_stats.filter(~is_self_pair).select(
        "*",
        (pair_count / total_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("baskets_b")).alias("lift"),
    )
