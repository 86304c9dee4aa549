"""Outlier removal for invoice totals using iterative sigma clipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cogs, add_tax
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import open_tables
from tillhouse.tables import AMOUNT
from tillhouse.views import get_priced_sales, with_line_name

# Widens the threshold so floating-point error cannot clip a total exactly on the boundary.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-13


def invoice_outlier_clipping(
    spark: SparkSession, location: str, deviations: float = 4, most_passes: int = 10
) -> DataFrame:
    """Summarise invoice totals per product line after iterative sigma clipping.

    Invoices are scanned once into a cost histogram, since tax scales all costs uniformly. Each
    pass aggregates the histogram for the lines that have not converged. `rounds` counts the passes
    that removed outliers.
    """
    tables = open_tables(spark, location)
    sales = with_line_name(get_priced_sales(tables, "inner"), tables)
    counts = sales.groupBy("product_line_name", cogs().alias("cost")).count()
    # Wrap the name in an array to make the join key null-safe for the unknown product line.
    histogram = materialise(
        counts.selectExpr("array(product_line_name) AS line", "cost", "count")
    )

    def is_within_bounds(cost_col: str) -> Column:
        distance = F.abs(
            (F.col(cost_col) - F.col("centre")).cast("double") - F.col("offset")
        )
        return distance <= F.col("sd") * (deviations * ROUNDING_TOLERANCE_FACTOR)

    has_converged = is_within_bounds("lowest") & is_within_bounds("highest")
    is_inlier = is_within_bounds("cost") & F.expr("cost BETWEEN lowest AND highest")

    line_stats = materialise(
        _describe(histogram).selectExpr("*", "kept AS invoices", "0 AS rounds")
    )
    for iteration in range(1, most_passes + 1):
        unconverged = line_stats.filter(~has_converged)
        if unconverged.isEmpty():
            break
        inliers = lookup_join(histogram, unconverged, "line", "inner").filter(is_inlier)
        clipped_stats = _describe(inliers, "invoices").withColumn(
            "rounds", F.lit(iteration)
        )
        line_stats = materialise(
            clipped_stats.unionByName(line_stats.filter(has_converged))
        )

    return line_stats.select(
        F.col("line")[0].alias("product_line_name"),
        "invoices",
        (F.col("invoices") - F.col("kept")).alias("removed"),
        "rounds",
        add_tax(F.col("lowest")).cast(AMOUNT).alias("lowest_kept"),
        add_tax(F.col("highest")).cast(AMOUNT).alias("highest_kept"),
        add_tax(F.col("centre") + F.col("offset")).alias("mean_kept"),
        add_tax(F.col("sd")).alias("sd_kept"),
    )


def _describe(histogram: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute `kept`, `lowest`, `highest`, `sd` and the mean (`centre` + `offset`) per line.

    The sums are exact and are centred to within a cent of the mean before being cast to double.
    This avoids catastrophic cancellation when costs are large and close together.
    """
    sums = histogram.groupBy("line", *passthrough_cols).agg(
        F.sum("count").alias("kept"),
        F.min("cost").alias("lowest"),
        F.max("cost").alias("highest"),
        F.expr("sum(count * cost) AS costs"),
        F.expr("sum(count * cost * cost) AS squares"),
    )
    return sums.selectExpr(
        "* EXCEPT (costs, squares)",
        "CAST(costs / kept AS decimal(21, 2)) AS centre",
        "costs - centre * kept AS rest",
        "double(rest) / kept AS offset",
        "sqrt(double(squares - centre * (costs + rest)) / kept - offset * offset) AS sd",
    ).drop("rest")
