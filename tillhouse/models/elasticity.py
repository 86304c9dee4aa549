"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.warehouse import open_tables
from tillhouse.views import get_priced_sales, with_line_name


def price_elasticity_by_line(spark: SparkSession, location: str) -> DataFrame:
    """Fit a least squares regression of ln(quantity) on ln(unit price) per product line."""
    tables = open_tables(spark, location)
    observations = get_priced_sales(tables, "inner").filter(
        "quantity > 0 AND unit_price > 0"
    )
    y, x = F.ln("quantity"), F.ln("unit_price")

    # Compare exact values, since the floating-point variance of identical doubles may not be 0.
    prices_vary = F.min("unit_price") < F.max("unit_price")
    both_vary = prices_vary & (F.min("quantity") < F.max("quantity"))
    return (
        with_line_name(observations, tables)
        .groupBy("product_line_name")
        .agg(
            F.count("*").alias("observations"),
            F.when(both_vary, F.regr_slope(y, x))
            .when(prices_vary, 0.0)
            .alias("elasticity"),
            F.when(prices_vary, F.regr_intercept(y, x)).alias("intercept"),
            F.when(both_vary, F.regr_r2(y, x)).alias("r_squared"),
        )
    )
