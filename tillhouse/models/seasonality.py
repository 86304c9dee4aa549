"""Weekday, month and holiday effects on each branch's invoice count."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillhouse.functions.dates import iso_weekday
from tillhouse.operators.series import fill_missing_dates
from tillhouse.sources.warehouse import open_tables
from tillhouse.views import get_sales, with_holiday_flag


def seasonal_sales_factors(
    spark: SparkSession, location: str, sweeps: int = 20
) -> DataFrame:
    """Estimate expected invoices per day for each branch, month, weekday and holiday flag.

    Spark aggregates each branch to at most 12 x 7 x 2 cells. Iterative proportional fitting then
    runs on those cells in a single task, avoiding three shuffles per sweep.
    """
    tables = open_tables(spark, location)
    daily_counts = (
        get_sales(tables)
        .where(F.isnotnull("branch_id"))
        .groupBy("branch_id", F.col("invoice_date").alias("date"))
        .agg(F.count("*").alias("invoices"))
    )
    cells = (
        with_holiday_flag(fill_missing_dates(daily_counts, ["branch_id"]), tables)
        .withColumns({"month": F.month("date"), "day": iso_weekday("date")})
        .groupBy("branch_id", "month", "day", "holiday")
        .agg(F.count("*").alias("days"), F.sum("invoices").alias("invoices"))
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fit_branch(pdf: pd.DataFrame) -> pd.DataFrame:
        days = pdf["days"].to_numpy()
        invoices = pdf["invoices"].to_numpy()
        factors = [pdf[name].to_numpy() for name in ("day", "month", "holiday")]
        expected = np.ones(len(pdf))
        for levels in factors * sweeps:
            observed = np.bincount(levels, invoices)
            fitted = np.bincount(levels, days * expected)
            expected *= np.divide(
                observed, fitted, out=np.zeros_like(observed), where=fitted != 0
            )[levels]
        return pdf.assign(expected_per_day=expected)

    schema = StructType([*cells.schema, StructField("expected_per_day", DoubleType())])
    return cells.groupBy("branch_id").applyInPandas(fit_branch, schema)
