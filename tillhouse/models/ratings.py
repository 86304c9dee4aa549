"""Prediction of customer ratings for sales."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import extract_hour
from tillhouse.functions.rules import PAYMENT_METHODS
from tillhouse.operators.lookup import star_join
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, open_tables
from tillhouse.tables import NDS_CUSTOMER, NDS_PRODUCT
from tillhouse.views import get_sales

FACTORS = ("branch_id", "product_line_id", "customer_type", "payment", "hour")

# Shrinks each effect towards 0, as if its level had this many additional average ratings.
PRIOR_RATINGS = 5


def with_factors(sales: DataFrame, tables: Snapshot) -> DataFrame:
    """Return the sales with FACTORS as string columns, encoding null as a separate level."""
    dimensions = {
        "product_id": tables.read(NDS_PRODUCT).select("product_id", "product_line_id"),
        "customer_id": tables.read(NDS_CUSTOMER).select("customer_id", "customer_type"),
    }
    enriched = star_join(sales, dimensions).withColumns(
        {
            "hour": extract_hour("invoice_time"),
            "payment": F.when(
                F.col("payment").isin(*PAYMENT_METHODS), F.col("payment")
            ),
        }
    )
    factor_exprs = (
        f"coalesce(string({factor}), 'none') AS {factor}" for factor in FACTORS
    )
    return enriched.selectExpr("invoice_id", "rating", *factor_exprs)


def fit_effects(
    rating_stats: DataFrame, num_ratings: int
) -> tuple[float, dict[str, DataFrame]]:
    """Fit a ridge regression and return its intercept and each factor's additive level effects.

    `rating_stats` holds the `mean_rating` and the `ratings` count for each combination of levels.
    Weighting by that count gives the same fit as training on individual sales.
    """
    index_cols = [f"{f}_index" for f in FACTORS]
    vector_cols = [f"{f}_vector" for f in FACTORS]
    stages = [
        StringIndexer(
            inputCols=list(FACTORS), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        LinearRegression(
            labelCol="mean_rating",
            weightCol="ratings",
            regParam=PRIOR_RATINGS / num_ratings,
            standardization=False,
        ),
    ]
    indexer, *_, regression = Pipeline(stages=stages).fit(rating_stats).stages

    coefficients = iter(regression.coefficients.toArray())
    effects = {}
    for factor, levels in zip(FACTORS, indexer.labelsArray):
        rows = [(level, next(coefficients)) for level in levels]
        schema = f"{factor} string, {factor}_effect double"
        effects[factor] = create_local_dataframe(
            rating_stats.sparkSession, rows, schema
        )
    return regression.intercept, effects


def rating_prediction(
    spark: SparkSession, location: str, cut: date = date(2021, 7, 1)
) -> DataFrame:
    """Predict the rating of each sale on or after `cut`, training on earlier rated sales."""
    tables = open_tables(spark, location)
    sales = get_sales(tables)
    is_training = F.col("invoice_date") < cut
    rating_stats = materialise(
        with_factors(sales.filter(is_training & F.isnotnull("rating")), tables)
        .withColumn("rating", F.col("rating").cast("double"))
        .groupBy(*FACTORS)
        .agg(
            F.count("*").alias("ratings"),
            F.avg("rating").alias("mean_rating"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
        )
    )
    overall_stats = rating_stats.agg(
        F.sum("ratings"), F.min("lowest"), F.max("highest")
    )
    num_ratings, min_rating, max_rating = overall_stats.first()
    scoring_df = with_factors(sales.filter(~is_training), tables)
    if not num_ratings:
        return scoring_df.filter("false").selectExpr(
            "invoice_id", "rating", "0D AS predicted_rating"
        )

    # Summing the effects stays within codegen, whereas the pipeline would build vectors per row.
    intercept, effects = fit_effects(rating_stats, num_ratings)
    estimate = sum(
        (F.zeroifnull(f"{factor}_effect") for factor in FACTORS), F.lit(intercept)
    )
    predicted = F.least(F.greatest(estimate, F.lit(min_rating)), F.lit(max_rating))
    scored = star_join(scoring_df, effects)
    return scored.select("invoice_id", "rating", predicted.alias("predicted_rating"))
