"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import SEED
from tillhouse.operators.kmeans import k_means, standardise
from tillhouse.sources.warehouse import open_tables
from tillhouse.views import buyer_profiles


def customer_segments(
    spark: SparkSession, location: str, segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each buyer a k-means segment based on recency, frequency and spending.

    Frequency and spending are log-transformed so that a few very large buyers do not dominate.
    """
    features = {
        "frequency": F.ln("invoices"),
        "spending": F.log1p(F.greatest("total", F.lit(0))),
        "recency": F.col("recency_days").cast("double"),
    }
    buyers = buyer_profiles(open_tables(spark, location)).withColumns(features)
    scaled_df = standardise(buyers, list(features))
    segment = k_means(scaled_df, list(features), segments, seed).alias("segment")
    return scaled_df.select("customer_id", "invoices", "total", "recency_days", segment)
