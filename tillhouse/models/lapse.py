"""Customer lapse (churn) prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, open_tables
from tillhouse.tables import NDS_CUSTOMER
from tillhouse.views import get_sales

FEATURES = (
    "recency_days / 365",
    "ln(recency_days)",
    "ln(tenure_days)",
    "ln(invoices)",
    "log1p(last_quarter)",
    "log1p(last_year)",
    # Expected purchases since the last one, at the customer's historical purchase rate.
    "log1p(recency_days * invoices / (tenure_days - recency_days + 30))",
    "double(customer_type <=> 'Member')",
)


def build_purchase_histories(tables: Snapshot, cut: date, months: int) -> DataFrame:
    """Build customer features as of `cut`, and `training` rows as of `months` earlier, in one pass.

    `lapsed` is true if the customer made no purchase in the following `months` months. For
    training rows, that label window ends before `cut`, which prevents leakage from later sales.
    """
    invoice_date = F.col("invoice_date")

    def aggregate_as_of(start: Column, end: Column, training: bool) -> Column:
        age_days = F.when(invoice_date < start, F.datediff(start, invoice_date))
        return F.struct(
            F.lit(training).alias("training"),
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count(age_days).alias("invoices"),
            F.count_if(age_days <= 91).alias("last_quarter"),
            F.count_if(age_days <= 365).alias("last_year"),
            (F.count_if((invoice_date >= start) & (invoice_date < end)) == 0).alias(
                "lapsed"
            ),
        )

    cutoff = F.lit(cut)
    feature_sets = F.array(
        aggregate_as_of(F.add_months(cutoff, -months), cutoff, training=True),
        aggregate_as_of(cutoff, F.add_months(cutoff, months), training=False),
    )
    buyers = get_sales(tables).groupBy("customer_id").agg(feature_sets.alias("views"))
    enriched = buyers.join(tables.read(NDS_CUSTOMER), "customer_id", "left")
    return enriched.select("customer_id", "customer_type", F.inline("views")).filter(
        "invoices > 0"
    )


def customer_lapse_prediction(
    spark: SparkSession, location: str, cut: date = date(2021, 7, 1), months: int = 6
) -> DataFrame:
    """Predict each existing buyer's probability of no purchase for `months` months from `cut`."""
    histories = materialise(
        build_purchase_histories(open_tables(spark, location), cut, months)
    )
    features_df = histories.withColumns(
        {
            "features": array_to_vector(F.array(*map(F.expr, FEATURES))),
            "label": F.col("lapsed").cast("double"),
        }
    )
    train_df = features_df.filter("training")
    scoring_df = features_df.filter("NOT training")

    num_examples, num_lapsed = train_df.agg(F.count("*"), F.count_if("lapsed")).first()
    if 0 < num_lapsed < num_examples:
        model = LogisticRegression(regParam=1 / num_examples, maxIter=25, tol=1e-4).fit(
            train_df
        )
        scoring_df = model.transform(scoring_df)
        score = vector_to_array(F.col("probability"))[1]
    else:
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        score = F.lit((num_lapsed + 1) / (num_examples + 2))
    probability = score.alias("lapse_probability")
    return scoring_df.select("customer_id", "recency_days", "lapsed", probability)
