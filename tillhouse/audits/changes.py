"""Audit trail of invoice corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import differing_fields, first_matching_label
from tillhouse.operators.sequence import add_group_positions
from tillhouse.sources.warehouse import open_tables
from tillhouse.tables import INVOICE_DETAIL_COLUMNS, INVOICE_FEED, NDS_INVOICE


def invoice_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Return each staged invoice version with the columns changed since the previous version.

    The stored invoice sorts before its feed rows, so a single sort finds every previous version
    without a join, even when the feed is heavily skewed towards a placeholder ID.
    """
    tables = open_tables(spark, location)
    feed_df = (
        tables.read(INVOICE_FEED).filter(F.isnotnull("invoice_id")).drop("received_at")
    )
    invoice_ids_df = feed_df.select("invoice_id").distinct()
    stored_df = tables.read(NDS_INVOICE).join(invoice_ids_df, "invoice_id", "left_semi")
    versions_df = feed_df.distinct().unionByName(stored_df, allowMissingColumns=True)
    flagged_df = versions_df.withColumn("staged", F.isnotnull("feed_id").cast("int"))
    ordered_df = add_group_positions(
        flagged_df,
        order=["feed_id"],
        within=["invoice_id"],
        running="staged",
        previous=INVOICE_DETAIL_COLUMNS,
        keys_from=feed_df,
    )

    changed_columns = F.nullif(
        differing_fields(INVOICE_DETAIL_COLUMNS, "previous"), F.lit("")
    )
    changes_df = ordered_df.filter(F.isnotnull("feed_id")).withColumn(
        "changed_columns", F.when(F.isnotnull("previous"), changed_columns)
    )
    change_conditions = {
        "new": F.isnull("previous"),
        "changed": F.isnotnull("changed_columns"),
    }
    quantity_delta = F.zeroifnull("quantity").cast("bigint") - F.zeroifnull(
        "previous.quantity"
    )
    return changes_df.select(
        "feed_id",
        "invoice_id",
        F.col("running").cast("int").alias("version_no"),
        first_matching_label(change_conditions, "same").alias("change_kind"),
        "changed_columns",
        quantity_delta.alias("quantity_delta"),
    )
