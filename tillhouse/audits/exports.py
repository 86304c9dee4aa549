"""Data quality checks to run on a sales export before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import differing_fields, first_matching_label, any_null
from tillhouse.functions.text_forms import (
    FIELD_PATTERNS,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_field,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialise, measured
from tillhouse.sources.warehouse import open_tables
from tillhouse.tables import NDS_INVOICE, NDS_PRODUCT, RAW_INVOICES, SALE_FIELDS
from tillhouse.views import join_lookup_columns

# (determinant, dependent) pairs that normalisation assumes hold in the export.
FUNCTIONAL_DEPENDENCIES = (
    (("branch_name",), "branch_city"),
    (("unit_price",), "product_line"),
    (("product_line",), "gross_margin_percentage"),
    (("product_line", "unit_price"), "gross_margin_percentage"),
    (("invoice_id",), "customer_type"),
    (("invoice_id",), "gender"),
)
RECONCILED_FIELDS = (
    "unit_price",
    "quantity",
    "invoice_date",
    "invoice_time",
    "payment",
    "rating",
)


def raw_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each export column: missing and distinct counts, mode, max length and type patterns.

    Value counts for all columns are computed in one pass, so patterns run once per distinct value.
    """
    fields = list(SALE_FIELDS)
    raw = open_tables(spark, location).read(RAW_INVOICES)
    unpivoted = raw.unpivot([], fields, "column_name", "value")
    zero_counts = create_local_dataframe(
        spark,
        [(name, None, 0) for name in fields],
        "column_name string, value string, count long",
    )
    value_counts = (
        unpivoted.groupBy("column_name", "value").count().unionByName(zero_counts)
    )

    value, count = F.col("value"), F.col("count")
    is_present = F.coalesce(value != "", F.lit(False))
    formats = {
        "padded": value.startswith(" ") | value.endswith(" "),
        "integer_like": value.rlike(INTEGER_PATTERN),
        "decimal_like": value.contains(".") & value.rlike(NUMBER_PATTERN),
    }
    present_count = F.when(is_present, count).otherwise(0)
    most_frequent = F.min(F.when(is_present, F.struct(-count, value)))
    return value_counts.groupBy("column_name").agg(
        F.sum(count - present_count).alias("missing"),
        F.sum(present_count).alias("present"),
        F.count_if(is_present).alias("distinct_values"),
        F.max(F.when(is_present, F.length(value))).alias("max_length"),
        *(
            F.sum(F.when(matches, count).otherwise(0)).alias(name)
            for name, matches in formats.items()
        ),
        most_frequent.getField("value").alias("top_value"),
        F.max(present_count).alias("top_count"),
    )


def duplicate_invoice_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate invoice ids in the export and classify each as an exact resend or a conflict."""
    raw = open_tables(spark, location).read(RAW_INVOICES)
    versions = (
        raw.filter(F.col("invoice_id") != "")
        .groupBy(*SALE_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    invoice_stats = versions.groupBy("invoice_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.when(F.count("*") == 1, "resent").otherwise("conflict").alias("kind"),
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
    )
    return invoice_stats.filter(F.col("copies") > 1)


def functional_dependency_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count the export's violations of each functional dependency that normalisation relies on.

    All FUNCTIONAL_DEPENDENCIES are tested in one pass.
    """
    columns = {
        column
        for keys, dependent in FUNCTIONAL_DEPENDENCIES
        for column in (*keys, dependent)
    }
    raw = open_tables(spark, location).read(RAW_INVOICES)
    parsed = raw.select(
        *(parse_field(name).cast("string").alias(name) for name in sorted(columns))
    )

    dependency_structs = []
    for index, (keys, dependent) in enumerate(FUNCTIONAL_DEPENDENCIES):
        # Numeric fields contain no commas, so putting them first keeps the composite key unambiguous.
        determinant = F.concat_ws(
            ",", *sorted(keys, key=lambda name: name not in FIELD_PATTERNS)
        )
        value = F.when(~any_null(*keys), F.col(dependent))
        dependency_structs.append(
            F.struct(
                F.lit(index).alias("number"),
                determinant.alias("cause"),
                value.alias("effect"),
            )
        )
    groups = (
        parsed.select(F.inline(F.array(*dependency_structs)))
        .dropna()
        .groupBy("number", "cause", "effect")
        .count()
        .groupBy("number", "cause")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("agreeing"))
    )
    conflicts = F.col("rows") - F.col("agreeing")
    violation_counts = groups.groupBy("number").agg(
        F.sum("rows").alias("rows_used"),
        F.count("*").alias("group_count"),
        F.count_if(conflicts > 0).alias("broken_groups"),
        F.sum(conflicts).alias("rows_in_conflict"),
    )
    labels = [
        (i, ",".join(keys), dependent)
        for i, (keys, dependent) in enumerate(FUNCTIONAL_DEPENDENCIES)
    ]
    dependencies = create_local_dataframe(
        spark, labels, "number int, determinant string, dependent string"
    )
    audit = (
        dependencies.join(violation_counts, "number", "left").drop("number").fillna(0)
    )
    return audit.withColumn("holds", F.col("rows_in_conflict") == 0)


def export_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each exported sale is loaded and which fields differ from the stored invoice.

    Stored invoices are first filtered to the ids in the export, so the price lookup and parsing
    apply only to matched rows. The export is not shuffled as long as the matched set is small.
    """
    tables = open_tables(spark, location)
    raw = tables.read(RAW_INVOICES)
    export_ids = materialise(raw.select("invoice_id").distinct())
    matched = materialise(
        tables.read(NDS_INVOICE).join(export_ids, "invoice_id", "left_semi")
    )
    with_prices = join_lookup_columns(matched, tables, NDS_PRODUCT, "unit_price")
    stored = measured(
        with_prices.select("invoice_id", F.struct(*RECONCILED_FIELDS).alias("stored"))
    )

    parsed_fields = {
        name: F.when(F.isnotnull("stored"), parse_field(name))
        for name in RECONCILED_FIELDS
    }
    compared = (
        lookup_join(raw, stored, "invoice_id")
        .withColumns(parsed_fields)
        .withColumn("differing", differing_fields(RECONCILED_FIELDS, "stored"))
    )
    status_conditions = {
        "no_id": F.isnull(parse_field("invoice_id")),
        "not_loaded": F.isnull("stored"),
        "differs": F.col("differing") != "",
    }
    status = first_matching_label(status_conditions, "same")
    differing = F.when(status == "differs", F.col("differing")).alias("differing")
    return compared.select("row_id", "invoice_id", status.alias("status"), differing)
