"""Load freshness and coverage audits, and reconciliation between layers.

Invoices and the load log are first aggregated to one row per day or month. The unpartitioned
windows in this module run over those aggregates, so their size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_literal, date_from_key, month_start
from tillhouse.functions.rules import first_matching_label
from tillhouse.operators.lookup import lookup_join, prefilter_by_size
from tillhouse.plans.control import is_successful_run
from tillhouse.plans.trials import build_loaded_warehouse
from tillhouse.sources.scratch import materialise
from tillhouse.sources.warehouse import Snapshot, open_tables
from tillhouse.tables import AMOUNT_SUM, FACT, INVOICE_FEED, LOAD_LOG, MART, NDS_INVOICE
from tillhouse.views import count_invoices_per_day


def load_log_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarise loads by month: runs, failures, most frequent error, watermark and backlog."""
    tables = open_tables(spark, location)
    by_status = (
        tables.read(LOAD_LOG)
        .groupBy(month_start("load_date").alias("month"), "status")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~_has_valid_date_range()).alias("empty_runs"),
            F.max("end_date_nds").alias("last_end"),
        )
    )
    runs = F.col("runs")
    monthly = by_status.groupBy("month").agg(
        F.sum(runs).alias("runs"),
        F.sum(F.when(is_successful_run(), runs).otherwise(0)).alias("ok_runs"),
        F.sum(F.when(~is_successful_run(), runs).otherwise(0)).alias("failed_runs"),
        F.sum(F.when(is_successful_run(), F.col("empty_runs")).otherwise(0)).alias(
            "empty_ok_runs"
        ),
        F.min(F.when(~is_successful_run(), F.struct(-runs, "status"))).status.alias(
            "top_error"
        ),
        F.max(F.when(is_successful_run(), F.col("last_end"))).alias("loaded_through"),
    )
    month_window = Window.orderBy("month")
    with_watermark = monthly.withColumn(
        "loaded_through", F.max("loaded_through").over(month_window)
    )

    # Backlog = invoices up to month end - invoices up to the watermark. Each month adds a probe
    # row at both dates so that both counts come from a single running total.
    month_end = F.last_day("month")
    watermark = F.when(
        F.isnotnull("loaded_through"), F.least("loaded_through", month_end)
    )
    probes = with_watermark.select(
        "*", _build_signed_day_rows(plus=month_end, minus=watermark)
    )
    daily_counts = (
        count_invoices_per_day(tables.read(NDS_INVOICE))
        .dropna()
        .toDF("day", "invoices")
    )
    running_total = F.zeroifnull(F.sum("invoices").over(Window.orderBy("day")))
    return (
        probes.unionByName(daily_counts, allowMissingColumns=True)
        .withColumn("signed", F.col("sign") * running_total)
        .filter(F.isnotnull("month"))
        .groupBy(*with_watermark.columns)
        .agg(F.sum("signed").alias("invoices_waiting"))
    )


def load_coverage_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find date ranges not covered by any successful load, with their invoice counts.

    Uses a sweep line: each run emits +1 on its start date and -1 the day after its end date, and a
    running sum counts the runs covering each date. Ranges are never exploded into individual days,
    however long or frequently repeated they are.
    """
    tables = open_tables(spark, location)
    successful_runs = tables.read(LOAD_LOG).filter(is_successful_run())
    boundaries = successful_runs.filter(_has_valid_date_range()).select(
        _build_signed_day_rows(
            plus=F.col("start_date_nds"), minus=F.date_add("end_date_nds", 1)
        )
    )
    daily_counts = (
        count_invoices_per_day(tables.read(NDS_INVOICE))
        .dropna()
        .toDF("day", "invoices")
    )
    events = (
        boundaries.unionByName(daily_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy("day")
        .agg(F.sum("sign").alias("sign"), F.sum("invoices").alias("invoices"))
    )

    day_window = Window.orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sale_day = F.when(F.col("invoices") > 0, F.col("day"))
    in_period = F.col("day").between(
        F.min(sale_day).over(full_window), F.max(sale_day).over(full_window)
    )
    intervals = (
        events.withColumns(
            {"covered": F.sum("sign").over(day_window) > 0, "in_period": in_period}
        )
        .filter("in_period")
        .withColumn(
            "last_day", F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day")
        )
        .withColumn("gap", F.count_if("covered").over(day_window))
    )
    watermark = successful_runs.agg(F.max("end_date_nds")).scalar()
    gaps = (
        intervals.filter(~F.col("covered"))
        .groupBy("gap")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("last_day").alias("gap_end"),
            (F.datediff(F.max("last_day"), F.min("day")) + 1).alias("days"),
            F.sum("invoices").alias("invoices"),
        )
    )
    behind_watermark = F.coalesce(F.col("gap_start") <= watermark, F.lit(False))
    return gaps.drop("gap").withColumn("behind_mark", behind_watermark)


def late_invoices_missed(spark: SparkSession, location: str) -> DataFrame:
    """Count, per invoice date, the invoices that arrived after the watermark reached that date."""
    tables = open_tables(spark, location)
    feed = tables.read(INVOICE_FEED)
    watermarks = materialise(_get_daily_watermarks(tables.read(LOAD_LOG)))

    # Rows received after the last successful run use the latest watermark.
    received_date = F.to_date("received_at")
    arrivals = feed.select(
        "feed_id",
        "invoice_id",
        "invoice_date",
        F.datediff(received_date, "invoice_date").alias("days_late"),
        F.least(
            received_date, day_literal(watermarks.agg(F.max("day")).first()[0])
        ).alias("day"),
    )
    missed = (
        lookup_join(arrivals, watermarks, "day", "inner")
        .filter(F.col("invoice_date") <= F.col("mark"))
        .groupBy("invoice_date", "invoice_id")
        .agg(
            F.count_distinct("feed_id").alias("rows"),
            F.max("days_late").alias("days_late"),
        )
    )
    stored = prefilter_by_size(tables.read(NDS_INVOICE), feed.select("invoice_id"))
    flagged = missed.join(
        stored.selectExpr("invoice_id", "true AS stored"), "invoice_id", "left"
    )
    return flagged.groupBy("invoice_date").agg(
        F.sum("rows").alias("missed_rows"),
        F.count("invoice_id").alias("missed_invoices"),
        (F.count("invoice_id") - F.count("stored")).alias("new_invoices"),
        F.max("days_late").alias("max_days_late"),
    )


def star_totals(tables: Snapshot) -> DataFrame:
    """Return one row with the fact and mart row counts and sales totals, and the watermark."""
    layers = (
        tables.read(FACT)
        .selectExpr("true AS in_fact", "total")
        .union(tables.read(MART).selectExpr("false", "total"))
    )
    filters = {"fact": F.col("in_fact"), "mart": ~F.col("in_fact")}
    sums = {
        name: F.sum(F.when(condition, F.col("total")))
        for name, condition in filters.items()
    }
    totals = layers.agg(
        *(
            F.count_if(condition).alias(f"{name}_rows")
            for name, condition in filters.items()
        ),
        *(
            total.cast(AMOUNT_SUM).alias(f"{name}_total")
            for name, total in sums.items()
        ),
    )
    watermark = (
        tables.read(LOAD_LOG)
        .filter(is_successful_run())
        .agg(F.max("end_date_nds"))
        .scalar()
    )
    return totals.withColumn("loaded_through", watermark)


def reconcile_layers(tables: Snapshot) -> DataFrame:
    """Compare monthly row counts and sales totals across the normalised layer, fact and mart."""

    def project_layer(
        layer: str, df: DataFrame, month: Column, total: Column
    ) -> DataFrame:
        return df.select(
            month.alias("month"), F.lit(layer).alias("layer"), total.alias("total")
        )

    def count_rows(layer: str) -> Column:
        return F.count_if(F.col("layer") == layer).alias(f"{layer}_rows")

    def sum_totals(layer: str) -> Column:
        layer_total = F.when(F.col("layer") == layer, F.col("total"))
        return F.sum(layer_total).cast(AMOUNT_SUM).alias(f"{layer}_total")

    total, null_total = F.col("total"), F.lit(None)
    layers = (
        project_layer(
            "nds", tables.read(NDS_INVOICE), month_start("invoice_date"), null_total
        )
        .union(
            project_layer(
                "fact", tables.read(FACT), month_start(date_from_key("date_id")), total
            )
        )
        .union(project_layer("mart", tables.read(MART), month_start("date"), total))
    )
    # Aggregate all layers together, since each aggregation in a task allocates its own memory page.
    monthly = layers.groupBy("month").agg(
        *map(count_rows, ("nds", "fact", "mart")), *map(sum_totals, ("fact", "mart"))
    )
    gap_reasons = {
        "undated": F.isnull("month"),
        "outside_calendar": F.col("mart_rows") < F.col("fact_rows"),
    }
    return monthly.withColumn("gap_reason", first_matching_label(gap_reasons))


def layer_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Report monthly row counts and sales totals per layer, and why any mart rows are missing.

    If the location has no fact table yet, reconcile the result of a dry-run full load.
    """
    tables = open_tables(spark, location)
    if not tables.has(FACT):
        tables = build_loaded_warehouse(spark, location).snapshot()
    return reconcile_layers(tables)


def _has_valid_date_range() -> Column:
    return F.coalesce(F.col("start_date_nds") <= F.col("end_date_nds"), F.lit(False))


def _build_signed_day_rows(plus: Column, minus: Column) -> Column:
    """Generate two (day, sign) rows: (`plus`, 1) and (`minus`, -1)."""
    pairs = [
        F.struct(d.alias("day"), F.lit(s).alias("sign"))
        for d, s in ((plus, 1), (minus, -1))
    ]
    return F.inline(F.array(*pairs))


def _get_daily_watermarks(load_log: DataFrame) -> DataFrame:
    """Return each day's watermark as (day, mark), from the first to the last successful run."""
    day_window = Window.orderBy("load_date")
    valid_until = F.coalesce(
        F.date_sub(F.lead("load_date").over(day_window), 1), "load_date"
    )
    return (
        load_log.filter(is_successful_run())
        .groupBy("load_date")
        .agg(F.max("end_date_nds").alias("last_end"))
        .withColumns({"mark": F.max("last_end").over(day_window), "until": valid_until})
        .select(F.explode(F.sequence("load_date", "until")).alias("day"), "mark")
    )
