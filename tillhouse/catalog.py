"""Query registry. Each query is a function of `(spark, location)` that never modifies `location`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import changes, exports, integrity, load_health, stored
from tillhouse.models import (
    elasticity,
    forecast,
    lapse,
    outliers,
    ratings,
    seasonality,
    segments,
)
from tillhouse.plans import (
    build,
    catch_up,
    daily_summary,
    dimensions,
    history,
    ingest,
    invoices,
    master_data,
    matching,
    normalise,
    restatement,
    trials,
)
from tillhouse.reports import (
    customers,
    dashboard,
    estimates,
    places,
    point_in_time,
    products,
    trends,
)
from tillhouse.streaming import intake, running_totals, star

Query = Callable[[SparkSession, str], DataFrame]

DRY_RUN_LOADS: tuple[Query, ...] = (
    ingest.export_lines_ingest,
    ingest.raw_invoice_typing,
    master_data.nds_reference_load,
    master_data.master_data_extension,
    master_data.product_key_assignment,
    matching.product_pick_per_price,
    matching.product_match_by_line_and_price,
    matching.customer_random_assignment,
    invoices.nds_invoice_load,
    normalise.daily_intake_summary,
    invoices.invoice_bulk_load,
    invoices.nds_invoice_upsert,
    invoices.invoice_csv_export,
    history.customer_scd2_history,
    history.product_scd2_merge,
    dimensions.calendar_dim_build,
    dimensions.dimension_load,
    trials.fact_load_full,
    trials.fact_load_incremental,
    trials.fact_load_backfill,
    trials.fact_load_lookback,
    trials.backfill_plan,
    trials.mart_full_refresh,
    trials.mart_range_upsert,
    catch_up.catch_up_in_slices,
    build.warehouse_build_from_export,
    build.warehouse_build_by_line,
    restatement.mart_history_restatement,
    daily_summary.daily_summary_upkeep,
)
DRY_RUN_STREAMS: tuple[Query, ...] = (
    intake.stream_export_validation,
    intake.stream_invoice_dedup,
    star.stream_fact_append,
    star.stream_mart_upsert,
    running_totals.stream_branch_hourly_sales,
    running_totals.stream_customer_tiers,
    running_totals.stream_current_prices,
)
AUDITS: tuple[Query, ...] = (
    exports.raw_column_profile,
    exports.duplicate_invoice_keys,
    exports.functional_dependency_audit,
    exports.export_reconciliation,
    integrity.constraint_violation_counts,
    integrity.foreign_key_orphans,
    integrity.validity_window_audit,
    stored.stored_constraint_audit,
    stored.duplicate_master_rows,
    changes.invoice_change_log,
    load_health.load_log_summary,
    load_health.load_coverage_gaps,
    load_health.late_invoices_missed,
    load_health.layer_reconciliation,
)
REPORTS: tuple[Query, ...] = (
    products.sales_by_product_line,
    products.top_products_per_branch,
    products.product_abc_classes,
    products.product_line_affinity,
    places.branch_monthly_statement,
    places.sales_rollup_by_place,
    places.weekday_hour_traffic,
    places.payment_mix_by_city,
    places.rating_distribution,
    customers.customer_tiers_strict,
    customers.customer_tier_migration,
    customers.customer_cohort_retention,
    customers.customer_rfm_scores,
    customers.customer_segment_cube,
    trends.iso_weekly_sales_trend,
    trends.daily_sales_moving_average,
    trends.holiday_sales_uplift,
    point_in_time.invoice_price_as_of,
    point_in_time.sales_by_customer_type_as_of,
    point_in_time.catalog_snapshot_as_of,
    point_in_time.price_change_effect,
    dashboard.dashboard_chart_extracts,
    dashboard.dashboard_filtered_kpis,
    estimates.approx_distinct_customers,
    estimates.approx_invoice_total_quantiles,
    estimates.frequent_products,
    estimates.stratified_invoice_sample,
)
MODELS: tuple[Query, ...] = (
    elasticity.price_elasticity_by_line,
    outliers.invoice_outlier_clipping,
    seasonality.seasonal_sales_factors,
    segments.customer_segments,
    ratings.rating_prediction,
    lapse.customer_lapse_prediction,
    forecast.city_revenue_forecast,
)

QUERIES = {
    q.__name__: q
    for q in (*DRY_RUN_LOADS, *DRY_RUN_STREAMS, *AUDITS, *REPORTS, *MODELS)
}
