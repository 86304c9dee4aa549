"""Deduplication by key and slowly changing dimension (SCD) type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import OPEN_END_DATE
from tillhouse.operators.lookup import lookup_join, prefilter_by_size
from tillhouse.sources.scratch import materialise
from tillhouse.sources.sizes import fits_broadcast


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by `order_cols` with nulls first.

    Uses an aggregation, so each task shuffles only one row per key regardless of its input size.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest_record.alias("_last")).select(*keys, "_last.*")


def flag_duplicates(
    df: DataFrame, key: str, order_col: str, is_eligible: Column, existing_df: DataFrame
) -> DataFrame:
    """Add `duplicate`: true for an eligible row whose key is stored or on an earlier eligible row.

    Only the keys are shuffled to find duplicates. There are usually few enough to broadcast, which
    avoids shuffling the full rows. Like `df`, the result is intended to be read multiple times.
    """
    incoming_keys_df = df.filter(is_eligible).select(key, order_col)
    existing_keys_df = prefilter_by_size(
        existing_df.select(key), incoming_keys_df.select(key)
    )
    all_keys_df = incoming_keys_df.unionByName(
        existing_keys_df, allowMissingColumns=True
    )
    is_new_key = F.count(order_col) == F.count("*")
    duplicate_keys_df = materialise(
        all_keys_df.groupBy(key)
        .agg(
            F.count("*").alias("_claims"),
            F.when(is_new_key, F.min(order_col)).alias("_winner"),
        )
        .filter(F.col("_claims") > 1)
    )
    is_duplicate = (
        is_eligible & F.isnotnull("_claims") & ~F.equal_null(order_col, "_winner")
    )
    flagged_df = lookup_join(df, duplicate_keys_df, key).select(
        *df.columns, is_duplicate.alias("duplicate")
    )
    return flagged_df if fits_broadcast(duplicate_keys_df) else materialise(flagged_df)


def build_scd2_history(
    base_df: DataFrame, updates_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the SCD type 2 versions of each key, without gaps or overlaps.

    `base_df` has one row per key with its validity period. `updates_df` has new values for
    `tracked_cols`, effective from `changed_on`. The highest `update_id` wins within a day, and an
    update that changes nothing creates no version. The last version takes the base row's end date,
    or stays open if there is no base row. Other base columns are copied to all versions.

    Changes are reduced to one per key and day first, so the calendar bounds the window size.
    """
    untracked_cols = [
        c for c in base_df.columns if c not in (key, "effective_from", *tracked_cols)
    ]
    changes_df = updates_df.selectExpr(
        key, "changed_on AS effective_from", "update_id", *tracked_cols
    )
    latest_state = F.max_by(F.struct(*tracked_cols), F.struct("update_id")).alias(
        "_state"
    )
    daily_df = (
        base_df.unionByName(changes_df, allowMissingColumns=True)
        .groupBy(key, "effective_from")
        .agg(latest_state, *(F.max(column).alias(column) for column in untracked_cols))
    )

    date_window = Window.partitionBy(key).orderBy("effective_from")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    inherited_cols = {
        column: F.max(column).over(unbounded_window) for column in untracked_cols
    }
    is_new_version = ~F.equal_null("_state", F.lag("_state").over(date_window))
    versions_df = daily_df.withColumns(
        {**inherited_cols, "_opens": is_new_version}
    ).filter("_opens")

    day_before_next_version = F.date_sub(F.lead("effective_from").over(date_window), 1)
    effective_to = F.coalesce(
        day_before_next_version, "effective_to", F.lit(OPEN_END_DATE)
    )
    return (
        versions_df.withColumns(
            {
                "version_no": F.row_number().over(date_window),
                "effective_to": effective_to,
            }
        )
        .withColumn("is_current", F.col("effective_to") == OPEN_END_DATE)
        .select(
            key,
            "version_no",
            "_state.*",
            "effective_from",
            *untracked_cols,
            "is_current",
        )
    )
