"""Row numbers, running sums and lag values that scale to groups of any size.

A window function processes each group in a single task, or the whole table if the window is
unpartitioned. These operators range-partition the rows into blocks, one per shuffle partition. Each
block is processed independently, then adjusted with offsets from a summary with one row per block.

Range boundaries come from a sample, so the blocks are materialised before they are reused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.lookup import find_hot_keys
from tillhouse.sources.scratch import materialise


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add `output_col` with consecutive row numbers sorted by `order`, starting at `after + 1`.

    The ordering must have no ties. The result is cheap to read multiple times.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    index_cols = {
        "_block": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    blocks_df = materialise(sorted_df.withColumns(index_cols))

    block_stats = sorted(
        blocks_df.groupBy("_block").agg(F.count("*"), F.max("_counter")).collect()
    )
    offsets = [0] * (max((block for block, _, _ in block_stats), default=0) + 1)
    for block, row_count, max_counter in block_stats:
        after += row_count
        offsets[block] = after - max_counter
    row_number = F.col("_counter") + F.get(F.lit(offsets), "_block")
    return blocks_df.select(*df.columns, row_number.alias(output_col))


def add_group_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    *,
    running: str | None = None,
    previous: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number in each `within` group, in ascending `order`.

    With `running`, also add `running`: the cumulative sum of that column. With `previous`, also add
    `previous`: a struct of those columns from the preceding row, null for a group's first row.
    The ordering must have no ties within a group, and the `running` column must have no nulls.

    Uses a regular window if sampling finds no hot keys. `keys_from` is an optional DataFrame that
    has roughly the same groups as `df` and is cheaper to sample.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {"position": F.row_number().over(window).cast("bigint")}
        if running:
            cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
            columns["running"] = F.sum(running).over(cumulative_window)
        if previous:
            columns["previous"] = F.lag(F.struct(*previous)).over(window)
        return columns

    if within and not find_hot_keys(
        (df if keys_from is None else keys_from).select(*within)
    ):
        return df.withColumns(
            build_window_columns(Window.partitionBy(*within).orderBy(*order))
        )

    partitioned_df = df.repartitionByRange(*within, *order)
    blocks_df = materialise(partitioned_df.withColumn("_block", F.spark_partition_id()))
    window_cols = build_window_columns(
        Window.partitionBy("_block", *within).orderBy(*order)
    )

    block_window = Window.partitionBy(*within).orderBy("_block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    block_aggs = [F.count("*").alias("_rows")]
    offset_cols = {"_rows": F.sum("_rows").over(preceding_window)}
    window_cols["position"] += F.zeroifnull("_rows")
    if running:
        block_aggs.append(F.sum(running).alias("_sum"))
        offset_cols["_sum"] = F.sum("_sum").over(preceding_window)
        window_cols["running"] += F.zeroifnull("_sum")
    if previous:
        block_aggs.append(
            F.max_by(F.struct(*previous), F.struct(*order)).alias("_last")
        )
        offset_cols["_last"] = F.lag("_last").over(block_window)
        window_cols["previous"] = F.coalesce(window_cols["previous"], "_last")

    # Only a block's first group can have started in an earlier block, so the broadcast has at
    # most one row per shuffle partition, regardless of the input size.
    key_aliases = {key: f"_carried_{key}" for key in ("_block", *within)}
    offsets_df = (
        blocks_df.groupBy(*key_aliases)
        .agg(*block_aggs)
        .withColumns(offset_cols)
        .filter(F.col("_rows").isNotNull())
        .withColumnsRenamed(key_aliases)
    )
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    joined_df = blocks_df.join(F.broadcast(offsets_df), join_conditions, "left")
    return joined_df.withColumns(window_cols).select(*df.columns, *window_cols)


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to `levels` per metric, based on the fraction of rows with a lower value.

    Scores are exact, and ties get the same score. A score depends only on which of the
    `levels - 1` cut points a value exceeds, so only those are collected and no join is needed.
    `df` is read multiple times. Metrics must be numeric and non-null.
    """
    values_df = df.withColumns(dict(metrics)).unpivot(
        [], list(metrics), "score", "merit"
    )
    counts_df = values_df.groupBy("score", "merit").count()
    histogram_df = add_group_positions(
        counts_df, ["merit"], ["score"], running="count", keys_from=values_df
    )
    row_count = max(df.count(), 1)
    score_increment = F.expr(
        f"running * {levels} div {row_count} - (running - count) * {levels} div {row_count}"
    )
    cut_points = (
        histogram_df.withColumn("rise", score_increment).filter("rise > 0").collect()
    )

    def build_score(name: str) -> Column:
        metric_cut_points = (cut for cut in cut_points if cut.score == name)
        return sum(
            (
                F.when(metrics[name] > cut.merit, cut.rise).otherwise(0)
                for cut in metric_cut_points
            ),
            F.lit(1),
        )

    return df.withColumns({name: build_score(name) for name in metrics})
