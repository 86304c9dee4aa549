"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_dates(
    daily_df: DataFrame,
    keys: Sequence[str],
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Add missing dates, with all measures set to 0, to a DataFrame unique on key and `date`.

    Each key's series runs from its first through its last date, unless `start` or `end` extend it.
    Each row is exploded up to the key's next row, which takes one pass and avoids a calendar join.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    row_date = F.col("date")
    range_start = row_date
    if start is not None:
        range_start = F.when(
            F.lag(row_date).over(date_window).isNull(), start
        ).otherwise(row_date)
    range_end = F.coalesce(
        F.date_sub(F.lead(row_date).over(date_window), 1),
        row_date if end is None else end,
    )
    ranges_df = daily_df.withColumns({"_first": range_start, "_last": range_end})
    exploded_df = ranges_df.withColumn("_day", F.explode(F.sequence("_first", "_last")))
    measures = [
        F.when(F.col("_day") == row_date, F.col(column)).otherwise(0).alias(column)
        for column in daily_df.columns
        if column not in (*keys, "date")
    ]
    return exploded_df.select(*keys, F.col("_day").alias("date"), *measures)
