"""Reproducible random assignment and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.draws import SEED, draw
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sequence import add_group_positions, add_row_numbers
from tillhouse.sources.scratch import materialise, measured

# Each stratum's random values are counted in 2**BAND_BITS buckets to find its sample cutoff.
BAND_BITS = 10


class CandidatePools:
    """Candidates grouped into pools by the `on` columns, with `pick` as their unique id column.

    Candidates in a pool are numbered consecutively and each row picks one number at random,
    which avoids joining a row to its entire pool.
    """

    def __init__(
        self, candidates_df: DataFrame, on: Sequence[str], id_col: str
    ) -> None:
        self.on, self.pick = on, id_col
        numbered_df = add_row_numbers(
            candidates_df.select(*on, id_col), [*on, id_col], "_number"
        )
        self.members = numbered_df.select("_number", id_col)
        pool_aggs = F.count("*").alias("candidates"), F.min("_number").alias("_lowest")
        self.extents = measured(numbered_df.groupBy(*on).agg(*pool_aggs))

    def assign(
        self,
        df: DataFrame,
        row_id_col: str,
        seed: int = SEED,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Assign each row the id of a candidate chosen uniformly at random from its pool.

        Also adds `candidates`, the pool size. The id is null if the pool is empty.
        """
        candidate_number = F.col("_lowest") + F.pmod(
            draw(self.pick, seed, row_id_col), "candidates"
        )

        def add_candidate_number(input_df: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                input_df, self.extents, self.on, keys_from=keys_from
            )
            return joined_df.withColumn("_number", candidate_number)

        numbers_df = None if keys_from is None else add_candidate_number(keys_from)
        assigned_df = lookup_join(
            add_candidate_number(df), self.members, "_number", keys_from=numbers_df
        )
        pool_size = F.zeroifnull("candidates").alias("candidates")
        return assigned_df.select(*df.columns, pool_size, self.pick)


def stratified_sample(
    df: DataFrame, stratum_col: str, row_id_col: str, one_in: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) rows from each stratum of n rows, including the null one.

    Adds `stratum_rows` and `weight`. The rows with the lowest random values are selected. A
    histogram of those values gives each stratum's cutoff bucket, so only the rows up to that
    bucket, slightly more than the sample, are shuffled and ranked.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    random_value = draw("sample", seed, row_id_col)
    bucket = F.shiftright(random_value, 64 - BAND_BITS)
    stratum_key = F.coalesce(
        F.concat(F.lit("="), F.col(stratum_col).cast("string")), F.lit("null")
    )
    bucketed_df = df.withColumns(
        {"_stratum": stratum_key, "_ticket": random_value, "_band": bucket}
    )

    stratum_window = Window.partitionBy(stratum_col)
    cutoffs_df = materialise(
        bucketed_df.groupBy(stratum_col, "_band")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("_through", F.sum("count").over(stratum_window.orderBy("_band")))
        .withColumn("_wanted", F.expr(f"(stratum_rows + {one_in - 1}) div {one_in}"))
        .filter(F.col("_through") >= F.col("_wanted"))
        .groupBy(stratum_key.alias("_stratum"), "stratum_rows", "_wanted")
        .agg(F.min("_band").alias("_last_band"))
    )
    joined_df = lookup_join(bucketed_df, cutoffs_df, "_stratum", "inner")
    candidates_df = measured(joined_df.filter(F.col("_band") <= F.col("_last_band")))
    ranked_df = add_group_positions(
        candidates_df, ["_ticket", row_id_col], [stratum_col]
    )
    weight = F.col("stratum_rows") / F.col("_wanted")
    sample_df = ranked_df.filter(F.col("position") <= F.col("_wanted"))
    return sample_df.select(*df.columns, "stratum_rows", weight.alias("weight"))
