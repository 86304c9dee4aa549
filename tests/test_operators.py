"""Test numbering, sampling, series, constraints and clustering against Python or native windows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import make_df
from tillhouse.operators.constraints import (
    ConstraintError,
    find_orphans,
    validate_constraints,
)
from tillhouse.operators.kmeans import k_means, standardise
from tillhouse.operators.sampling import CandidatePools, stratified_sample
from tillhouse.operators.sequence import (
    add_group_positions,
    add_row_numbers,
    add_quantile_scores,
)
from tillhouse.operators.series import fill_missing_dates
from tillhouse.operators.versions import flag_duplicates
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.tables import NDS_CUSTOMER


def test_row_numbers_are_contiguous_across_blocks(any_spark):
    df = any_spark.range(1000).selectExpr("id * 7919 % 1009 AS value")
    numbered = collect_sorted_rows(
        add_row_numbers(df, ["value"], "number", after=2**40)
    )
    assert [number for _, number in numbered] == list(range(2**40 + 1, 2**40 + 1001))


def test_group_positions_match_native_window_functions(any_spark):
    group_expr = "CASE WHEN id % 10 < 7 THEN 500 WHEN id % 10 < 9 THEN id END AS group"
    df = any_spark.range(1000).selectExpr("id", group_expr, "id % 13 - 6 AS amount")
    window = Window.partitionBy("group").orderBy("id")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum("amount").over(window),
        F.lag(F.struct("amount")).over(window),
    )
    actual_df = add_group_positions(
        df, ["id"], ["group"], running="amount", previous=["amount"]
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_quantile_scores_reflect_fraction_of_lower_values(spark_at_scale):
    df = spark_at_scale.range(203).selectExpr("id", "if(id < 150, 0, id % 7) AS tied")
    scored = add_quantile_scores(
        df, {"a": F.col("id"), "b": F.col("tied")}, levels=5
    ).collect()
    for row in scored:
        assert row.a == 1 + 5 * row.id // 203
        assert row.b == 1 + 5 * sum(other.tied < row.tied for other in scored) // 203


def test_pool_assignment_is_uniform_and_independent_of_row_order(spark, spark_at_scale):
    def collect_assignments(session, num_partitions):
        candidates_df = session.range(40).selectExpr(
            "id * 3 AS pick", "if(id < 30, 'a', 'b') AS kind"
        )
        kind_expr = "array('a', 'b', 'c', NULL)[int(id % 4)] AS kind"
        df = session.range(9000).selectExpr("id", kind_expr)
        pools = CandidatePools(
            candidates_df.repartition(num_partitions), ["kind"], "pick"
        )
        return collect_sorted_rows(pools.assign(df.repartition(num_partitions), "id"))

    result = collect_assignments(spark, 1)
    assert result == collect_assignments(spark_at_scale, 5)
    counts = Counter(row[1:] for row in result)
    assert counts.pop(("c", 0, None)) == counts.pop((None, 0, None)) == 2250
    assert set(counts) == {
        ("a", 30, n * 3) if n < 30 else ("b", 10, n * 3) for n in range(40)
    }
    for (_, size, _), count in counts.items():
        assert abs(count - 2250 / size) < 5 * math.sqrt(2250 / size)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, spark_at_scale):
    sizes = {None: 250, "null": 1, "a": 100, "b": 101, "hot": 5000}
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]

    def collect_sample(session, rows):
        population_df = create_local_dataframe(session, rows, "id long, stratum string")
        return collect_sorted_rows(
            stratified_sample(population_df, "stratum", "id", one_in=100)
        )

    sample = collect_sample(spark, list(enumerate(strata)))
    assert sample == collect_sample(spark_at_scale, list(enumerate(strata))[::-1])
    assert Counter(row[1:] for row in sample) == {
        (stratum, size, size / math.ceil(size / 100)): math.ceil(size / 100)
        for stratum, size in sizes.items()
    }


def test_missing_dates_are_filled_with_zero(spark):
    rows = [
        (None, date(2021, 1, 1), 5),
        (None, date(2021, 1, 3), 7),
        ("a", date(2021, 1, 2), 1),
    ]
    filled_df = fill_missing_dates(
        create_local_dataframe(spark, rows, "key string, date date, sales long"),
        ["key"],
    )
    assert_same_rows(filled_df.collect(), [*rows, (None, date(2021, 1, 2), 0)])


def test_first_eligible_row_for_new_key_is_not_a_duplicate(any_spark):
    rows = [
        (1, "a", False),
        (2, "a", True),
        (3, "a", True),
        (4, "stored", True),
        (5, None, False),
    ]
    flagged_df = flag_duplicates(
        create_local_dataframe(
            any_spark, rows, "id long, key string, eligible boolean"
        ),
        "key",
        "id",
        F.col("eligible"),
        create_local_dataframe(any_spark, [("stored",), ("other",)], "key string"),
    )
    assert collect_sorted_rows(flagged_df.filter("duplicate"), "id") == [(3,), (4,)]
    assert collect_sorted_rows(flagged_df.filter("NOT duplicate"), "id") == [
        (1,),
        (2,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("row", "message"),
    [
        ({"customer_id": 1}, "the key is repeated where customer_id = 1"),
        ({"customer_id": None}, "the key is null"),
        ({"effective_to": None}, "effective_to is null where customer_id = 2"),
        ({"gender": "female"}, "gender is not allowed"),
    ],
)
def test_constraint_error_describes_the_violation(spark, row, message):
    with pytest.raises(ConstraintError, match=message):
        validate_constraints(NDS_CUSTOMER, make_df(spark, NDS_CUSTOMER, [{}, row]))


def test_orphans_are_counted_for_both_small_and_large_parent_tables(spark):
    df = create_local_dataframe(
        spark, [(1, -1), (9, -1), (9, 2), (None, None)], "small int, large long"
    )
    orphans_df = find_orphans(
        df, {"small": spark.range(3), "large": spark.range(2_000_000)}
    )
    assert collect_sorted_rows(orphans_df) == [("large", -1, 2), ("small", 9, 2)]


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([7.0] * 4, 1),
        ([0.0, 0.0, 1.0, 2.0], 3),
        ([0.0, 1e-4, 2e-4, 3e-4, 4e-4, 1000.0], 5),
    ],
)
def test_k_means_avoids_empty_clusters_when_possible(spark, values, clusters):
    df = create_local_dataframe(
        spark, [(value, 1.0) for value in values], "x double, y double"
    )
    points_df = standardise(df, ["x", "y"])
    labels_df = points_df.select(k_means(points_df, ["x", "y"], k=5)).distinct()
    assert collect_sorted_rows(labels_df) == [(cluster,) for cluster in range(clusters)]
