"""Test each query against its reference SQL on ordinary, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from tillhouse.catalog import QUERIES
from tillhouse.plain_sql import get_query_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
CASES = [
    (dataset, name)
    for name in QUERIES_WITH_SQL
    for dataset in ("ordinary", "odd", "empty")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_at_scale, small_dir, odd_dir, empty_dir):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""
    inputs = {
        "ordinary": (spark, small_dir),
        "odd": (spark_at_scale, odd_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(dataset: str, name: str) -> None:
        session, folder = inputs[dataset]
        result_df = QUERIES[name](session, folder)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        rows = assert_matches_sql(result_df, folder, get_query_sql(QUERIES[name]))
        assert rows or dataset == "empty", "the tables give this query nothing to find"

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [item.callspec.params["case"] for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
