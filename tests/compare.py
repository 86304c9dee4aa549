"""Helpers for comparing Spark results with reference SQL run on the same Parquet files."""

from __future__ import annotations

import math
from collections.abc import Container, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plain_sql import prepend_views
from tillhouse.tables import INPUTS, Table

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(
    data_dir: str | Path, emptied: Container[Table] = ()
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per input table. Tables in `emptied` have no rows."""
    connection = duckdb.connect()
    for table in INPUTS:
        relation = connection.read_parquet(f"{data_dir}/{table.name}.parquet")
        (relation.limit(0) if table in emptied else relation).create_view(table.name)
    return connection


def fetch_rows(
    data_dir: str | Path, sql: str, emptied: Container[Table] = ()
) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared views."""
    return connect_duckdb(data_dir, emptied).sql(prepend_views(sql)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, as printed by `explain`."""
    return df.sparkSession.sql("EXPLAIN FORMATTED TABLE {frame}", frame=df).first().plan


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Doubles use a tolerance; other values must be equal."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    expected = connect_duckdb(data_dir).sql(sql)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (c, SPARK_TYPE_NAMES.get(t, t)) for c, t in zip(expected.columns, duckdb_types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    rows = df.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
