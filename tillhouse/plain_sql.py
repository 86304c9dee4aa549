"""Reference implementations of the queries in plain DuckDB SQL.

The statements are written for clarity, not for scale, and share no logic with the Spark jobs. The
tests compare the two. For a query with random or estimated values, a separately named statement
returns the deterministic part of the result, or a baseline that the query should outperform.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def read_statement(package: str, name: str) -> str:
    """Read a statement from a package's `sql` folder. It may use the views in `views.sql`."""
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL over the input tables, or None if it has no exact result."""
    package = query.__module__.rpartition(".")[0]
    try:
        return (
            prepend_views(read_statement(package, query.__name__)) if package else None
        )
    except FileNotFoundError:
        return None


def prepend_views(sql: str) -> str:
    """Prepend the shared view definitions to a statement."""
    views_sql = (files(__package__) / "views.sql").read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{sql}\n)"
