"""Reference SQL definitions for the queries.

Where a result can be specified exactly, `sql/<query>.sql` next to the query's module defines it in
DuckDB SQL, written for clarity rather than scale. Tests check that both implementations agree.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return the query's SQL over views named after the raw tables, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql" if package else None
    if sql_file is None or not sql_file.is_file():
        return None
    views_file = files("creaseline.silver") / "sql" / "shared_views.sql"
    return f"{views_file.read_text('utf-8')}\nSELECT * FROM (\n{sql_file.read_text('utf-8')})"
