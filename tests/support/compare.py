"""Exact, order-independent comparison of DataFrames with each other and with SQL definitions."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from creaseline.definitions import get_sql_definition


def _strip_timezones(table):
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_multiset(table):
    return Counter(zip(*table.to_pydict().values(), strict=True))


def collect_rows(df, *columns):
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return _to_multiset((df.select(*columns) if columns else df).toArrow())


def assert_rows(df, columns, expected):
    """Assert that the space-separated columns contain exactly the expected tuples."""
    assert collect_rows(df, *columns.split()) == Counter(expected)


def run_sql(folder, statement):
    """Run DuckDB SQL over the raw tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql_definition(df, query, folder):
    """Assert that the schema and rows match the query's SQL definition run on the folder."""
    actual = _strip_timezones(df.toArrow())
    expected = run_sql(folder, get_sql_definition(query))
    assert actual.schema == expected.schema
    assert _to_multiset(actual) == _to_multiset(expected), f"rows differ on {folder}"


def get_file_mtimes(folder):
    """Return the modification times of files under a local folder, to detect rewrites."""
    root = Path(folder.removeprefix("file:"))
    files = (
        path
        for path in root.rglob("[!.]*")
        if path.is_file() and path.name != "_SUCCESS"
    )
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


@contextmanager
def rows_written(folder):
    """Yield a Counter of rows written per table under a local folder, populated on exit."""
    before = get_file_mtimes(folder)
    row_counts = Counter()
    yield row_counts
    for name, _ in get_file_mtimes(folder).items() - before.items():
        if name.endswith(".parquet"):
            num_rows = pq.read_metadata(
                Path(folder.removeprefix("file:"), name)
            ).num_rows
            row_counts[name.split("/")[0]] += num_rows
