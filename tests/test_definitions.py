"""Check every query against its SQL definition on sample, edge-case and empty tables."""

from functools import partial

import pytest

from creaseline.definitions import get_sql_definition
from creaseline.registry import discover_queries
from creaseline.sources.catalog import run_concurrently
from tests.support.compare import assert_matches_sql_definition

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
# Global aggregates and per-table reports return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_season_participants": 1,
    "ingest_and_publish": 17,
    "publish_curated_layers": 17,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, small, awkward, empty, name):
    def check(raw):
        assert_matches_sql_definition(
            QUERIES[name](spark, raw.folder), QUERIES[name], raw.folder
        )

    run_concurrently(spark, [partial(check, raw) for raw in (small, awkward, empty)])


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_definition_handles_empty_tables(spark, empty, name):
    assert len(
        QUERIES[name](spark, empty.folder).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
