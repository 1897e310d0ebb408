"""Validate every query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from orderloom.queries.expected import expected_sql
from orderloom.queries.index import all_queries
from tests.support.compare import assert_matches_sql

QUERIES = {name: query for name, query in all_queries().items() if expected_sql(query)}


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), query, data_dir)
