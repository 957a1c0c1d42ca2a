"""Test that every query with a reference SQL implementation returns the same rows as that SQL in DuckDB."""

import pytest

from leadloom.catalog import has_sql, named_queries, load_sql
from tests.support import query_duckdb, assert_same_rows, results_in_advance


@pytest.fixture(scope="module")
def result_of(request):
    with results_in_advance(request) as results:
        yield results


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", list(filter(has_sql, named_queries())))
def test_query_matches_reference_sql(request, result_of, query, data):
    assert_same_rows(
        result_of(query, data),
        query_duckdb(request.getfixturevalue(data), load_sql(query)),
    )
