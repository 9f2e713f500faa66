"""Tests for each named query against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartway.plans.registry import discover_queries
from tests.comparing import assert_same_table, run_sql, get_sql_statements

QUERIES = discover_queries()
STATEMENTS = get_sql_statements()


def check(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    if name in STATEMENTS:
        assert_same_table(result, run_sql(data_dir, STATEMENTS[name]))
    else:
        assert result.isEmpty()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since a single query on tables this small leaves cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_sql_returns_no_rows_for_empty_input(outcomes, name, tables):
    outcomes[name, tables].result()
