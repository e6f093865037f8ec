"""Verify that every query with a reference SQL statement matches DuckDB's output exactly."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from deskloom.cli import discover_queries
from deskloom.queries import labelling
from tests.support import assert_same_table, get_physical_plan, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Submit the selected queries to a thread pool up front; running them serially leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(3)
    yield {name: pool.submit(QUERIES[name], spark, data_dir) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(results, data_dir, name):
    result_df = results[name].result()
    assert_same_table(result_df, run_sql(STATEMENTS[name], data_dir))
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (labelling.classify_tickets, labelling.SAMPLE_LABELS_SQL),
        (labelling.retest_errors, labelling.RETEST_LABELS_SQL),
    ],
    ids=["classify_tickets", "retest_errors"],
)
def test_labels_match_sql_and_token_counts_are_positive(
    spark, data_dir, query, statement
):
    result_df = query(spark, data_dir)
    assert_same_table(result_df.drop("token_count"), run_sql(statement, data_dir))
    assert result_df.filter("token_count > 0").count() == result_df.count()
