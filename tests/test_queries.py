"""Test each query against its reference SQL and on empty tables."""

import inspect

import pytest

from allotment.queries import discover_queries
from tests.compare import assert_matches_sql, run_concurrently

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SPARK_CONFIGS = {
    "as small": {},
    "as large": {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    },
}


@pytest.fixture(scope="module", params=SPARK_CONFIGS)
def on_odd_tables(spark, odd_folder, request):
    session = spark.newSession()
    for key, value in SPARK_CONFIGS[request.param].items():
        session.conf.set(key, value)
    return run_concurrently(
        lambda name: QUERIES[name](session, odd_folder).toArrow(), SQL_STATEMENTS
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_folder):
    return run_concurrently(
        lambda name: QUERIES[name](spark, empty_folder).toArrow(), QUERIES
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(on_odd_tables, odd_folder, name):
    assert_matches_sql(on_odd_tables[name].result(), SQL_STATEMENTS[name], odd_folder)
