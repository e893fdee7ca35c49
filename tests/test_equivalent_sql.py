"""Check that each deterministic report matches its reference SQL query."""

import re

import pytest

from starlane.queries.directory import get_all_reports, get_equivalent_sql
from tests.support import assert_same_rows, get_executed_plan, run_sql

DETERMINISTIC_REPORTS = {
    name: query
    for name, query in get_all_reports().items()
    if get_equivalent_sql(query)
}

pytestmark = pytest.mark.parametrize(
    "query", DETERMINISTIC_REPORTS.values(), ids=DETERMINISTIC_REPORTS
)


def assert_matches_sql(spark, query, data_dir):
    result = query(spark, data_dir)
    assert not re.search(
        "Cartesian|NestedLoopJoin|EvalPython", get_executed_plan(result)
    )
    actual = result.toArrow()
    expected = run_sql(data_dir, get_equivalent_sql(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_matches_sql_on_sample_data(spark, query, sample_shop):
    assert_matches_sql(spark, query, sample_shop)


def test_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, query, odd_shop, as_at_scale
):
    assert_matches_sql(spark, query, odd_shop)


def test_matches_sql_on_empty_tables(spark, query, empty_shop):
    assert_matches_sql(spark, query, empty_shop)
