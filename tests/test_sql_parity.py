"""Check that every query with a SQL statement returns the same rows in Spark and DuckDB."""

import re

import pytest

from playtally.plans import catalog
from playtally.plans.sql import load_statements
from tests.compare import assert_matches_sql

SQL_STATEMENTS = load_statements()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_data(spark, small_data, name):
    assert_matches_sql(
        catalog()[name](spark, small_data), small_data, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_data(spark, awkward_data, as_if_large, capsys, name):
    result_df = catalog()[name](spark, awkward_data)
    assert_matches_sql(result_df, awkward_data, SQL_STATEMENTS[name])
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )
