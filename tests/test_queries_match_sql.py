"""Check that each query matches its reference SQL, if any, on realistic and edge-case data."""

import sys

import pytest

from flowtally.cli import discover_queries
from tests.support import assert_same_rows, collect_rows, run_sql

QUERY_SQL_CASES = [
    pytest.param(query, statement, id=name)
    for name, query in discover_queries().items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("query, statement", QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, request, tables, query, statement):
    input_dir = request.getfixturevalue(tables)
    columns, expected = run_sql(input_dir, statement)
    result_df = query(spark, input_dir)
    assert expected
    assert result_df.columns == columns
    assert_same_rows(collect_rows(result_df), expected)
