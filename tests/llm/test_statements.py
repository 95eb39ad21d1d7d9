"""Check that each query matches its reference SQL on every column the SQL returns."""

import pytest

from flowtally.llm import queries, statements
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            getattr(queries, name.removesuffix("_SQL").lower()), statement, id=name
        )
        for name, statement in vars(statements).items()
        if name.endswith("_SQL")
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    columns, expected = run_sql(data_dir, statement)
    assert_same_rows(collect_rows(query(spark, data_dir).select(*columns)), expected)
