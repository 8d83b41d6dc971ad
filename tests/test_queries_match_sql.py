"""Compare each query with its reference SQL, if it has one, on the provided and edge-case datasets."""

import pytest

from lagcast.cli import get_builtin_queries
from tests.compare import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_builtin_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, input_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        input_dir,
    )
