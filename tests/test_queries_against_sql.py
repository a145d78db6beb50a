"""Compare each query that has reference SQL with DuckDB, using sample and edge-case rows."""

import sys

import pytest

from feedweir.cli import discover_queries
from tests.odd_rows import write_sample_with_edge_cases
from tests.support import assert_matches_sql

QUERIES = discover_queries()
SQL = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_sample_with_edge_cases(tmp_path_factory.mktemp("tables"))


@pytest.mark.parametrize("name", [name for name, sql in SQL.items() if sql])
def test_query_matches_reference_sql(spark, data_dir, name, capsys):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, SQL[name], data_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
