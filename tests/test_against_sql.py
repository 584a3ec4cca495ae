"""Check every query that has a SQL equivalent against that SQL on the sample tables."""

import pytest

from reelstar.cli import discover_queries
from reelstar.crosscheck import SqlLibrary
from tests.support import assert_matches_sql

SQL = SqlLibrary()
QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), SQL.statement(name), sample_dir
    )
