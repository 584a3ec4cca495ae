"""Compare the corpus queries that can be expressed in SQL with their reference SQL on the sample tables."""

import pytest

from reelstar.crosscheck import SqlLibrary
from reelstar.llm.queries import (
    archived_pages,
    exact_duplicates,
    near_duplicates,
    nearest_embeddings,
)
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query", [archived_pages, exact_duplicates, near_duplicates, nearest_embeddings]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    statement = SqlLibrary().statement(query.__name__)
    assert_matches_sql(
        query(spark, sample_dir),
        statement,
        sample_dir,
        "documents",
        "embeddings",
        "pages",
    )
