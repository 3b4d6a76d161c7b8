"""Check that queries return the same columns, types and rows as their SQL definitions run in DuckDB."""

import pytest

from starmill.llm.queries import benchmark_contamination, document_near_duplicates
from tests.support.compare import assert_same_table, run_sql_definition


@pytest.mark.parametrize("query", [benchmark_contamination, document_near_duplicates])
def test_query_matches_sql_definition(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir).toArrow(),
        run_sql_definition(query.__name__, sample_dir),
    )
