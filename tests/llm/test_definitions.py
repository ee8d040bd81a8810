"""Test that queries expressible in SQL match their SQL definitions on the sample corpus."""

import duckdb
import pytest

from lapstrata.definitions import build_sql_definition
from lapstrata.llm import queries
from tests.support import assert_same_rows

QUERIES_WITH_DEFINITIONS = (
    queries.near_duplicates,
    queries.hamming_neighbours,
    queries.benchmark_overlap,
    queries.repeated_lines,
)


@pytest.mark.parametrize("query", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(spark, sample_exports, query):
    conn = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{sample_exports}/{name}.parquet'")
    expected = conn.sql(build_sql_definition(query)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, sample_exports).toArrow(), expected)
