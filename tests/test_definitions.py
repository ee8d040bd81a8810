"""Test built-in queries against their SQL definitions on sample, edge-case and empty exports."""

import re

import pytest

from lapstrata.definitions import has_sql_definition
from lapstrata.errors import VersionNotFoundError
from lapstrata.registry import QUERIES
from tests.support import check_query

QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if has_sql_definition(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_sample_exports(spark, sample_exports, name):
    check_query(spark, QUERIES[name], sample_exports)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_edge_case_exports(spark, odd_exports, name):
    assert check_query(spark, QUERIES[name], odd_exports) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_exports(spark, empty_exports, name):
    query = QUERIES[name]
    if name == "circuits_rollback":
        with pytest.raises(VersionNotFoundError, match="no version 1"):
            query(spark, empty_exports)
    elif has_sql_definition(query):
        check_query(spark, query, empty_exports)
    else:
        assert query(spark, empty_exports).collect() == []
