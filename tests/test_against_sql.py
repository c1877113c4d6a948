"""Check that each query with reference SQL returns the same rows as DuckDB on sample, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from regionrisk.plans import all_queries
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import assert_tables_equal, connect_duckdb


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, spark, tables, tmp_path_factory) -> str:
    if request.param == "sample":
        return tables
    size = 3000 if request.param == "awkward" else 0
    return str(
        write_edge_case_tables(spark, tmp_path_factory.mktemp(request.param), size)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    expected = (
        connect_duckdb(folder)
        .sql(get_reference_sql(QUERIES_WITH_SQL[name]))
        .to_arrow_table()
    )
    assert_tables_equal(QUERIES_WITH_SQL[name](spark, folder).toArrow(), expected)
