"""Compare catalog queries with their reference SQL on sample, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from shoptrail.plans import get_query_catalog
from tests.builders import assert_same_rows, connect_duckdb, collect_rows

QUERIES = get_query_catalog()


def get_sql_statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_sql_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(
    request,
    background,
    spark,
    spark_without_broadcasts,
    sample_dir,
    awkward_dir,
    empty_dir,
):
    """Run the selected test cases in the background and return a (columns, rows) future for each."""
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (spark_without_broadcasts, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_query(name, tables):
        df = QUERIES[name](*inputs[tables])
        return df.columns, collect_rows(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        (case["name"], case["tables"]): background.submit(run_query, **case)
        for case in cases
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(request, results, tables, name):
    expected = connect_duckdb(request.getfixturevalue(f"{tables}_dir")).execute(
        get_sql_statement(name)
    )
    columns, rows = results.pop((name, tables)).result()
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())
    assert rows or tables == "empty"
