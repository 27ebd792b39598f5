"""Test each built-in query against its reference SQL on sample, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from kerbstone.catalog import discover_queries, get_reference_sql
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a result future for each selected test. Small queries are latency-bound, so they run concurrently."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def get_column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(
        request.getfixturevalue(tables), get_reference_sql(QUERIES[name])
    )
    actual = results[name, tables].result()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or tables == "empty_dir"


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == (
        15 if name == "run_all_reports" else 0
    )
