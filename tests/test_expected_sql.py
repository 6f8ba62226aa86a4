"""Test each SQL-expressible query against its reference SQL on sample, dirty and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import EXPECTED_SQL, assert_same_rows, connect_duckdb, rows_of
from tillstar.queries.catalog import QUERIES

DUCKDB_TYPE_NAMES = {"varchar": "string", "integer": "int"}


@pytest.fixture(scope="module", params=["sample_shop", "odd_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, shop):
    """Run the selected queries in a thread pool, since each mostly waits on small inputs."""

    def run_query(name: str):
        df = QUERIES[name](spark, shop)
        return df.dtypes, rows_of(df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(shop, results, name):
    actual_dtypes, rows = results[name].result()
    cursor = connect_duckdb(shop).execute(EXPECTED_SQL[name])
    duckdb_dtypes = [
        (column, str(dtype).lower()) for column, dtype, *_ in cursor.description
    ]
    assert actual_dtypes == [
        (column, DUCKDB_TYPE_NAMES.get(dtype, dtype)) for column, dtype in duckdb_dtypes
    ]
    assert_same_rows(rows, cursor.fetchall())
