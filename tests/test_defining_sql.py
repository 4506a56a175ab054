"""Compare each named query with its reference SQL in DuckDB, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.plans.catalogue import get_reference_sql, get_named_queries
from tests.support import assert_same_rows, run_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected case. Queries run concurrently, as one small query leaves most cores idle."""

    def run_query(name, data):
        return QUERIES[name](spark, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    expected = run_sql(folders[data], get_reference_sql(QUERIES[name]))
    assert expected.num_rows > 0 or data == "empty"
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_datasets(results, name, data):
    expected_row_counts = {"refresh_all_tables": 16, "refresh_catalog_tables": 5}
    assert results[name, data].result().num_rows == expected_row_counts.get(name, 0)
