"""Check that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spinledger.plans.catalog import named_queries, get_reference_sql
from tests.support import assert_tables_equal, run_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
QUERY_OPTIONS = {"window_close_emission": {"window_seconds": 1}}


@pytest.fixture(scope="module")
def data_dirs(test_data, awkward_dir, empty_dir):
    return {"sample": test_data / "sf0.01", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future per selected case. Small queries mostly wait, so they run concurrently."""

    def run_query(name, tables):
        options = QUERY_OPTIONS.get(name, {})
        return QUERIES[name](
            spark.newSession(), str(data_dirs[tables]), **options
        ).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dirs, name, tables):
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dirs[tables])
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == (
        5 if name == "result_documents" else 0
    )
