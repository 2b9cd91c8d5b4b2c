"""Test every query on realistic, edge-case and empty tables, against its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricefall import catalog
from tests.support.compare import assert_same_table, run_sql

QUERIES = catalog.queries()

# Queries without reference SQL that return table metadata, so they produce rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {"export_star_csv": 62, "run_sql_analyses": 10}

# Queries that raise an error when their input files are missing.
QUERIES_REQUIRING_FILES = {"import_csv_star", "report_csv_archive"}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Small queries spend most of their time waiting, so they run concurrently."""
    selected_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.originalname == "test_query"
    }

    def run_query(name):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_query, name) for name in QUERIES if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, data_dir, empty_dir, results):
    if data_dir == empty_dir and name in QUERIES_REQUIRING_FILES:
        assert "fact_transactions.csv" in str(results[name].exception())
        return
    result, plan = results[name].result()
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python", "Pandas")
        if operator in plan
    ]
    if sql := catalog.get_reference_sql(QUERIES[name]):
        is_sorted = sql.splitlines()[-1].startswith("ORDER BY")
        assert_same_table(result, run_sql(sql, data_dir), ordered=is_sorted)
    elif data_dir == empty_dir:
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
