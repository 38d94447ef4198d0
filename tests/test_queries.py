"""Tests that compare each query with its reference SQL on typical, edge case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from decoylens.queries.catalog import get_all_queries, load_reference_sql
from tests.awkward_capture import write_edge_case_capture
from tests.support import (
    STRESS_CONF,
    assert_same_rows,
    run_duckdb_query,
    write_data_folder,
)

QUERIES = get_all_queries()


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def outcomes(request, spark, small_data, tmp_path_factory):
    """Yield a data directory and a future for each selected query, run on it in a thread pool."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp(request.param)
    session.conf.set("spark.sql.shuffle.partitions", "3")
    if request.param == "awkward":
        data_dir = write_edge_case_capture(folder)
        for key, value in STRESS_CONF.items():
            session.conf.set(key, value)
    else:
        data_dir = (
            small_data if request.param == "typical" else write_data_folder(folder)
        )

    def run_query(name):
        result = QUERIES[name](session, data_dir)
        return result.columns, result.collect()

    tests = (item for item in request.session.items if item.module is request.module)
    selected_queries = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(6)
    yield data_dir, {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    columns, rows = futures[name].result()
    reference_sql = load_reference_sql(QUERIES[name])
    if reference_sql:
        expected_columns, expected_rows = run_duckdb_query(data_dir, reference_sql)
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
