"""Run every catalog query on typical, dirty and empty tables, comparing with any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sunledger.plans.catalog import get_all_queries
from sunledger.plans.expected_sql import load_expected_sql
from tests.odd_tables import write_empty_tables, write_odd_tables
from tests.support import assert_same_rows, data_dir, connect_duckdb

QUERIES = get_all_queries()

# Queries that must return sorted results, mapped to (sort column, descending).
ORDERED_QUERIES = {
    "yearly_max_avg": ("year", False),
    "pivot_max_year_month": ("year", False),
    "peak_month_per_year": ("year", False),
    "sort_by_year": ("year", False),
    "top_mortality_territories": ("position", False),
    "uv_vs_incidence": ("case_count", True),
    "uv_vs_mortality": ("case_count", True),
    "cohort_incidence": ("case_count", True),
    "cohort_mortality": ("case_count", True),
    "sort_by_count_desc": ("case_count", True),
}

DATASET_FACTORIES = {
    "typical": lambda _: data_dir("sf0.01"),
    "odd": write_odd_tables,
    "empty": write_empty_tables,
}


@pytest.fixture(scope="module", params=DATASET_FACTORIES)
def running(request, spark, tmp_path_factory):
    """Yield a DuckDB connection for one dataset and futures for the selected queries."""
    folder = DATASET_FACTORIES[request.param](tmp_path_factory.mktemp(request.param))
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    names = [
        params["name"]
        for params in selected_params
        if params["running"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda q: q(spark, folder).toArrow(), QUERIES[name])
        for name in names
    }
    yield connect_duckdb(folder), futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(running, name):
    connection, futures = running
    result = futures[name].result()

    expected_sql = load_expected_sql(QUERIES[name])
    if expected_sql is not None:
        assert_same_rows(result, connection.sql(expected_sql).to_arrow_table())
    if name in ORDERED_QUERIES:
        column, descending = ORDERED_QUERIES[name]
        values = result[column].to_pylist()
        non_null = sorted(
            (value for value in values if value is not None), reverse=descending
        )
        assert values == non_null + [None] * (len(values) - len(non_null))
