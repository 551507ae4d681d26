"""Tests that each exact (non-approximate) query matches its reference SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, run_sql
from wattsleuth import plans


def discover_sql_queries():
    for module in pkgutil.iter_modules(plans.__path__, "wattsleuth.plans."):
        if module.name.endswith("_sql") and not module.name.endswith("inputs_sql"):
            sql_statements = vars(importlib.import_module(module.name))
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if (
                    query.__module__ == query_module.__name__
                    and name.upper() in sql_statements
                ):
                    yield pytest.param(query, sql_statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def setups(spark, data_dir, odd_dir):
    """Return a session and data path per setup. Edge-case data uses the large-scale code paths."""
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)
    return {
        "realistic": (spark, data_dir),
        "odd_and_skewed": (large_scale_session, odd_dir),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(query, setup):
        return query(*setups[setup]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["setup"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["realistic", "odd_and_skewed"])
@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(setups, results, query, sql, setup):
    _, input_dir = setups[setup]
    expected = run_sql(input_dir, sql)
    assert expected.num_rows
    assert_same_rows(results[query, setup].result(), expected)
