"""Check that every query with reference SQL returns the same results as that SQL, on typical and edge-case data."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright import plans, streaming
from tests.support import assert_matches_sql, settings


def discover_queries_with_sql():
    """Yield ``(name, (query, sql))`` for each query that has reference SQL.

    The SQL is the constant with the query's name in uppercase, defined in its package's ``sql`` module.
    """
    module_iters = [
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    ]
    modules = [
        importlib.import_module(module_info.name)
        for module_iter in module_iters
        for module_info in module_iter
    ]
    sql_by_package = {
        module.__package__: vars(module)
        for module in modules
        if module.__name__.endswith(".sql")
    }
    for module in modules:
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = sql_by_package.get(module.__package__, {}).get(name.upper())
            if sql and query.__module__ == module.__name__:
                yield name, (query, sql)


QUERIES_WITH_SQL = dict(discover_queries_with_sql())


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each alone leaves most cores idle.

    Partition coalescing is disabled for the edge-case data so it keeps many partitions, as large tables do.
    """
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": str(
            request.param == "small_data"
        )
    }

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with settings(spark, coalesce_conf), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, *pair)
            for name, pair in QUERIES_WITH_SQL.items()
            if name in selected
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
