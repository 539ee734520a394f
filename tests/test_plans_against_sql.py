"""Compare each deterministic query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from prefspark.cli import named_queries
from tests.support import assert_same_rows, physical_plan, run_sql, sample_dir

QUERIES = named_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df):
    plan = physical_plan(df)
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS)
    return df


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, tables):
    return (
        sample_dir() if tables == "sample" else request.getfixturevalue(f"{tables}_dir")
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tables, data_dir):
    """Yield a future for each selected query's result. Queries run in a thread pool as they mostly wait on Spark.

    Also check the physical plan of each result and of every intermediate write.
    Automatic broadcast joins are disabled for the edge-case tables to simulate cluster-scale data.
    """
    session = spark.newSession()
    if tables == "awkward":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")

    def run_query(name):
        return assert_scalable_plan(QUERIES[name](session, data_dir)).toArrow()

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    original_init = DataFrameWriter.__init__
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: original_init(writer, assert_scalable_plan(df)),
        )
        yield {
            name: pool.submit(run_query, name)
            for name in REFERENCE_SQL
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(outcomes, data_dir, name):
    assert_same_rows(outcomes[name].result(), run_sql(REFERENCE_SQL[name], data_dir))
