"""Tests comparing every query that has reference SQL with DuckDB, on realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import fillbook
from fillbook.cli import discover_queries
from fillbook.crosscheck import load_expected_sql
from fillbook.session import configured
from tests.builders import LARGE_SCALE_CONF
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys()
    & {path.stem for path in Path(fillbook.__file__).parent.rglob("*.sql")}
)


@pytest.fixture(
    scope="module",
    params=[("sample_folder", {}), ("odd_folder", LARGE_SCALE_CONF)],
    ids=["realistic", "odd, as if large"],
)
def comparisons(request, spark):
    """Yield a comparison future per selected query. Run them concurrently, since small jobs are mostly idle."""
    folder_fixture, spark_conf = request.param
    folder = request.getfixturevalue(folder_fixture)
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folder), load_expected_sql(name), folder
        )

    with configured(spark, spark_conf), ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(compare, name) for name in sorted(selected_queries)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
