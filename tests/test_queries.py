"""Tests that each query with DuckDB reference SQL returns the same columns and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.plans import catalog
from tests.support import assert_matches_sql, get_reference_sql

QUERIES = [
    pytest.param(query, id=name)
    for name, query in catalog().items()
    if get_reference_sql(query)
]


@pytest.fixture(scope="module")
def cases(spark, data_root, awkward_dir, empty_dir):
    """Pair each input dataset with a Spark session whose config must not affect the result."""
    custom_session = spark.newSession()
    non_ansi_session = spark.newSession()
    custom_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    custom_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    return {
        "generated": (spark, f"{data_root}/sf0.001"),
        "awkward": (custom_session, awkward_dir),
        "awkward without ANSI": (non_ansi_session, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module", params=QUERIES)
def comparisons(request, cases):
    """Run one query's comparisons concurrently, since small inputs leave cores idle."""
    query = request.param

    def compare(session, data_dir):
        assert_matches_sql(query(session, data_dir), get_reference_sql(query), data_dir)

    with ThreadPoolExecutor() as pool:
        return {
            case_name: pool.submit(compare, *case) for case_name, case in cases.items()
        }


@pytest.mark.parametrize(
    "tables", ["generated", "awkward", "awkward without ANSI", "empty"]
)
def test_query_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()
