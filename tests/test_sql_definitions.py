"""Test that deterministic queries match their reference SQL and that all queries handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sunledger import MissingInputError
from sunledger.queries import discover_queries
from sunledger.queries.sql import build_sql, has_sql_file
from tests.compare import assert_same_rows, run_sql
from tests.conftest import LARGE_SCALE_CONF

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_file(name)]
FILE_BASED_QUERIES = {
    "ingest_telemetry",
    "ingest_replace_systems",
    "merge_telemetry_deliveries",
    "raw_files_to_report",
}


@pytest.fixture(scope="module")
def folders(sample_fleet, awkward_fleet, empty_fleet):
    return {"sample": sample_fleet, "awkward": awkward_fleet, "empty": empty_fleet}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, each in its own session, since small Spark jobs leave most cores idle."""

    def run_query(fleet, name):
        session = spark.newSession()
        for key, value in (LARGE_SCALE_CONF if fleet == "awkward" else {}).items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[fleet]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["fleet"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, folders, fleet, name):
    expected = run_sql(build_sql(name), folders[fleet])
    assert expected.num_rows, "the fleet should give every query something to find"
    assert_same_rows(results[fleet, name].result(), expected)


@pytest.mark.parametrize("fleet", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, folders, fleet, name):
    if name in FILE_BASED_QUERIES:
        with pytest.raises(MissingInputError, match="no file matching"):
            results[fleet, name].result()
    elif name in QUERIES_WITH_SQL:
        assert_same_rows(
            results[fleet, name].result(), run_sql(build_sql(name), folders[fleet])
        )
    else:
        assert results[fleet, name].result().num_rows == 0
