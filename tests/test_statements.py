"""Compare each report with its reference SQL query.

Query planning dominates the runtime on inputs this small, so the selected cases run concurrently,
each in its own Spark session, and each test then checks one result.
"""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from logweir import catalog, sql
from tests.support import assert_matches_sql, write_tables

REPORTS = catalog.discover_reports()
REPORTS_WITH_SQL = sorted(set(REPORTS) & set(sql.names()))


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(spark, request):
    def run_report(name: str, data_dir: str):
        return REPORTS[name](spark.newSession(), data_dir).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(min(8, spark.sparkContext.defaultParallelism))
    # Suppress printing: output from worker threads would bypass pytest's capture between tests.
    with patch("logweir.streaming.console.print"):
        yield {
            (case["name"], case["feeds"]): pool.submit(
                run_report, case["name"], request.getfixturevalue(case["feeds"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(request, results, name, feeds):
    assert_matches_sql(
        results[name, feeds].result(), request.getfixturevalue(feeds), name
    )


@pytest.mark.parametrize("feeds", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_returns_no_rows_for_empty_input(results, name, feeds):
    assert results[name, feeds].result().num_rows == 0
