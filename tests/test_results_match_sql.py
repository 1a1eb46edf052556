"""Check that each job with reference SQL matches it on both regular and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.plans import get_expected_sql
from shelfcast.plans.catalog import JOBS
from tests.helpers import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if get_expected_sql(job)]


def compare(spark, name, data_dir):
    assert_matches_sql(
        JOBS[name](spark, data_dir), data_dir, get_expected_sql(JOBS[name])
    )


@pytest.fixture(scope="class")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single job on small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        (name, data_fixture): pool.submit(
            compare, spark, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


class TestJobsWithExpectedSql:
    @pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
    @pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
    def test_result_matches_sql(self, comparisons, name, tables):
        comparisons[name, tables].result()
