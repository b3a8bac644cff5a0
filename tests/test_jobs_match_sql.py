"""Test that every job with a SQL spec returns the same rows as that spec.

A single job on small tables leaves most cores idle, so the selected jobs run concurrently and each
test reports one job's result.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starmart.jobs import all_jobs
from starmart.specs import spec_files, load_spec_sql
from tests.comparing import assert_matches_sql
from tests.plans import assert_scalable, only_scalable_writes, taken_for_large

pytestmark = pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name in spec_files()]
)

CONCURRENT_JOBS = 6


def compare_selected_jobs(spark, request, source: str) -> Callable[[str], None]:
    """Run and check the jobs for all selected tests that use the requesting fixture.

    Return a function that takes a job name and re-raises that job's failure, if any.
    """

    def check_job(name: str) -> None:
        result_df = all_jobs()[name](spark, source)
        assert_matches_sql(result_df, load_spec_sql(name), source)
        assert_scalable(result_df)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures: dict[str, Future] = {
            name: pool.submit(check_job, name) for name in job_names
        }
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def assert_right_on_sample(spark, request, sample_source):
    return compare_selected_jobs(spark, request, sample_source)


@pytest.fixture(scope="module")
def assert_right_on_messy(spark, request, messy_source):
    with taken_for_large(spark), only_scalable_writes(spark):
        return compare_selected_jobs(spark, request, messy_source)


@pytest.fixture(scope="module")
def assert_right_on_empty(spark, request, empty_source):
    return compare_selected_jobs(spark, request, empty_source)


def test_matches_sql_on_sample_tables(assert_right_on_sample, name):
    assert_right_on_sample(name)


def test_matches_sql_on_messy_tables_with_large_table_plans(
    assert_right_on_messy, name
):
    assert_right_on_messy(name)


def test_matches_sql_on_empty_tables(assert_right_on_empty, name):
    assert_right_on_empty(name)
