"""Compare each job with its reference SQL spec on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratemill.catalog import discover_dataset_jobs
from ratemill.specs import spec_names, spec_sql
from tests.support import assert_same_table, run_sql

JOBS = discover_dataset_jobs()
JOBS_WITH_SPECS = sorted(JOBS.keys() & spec_names())
JOBS_WITHOUT_SPECS = sorted(JOBS.keys() - spec_names())
JOBS_KEEPING_NULL_TIMESTAMPS = [
    "compact_ticks",
    "deals_mart",
    "hourly_close",
    "hourly_rates_mart",
    "hourly_series_with_source",
    "merge_new_ticks",
    "refresh_deals_mart",
    "refresh_hourly_mart",
    "retire_old_ticks",
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one job on tiny tables leaves most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark.newSession(), data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
@pytest.mark.parametrize("data", ["odd_dir", "small_dir", "empty_dir"])
def test_job_matches_sql_spec(request, results, name, data):
    expected = run_sql(spec_sql(name), request.getfixturevalue(data))
    assert_same_table(results[name, data].result(), expected)
    assert len(expected) > 0 or data != "odd_dir"


@pytest.mark.parametrize("name", JOBS_KEEPING_NULL_TIMESTAMPS)
@pytest.mark.parametrize("data", ["undated_dir"])
def test_job_matches_sql_spec_with_null_timestamps(results, undated_dir, name, data):
    assert_same_table(
        results[name, data].result(), run_sql(spec_sql(name), undated_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SPECS)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_without_sql_spec_handles_empty_tables(results, name, data):
    expected_count = 1 if name == "approx_distinct_ticks" else 0
    assert len(results[name, data].result()) == expected_count
