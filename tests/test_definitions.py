"""Tests that every job with a SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ferrocast import definitions
from ferrocast.cli import all_jobs
from ferrocast.storage.scratch import scratch_scope
from tests.compare import assert_same_rows, run_sql_definition
from tests.plans import executed_plan

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in definitions.names()]
SAMPLE_DATA_JOBS = [
    "global_steel_dashboard",
    "country_year_facts",
    "export_file_audit",
    "select_best_indicator",
]
EMPTY_INPUT_JOBS = [
    "full_build",
    "publish_dashboard_extracts",
    "threshold_sensitivity",
    "stream_regional_demand",
]

CASES = [
    *((name, "awkward_dir") for name in JOBS_WITH_SQL),
    *((name, "sample_dir") for name in SAMPLE_DATA_JOBS),
    *((name, "empty_dir") for name in EMPTY_INPUT_JOBS),
]


@pytest.fixture(scope="module")
def runs(spark, request):
    """Yield a future per selected test case. Cases run concurrently because tiny inputs leave most cores idle."""

    def run_job(name, data_dir):
        with scratch_scope(spark):
            result_df = JOBS[name](spark, data_dir)
            return result_df.toArrow(), executed_plan(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_sql_definition(name, data, runs, request):
    actual, plan = runs[name, data].result()
    assert_same_rows(actual, run_sql_definition(request.getfixturevalue(data), name))
    assert actual.num_rows or data == "empty_dir"
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]
