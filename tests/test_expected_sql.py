"""Test that every job expressible in SQL exactly matches its reference query.

Each job runs on the ordinary tables, and on the edge-case ("odd") tables with broadcast joins disabled to exercise
the code paths for large data. Query planning dominates the runtime of small jobs, so several run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plaudit.plans.catalogue import all_jobs
from plaudit.plans.sql import has_expected_sql
from tests.support import assert_same_rows, run_expected_sql, physical_plan

JOBS = {name: job for name, job in all_jobs().items() if has_expected_sql(name)}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, odd_dir):
    """Map each selected test case to a future of (actual result, physical plan, expected result)."""

    def run_job(name, tables):
        session = spark.newSession()
        input_dir = data_dir if tables == "ordinary" else odd_dir
        if tables == "odd":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result_df = JOBS[name](session, input_dir)
        return (
            result_df.toArrow(),
            physical_plan(result_df),
            run_expected_sql(name, input_dir),
        )

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item.name: pool.submit(run_job, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["ordinary", "odd"])
def test_job_matches_expected_sql(request, outcomes, name, tables):
    actual, plan, expected = outcomes[request.node.name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
