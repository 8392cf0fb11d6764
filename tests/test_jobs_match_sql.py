"""Run every job and compare its result with the DuckDB reference query, if it has one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from snapledger.plans.catalogue import JOBS
from snapledger.settings import configured
from tests.support import LARGE_SCALE_CONF, assert_matches_sql

SCENARIOS = {
    "sample tables": ("sample_dir", {}),
    "awkward tables, planned as if huge": ("awkward_dir", LARGE_SCALE_CONF),
    "a single date": ("single_date_dir", {}),
    "empty tables": ("empty_dir", {}),
}


def _find_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: statement for name in JOBS if (statement := _find_reference_sql(name))
}


@pytest.fixture(scope="module", params=SCENARIOS)
def checks(request, spark):
    """Check the selected jobs for a scenario and yield their futures by job name.

    Jobs run concurrently because a single job leaves most cores idle.
    """
    fixture_name, spark_conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)

    def check_job(job_name: str) -> None:
        result_df = JOBS[job_name](spark, data_dir)
        if job_name in REFERENCE_SQL:
            assert_matches_sql(result_df, data_dir, REFERENCE_SQL[job_name])
        else:
            result_df.collect()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    job_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    with configured(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        yield {job_name: pool.submit(check_job, job_name) for job_name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_and_matches_reference_sql(checks, name):
    checks[name].result()
