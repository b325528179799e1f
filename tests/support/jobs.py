"""Validate a job's result against its reference SQL query or brute-force implementation."""

from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_utc
from tests.support.folders import run_sql
from wakeline.jobs import all_jobs
from wakeline.jobs.plain_sql import get_job_sql

JOBS = all_jobs()


def check_result(job_name, data_dir, result):
    query = get_job_sql(JOBS[job_name])
    if query is None:
        getattr(brute_force, job_name)(data_dir, to_utc(result).to_pylist())
        return
    actual = to_utc(result)
    expected = to_utc(run_sql(data_dir, query))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
