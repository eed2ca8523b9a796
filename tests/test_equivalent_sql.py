"""Check that every job with an equivalent SQL query matches DuckDB's result for that query."""

from __future__ import annotations

from functools import cache, partial

import pytest

from statloom.plans.catalog import discover_jobs
from statloom.plans.equivalent_sql import load_equivalent_sql
from statloom.runtime import run_concurrently
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_equivalent_sql(job)
}


@pytest.fixture(scope="module")
def results(spark):
    """Return a cached function that runs all jobs on a data directory, concurrently to keep the suite fast."""

    def run_job(job, input_dir):
        try:
            return job(spark, input_dir).toArrow()
        except Exception as error:
            return error

    return cache(
        lambda input_dir: run_concurrently(
            spark,
            {
                name: partial(run_job, job, input_dir)
                for name, job in JOBS_WITH_SQL.items()
            },
        )
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["disturbed", "empty"])
def test_job_matches_equivalent_sql(results, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    actual = results(input_dir)[name]
    expected = run_sql(load_equivalent_sql(JOBS_WITH_SQL[name]), input_dir)
    if isinstance(actual, Exception):
        raise actual
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, expected)
