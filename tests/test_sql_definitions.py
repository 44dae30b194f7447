"""Tests that every job with a SQL definition returns the same result as that query."""

import pytest

from adstitch.plans.catalog import discover_jobs
from adstitch.plans.definitions import get_sql_definition
from tests.support import assert_same_rows, run_sql, collect_tuples

JOBS_WITH_SQL_DEFINITION = [
    job for job in discover_jobs().values() if get_sql_definition(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(spark, data_dir, job):
    actual = job(spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_sql_definition(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_tuples(expected))


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
def test_sql_definition_returns_rows_for_at_least_one_dataset(sample_dir, odd_dir, job):
    assert any(
        run_sql(data_dir, get_sql_definition(job)).num_rows
        for data_dir in (odd_dir, sample_dir)
    )
