"""Test that every job handles empty input tables."""

import pytest

from adstitch.plans.attribution.tuning import TTLS_MS, retry_ttl_sweep
from adstitch.plans.catalog import discover_jobs
from tests.support import assert_same_rows, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", discover_jobs().values())
def test_job_handles_empty_input(spark, empty_dir, job):
    expected = (
        [(ttl_ms, 0, 0, 0, 0, 0) for ttl_ms in TTLS_MS]
        if job is retry_ttl_sweep
        else []
    )
    assert_same_rows(job(spark, empty_dir), expected)
