"""Every job with expected-result SQL returns exactly the rows the SQL returns."""

import pytest

from riskweave.plans import jobs, pipelines, sql
from tests.compare import compare, duckdb_views


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb_views(small_dir)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_expected_sql(spark, con, small_dir, name):
    job = getattr(jobs, name, None) or getattr(pipelines, name)
    ok, msg = compare(job(spark, small_dir), con, sql.load(name))
    assert ok, msg
