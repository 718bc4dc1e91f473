"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

import pytest

from sensorlake.plans import jobs, reference_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, reference_sql.load(name))


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, reference_sql.load(name))
