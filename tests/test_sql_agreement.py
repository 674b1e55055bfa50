"""Every job that has a SQL statement of its result agrees with DuckDB on the same tables."""

import os

import pytest

from galeforce import jobs
from tests.oracle import SQL_DIR, assert_same_rows, sql_text

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_sf001(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql_text(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_odd(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql_text(name))
