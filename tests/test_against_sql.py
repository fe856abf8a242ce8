"""Spark jobs against independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from carrierlake import jobs
from carrierlake.plans.checks_sql import ORACLE_SQL
from tests.helpers import assert_same_rows, rows_of_spark, rows_of_sql

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_sf001(spark, sf001, name):
    actual = rows_of_spark(getattr(jobs, name)(spark, sf001))
    assert_same_rows(actual, rows_of_sql(sf001, ORACLE_SQL[name]))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd, name):
    actual = rows_of_spark(getattr(jobs, name)(spark, odd))
    assert_same_rows(actual, rows_of_sql(odd, ORACLE_SQL[name]))
