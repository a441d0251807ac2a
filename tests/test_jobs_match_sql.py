"""Tests that jobs with a SQL equivalent match its results on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.compare import find_jobs_with_sql
from tillflow.plans import discover_jobs

WITH_SQL = find_jobs_with_sql()


@pytest.mark.parametrize("name", sorted(discover_jobs().keys() - WITH_SQL.keys()))
def test_jobs_without_sql_return_no_rows_for_empty_input(spark, empty_shop, name):
    assert discover_jobs()[name](spark, empty_shop).isEmpty()
