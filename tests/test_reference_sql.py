"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables."""

import pytest

from logloom.plans import jobs
from logloom.plans.reference_sql import available, reference_sql
from tests.compare import duckdb_over, rows, same


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf01, name):
    got = getattr(jobs, name)(spark, sf01).toPandas()
    expected = duckdb_over(sf01).execute(reference_sql(name)).df()
    assert list(got.columns) == list(expected.columns)
    assert same(rows(got), rows(expected))
