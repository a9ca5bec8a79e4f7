"""Every standard job that has a DuckDB statement returns the same rows."""

import os

import pytest

from tagwright.plans import jobs, oracles
from tagwright.plans.compare import diff, duckdb_rows, spark_rows

SQL = oracles.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_statement(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    job = getattr(jobs, name, None)
    if job is None:
        pytest.skip("job prepares its own input outside the library")
    assert diff(duckdb_rows(SQL[name], folder), spark_rows(job(spark, folder))) is None
