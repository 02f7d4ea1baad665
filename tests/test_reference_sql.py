"""Each job equals its reference SQL on the exported test tables."""

from __future__ import annotations

import os

import pytest

import compare
from fleetcheck import jobs
from fleetcheck.operators.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, path)
    cols = df.columns
    got = compare.rows_of_spark(df, cols)
    want = compare.rows_of_duck(compare.duck(path), SQL[name], cols)
    assert got == want, compare.diff(got, want)
