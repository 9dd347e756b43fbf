"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck
from wattlake.plans import duckdb_sql, jobs

NAMES = sorted(duckdb_sql.STATEMENTS)


@pytest.mark.parametrize("name", NAMES)
def test_tiny_scale(spark, tiny_dir, name):
    got = getattr(jobs, name)(spark, tiny_dir).collect()
    want = duck(tiny_dir).execute(duckdb_sql.STATEMENTS[name]).fetchall()
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).collect()
    want = duck(odd_dir).execute(duckdb_sql.STATEMENTS[name]).fetchall()
    assert not diff(got, want), diff(got, want)
