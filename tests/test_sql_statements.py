"""Each job with a SQL statement of its result returns the same rows as DuckDB runs."""

import datetime as dt

import pytest

from coinscope.jobs import JOBS
from coinscope.plans.sql import sql_statements
from tests.compare import duckdb_result, rows_match

SQL = sql_statements()


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_statements(spark, sf_mid, name):
    df = JOBS[name](spark, sf_mid)
    got = [tuple(_plain(v) for v in r) for r in df.collect()]
    cols, want = duckdb_result(sf_mid, SQL[name])
    assert cols == df.columns, f"{name}: columns {df.columns} vs SQL {cols}"
    ok, why = rows_match(got, want)
    assert ok, f"{name}: {why}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_statements_on_odd_rows(spark, data_root, name):
    """The same comparison on tables with NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows")
    df = JOBS[name](spark, odd)
    got = [tuple(_plain(v) for v in r) for r in df.collect()]
    cols, want = duckdb_result(odd, SQL[name])
    ok, why = rows_match(got, want)
    assert ok, f"{name}: {why}"
