"""Every job that has a reference statement returns exactly its rows, on clean and odd tables."""

from __future__ import annotations

import duckdb
import pytest

from crease.plans import ball_jobs, model_jobs, record_jobs, sheet_jobs, stream_jobs
from crease.plans.reference_sql import REFERENCE_SQL
from tests.conftest import as_multiset

TABLES = ("deliveries", "matches", "match_sheets", "players", "batting_records", "bowling_records")
JOB_MODULES = (ball_jobs, sheet_jobs, record_jobs, model_jobs, stream_jobs)


def job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, dataset):
    from tests.conftest import data_root
    base = f"{data_root()}/{dataset}"
    df = job(name)(spark, base)
    cols, expected = duckdb_rows(base, REFERENCE_SQL[name])
    assert df.columns == cols
    got = as_multiset(df.collect())
    want = as_multiset(expected)
    assert len(got) == len(want)
    assert got == want
