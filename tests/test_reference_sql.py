"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
from collections import Counter

import duckdb
import pytest

from edgetally.plans import jobs, reference_sql

TABLES = ("edge_logs", "metric_updates", "lookup_updates", "host_heartbeats", "metric_specs", "lookup_specs")


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return float(f"{v:.12g}")
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    expected = Counter(tuple(_norm(x) for x in r) for r in duck.execute(reference_sql()[name]).fetchall())
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, sf001).collect())
    assert got == expected
