"""Each query against its DuckDB statement, on the smallest scale and the
folder of odd rows (nulls, repeated rows, repeated keys)."""

import math

import duckdb
import pytest

from repograph.plans import reports
from repograph.plans.reference_sql import reference_sql

TABLES = ["archive_events", "archive_lines", "follow_csv", "follower_edges", "user_dump", "roster_requests"]
SQL = reference_sql()
NAMES = sorted(n for n in SQL if hasattr(reports, n))


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _same(a, b):
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b)
    )


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folder, duck, name):
    rel = duck.execute(SQL[name])
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    got_df = getattr(reports, name)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in got_df.select(*cols).collect()), key=repr)
    assert len(got) == len(expected)
    assert all(_same(a, b) for a, b in zip(expected, got))
