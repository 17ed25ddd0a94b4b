"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repograph.sources.archive import ARCHIVE_EVENT_SCHEMA

T0 = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def archive(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Archive events from ``(event_id, type, actor_id, login, repo_id,
    repo_name, minutes after T0 or None)`` tuples; ``actor_id=None`` with
    ``login=None`` gives a null actor struct."""
    out = []
    for event_id, kind, uid, login, rid, rname, minutes in rows:
        actor = None if uid is None and login is None else (uid, login)
        repo = None if rid is None and rname is None else (rid, rname)
        when = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
        out.append((event_id, kind, actor, repo, None, when, T0, True, "{}"))
    return spark.createDataFrame(out, ARCHIVE_EVENT_SCHEMA)


def golden_pushes(spark: SparkSession) -> DataFrame:
    """Thirteen valid pushes over five repositories, plus records that must
    change nothing: a watch event, a push with a null actor and a push with
    an empty login."""
    counts = {
        (10, "org/a"): {1: 3, 2: 1, 3: 1},
        (11, "org/b"): {1: 1, 2: 2},
        (12, "org/c"): {3: 1, 4: 1},
        (13, "org/d"): {5: 1, 6: 1},
        (14, "org/e"): {7: 1},
    }
    rows, eid = [], 1
    for (rid, rname), per_user in counts.items():
        for uid, n in per_user.items():
            for _ in range(n):
                rows.append((eid, "PushEvent", uid, f"u{uid}", rid, rname, eid))
                eid += 1
    rows.append((eid, "WatchEvent", 4, "u4", 13, "org/d", eid))
    rows.append((eid + 1, "PushEvent", None, None, 13, "org/d", eid + 1))
    rows.append((eid + 2, "PushEvent", 9, "", 13, "org/d", eid + 2))
    return archive(spark, rows)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*cols).collect())


def sends_tables_to_all(df: DataFrame) -> bool:
    """Whether computing ``df`` sent a whole table through the driver to every worker."""
    df.collect()
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()
