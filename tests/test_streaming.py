"""Streaming jobs: restart with more files lands on the batch answer."""

from repograph.operators import collaboration as collab
from repograph.operators import contributions as agg
from repograph.sources.archive import contributions, flatten_events
from repograph.streaming.archive import (
    stream_collaboration_edges,
    stream_push_counts,
    stream_sanitize,
    stream_user_directory,
)
from repograph.sources.tables import KeyedTable
from tests.helpers import archive, golden_pushes, rows_of


def _land_in_two_parts(events, landing):
    first = events.filter("event_id % 2 = 0")
    second = events.filter("event_id % 2 = 1")
    first.coalesce(1).write.mode("append").parquet(landing)
    return second


def test_streams_restart_and_match_batch(spark, tmp_path):
    late = archive(spark, [(100, "PushEvent", 1, "old-name", 10, "org/a", -60)])
    events = golden_pushes(spark).unionByName(late)
    landing = str(tmp_path / "landing")
    rest = _land_in_two_parts(events, landing)
    out = {name: str(tmp_path / name) for name in ("counts", "dir", "edges")}
    stream_push_counts(spark, landing, out["counts"])
    stream_user_directory(spark, landing, out["dir"])
    stream_collaboration_edges(spark, landing, out["edges"])
    rest.coalesce(1).write.mode("append").parquet(landing)
    counts = stream_push_counts(spark, landing, out["counts"])
    directory = stream_user_directory(spark, landing, out["dir"])
    edges = stream_collaboration_edges(spark, landing, out["edges"])
    pushes = contributions(events)
    assert rows_of(counts, "repo_name", "login", "pushes") == rows_of(
        agg.push_counts(pushes), "repo_name", "login", "pushes"
    )
    assert rows_of(directory, "user_id", "login") == rows_of(
        agg.user_directory(flatten_events(events)), "user_id", "login"
    )
    assert rows_of(edges, "src", "dst", "weight") == rows_of(
        collab.collaboration_edges(pushes), "src", "dst", "weight"
    )
    maps = KeyedTable(spark, f"{out['counts']}/repo_contributor_map", ["repo_name"]).read()
    expected = agg.repo_contributor_map(agg.push_counts(pushes))
    assert {r[0]: r[1] for r in maps.collect()} == {r[0]: r[1] for r in expected.collect()}


def test_sanitize_stream_has_no_loss_or_duplicates(spark, tmp_path):
    # Made-up raw lines across two files; one is truncated.
    good = '{"id": "%d", "type": "PushEvent", "actor": {"id": 1, "login": "a"}, "repo": {"id": 2, "name": "o/r"}, "created_at": "2025-08-0%dT10:00:00Z"}'
    rows = [("f1", 1, good % (1, 1)), ("f1", 2, good % (2, 2)), ("f2", 1, good % (3, 3)), ("f2", 2, '{"id": "4"')]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    lines.filter("file_name = 'f1'").coalesce(1).write.mode("append").parquet(landing)
    stream_sanitize(spark, landing, out)
    lines.filter("file_name = 'f2'").coalesce(1).write.mode("append").parquet(landing)
    clean, rejected = stream_sanitize(spark, landing, out)
    assert rows_of(clean, "file_name", "line_no", "event_id") == [("f1", 1, 1), ("f1", 2, 2), ("f2", 1, 3)]
    assert rows_of(rejected, "file_name", "line_no", "reason") == [("f2", 2, "malformed")]
