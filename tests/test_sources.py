"""Readers and writers: validation reasons, parsing rules and round trips."""

import pytest
from pyspark.sql import functions as F

from repograph.sources.edge_list import read_edge_list, write_edge_list
from repograph.sources.follow_csv import follow_pairs, following_lists, read_follow_csv, write_follow_csv
from repograph.sources.raw_lines import sanitize_events, validate_lines
from repograph.sources.vertex_file import read_vertex_file, write_vertex_file
from tests.helpers import rows_of

GOOD = '{"id": "7", "type": "PushEvent", "actor": {"id": 1, "login": "a"}, "repo": {"id": 2, "name": "o/r"}, "created_at": "2025-08-01T10:00:00Z"}'

# Made-up archive lines, each broken in one way, with the reason it must get.
LINES = [
    (GOOD + "\r", None),
    ("  " + GOOD.replace('"7"', "8") + "  ", None),
    ('{"id": "9", "type": "PushEvent", "actor": {"id": 1, "login": "\\u00e9"}, "repo": {"id": 2, "name": "o/r"}, "created_at": "2025-08-01T10:00:00Z"}', None),
    ("", "malformed"),
    (GOOD[:40], "malformed"),
    ("[1, 2]", "malformed"),
    (GOOD.replace('"id": "7", ', ""), "bad_id"),
    (GOOD.replace('"7"', '"7a"'), "bad_id"),
    (GOOD.replace('"PushEvent"', "null"), "bad_type"),
    (GOOD.replace('"PushEvent"', '""'), "bad_type"),
    (GOOD.replace('{"id": 1, "login": "a"}', '"a"'), "bad_actor"),
    (GOOD.replace('{"id": 1, "login": "a"}', '{"id": "1", "login": "a"}'), "bad_actor"),
    (GOOD.replace('{"id": 1, "login": "a"}', '{"id": 1, "login": ""}'), "bad_actor"),
    (GOOD.replace(', "repo": {"id": 2, "name": "o/r"}', ""), "bad_repo"),
    (GOOD.replace("2025-08-01T10:00:00Z", "2025-08-01 10:00:00"), "bad_time"),
    (GOOD.replace("2025-08-01T10:00:00Z", "2025-13-01T10:00:00Z"), "bad_time"),
]


def test_raw_lines_partition_with_reasons(spark):
    lines = spark.createDataFrame(
        [("f", i + 1, text) for i, (text, _) in enumerate(LINES)], "file_name string, line_no long, line string"
    )
    clean, rejected = sanitize_events(lines)
    assert rows_of(rejected, "line_no", "reason") == [
        (i + 1, reason) for i, (_, reason) in enumerate(LINES) if reason
    ]
    got = rows_of(clean, "line_no", "event_id", "login")
    assert got == [(1, 7, "a"), (2, 8, "a"), (3, 9, "é")]
    assert clean.count() + rejected.count() == len(LINES)
    first = clean.filter(F.col("line_no") == 1).select(F.unix_seconds("created_at")).first()[0]
    assert first == 1754042400


def test_edge_list_round_trip(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (4, 4, 2)], "src long, dst long, weight long")
    write_edge_list(edges, str(tmp_path / "edges"))
    assert rows_of(read_edge_list(spark, str(tmp_path / "edges")), "src", "dst", "weight") == rows_of(
        edges, "src", "dst", "weight"
    )


def test_vertex_file_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([(1, [3, 10]), (0, [7])], "user_id long, repo_ids array<long>")
    write_vertex_file(rows, str(tmp_path / "v"))
    assert sorted((r[0], list(r[1])) for r in read_vertex_file(spark, str(tmp_path / "v")).collect()) == [
        (0, [7]),
        (1, [3, 10]),
    ]


def test_follow_csv_keeps_values_exactly(spark, tmp_path):
    rows = spark.createDataFrame(
        [(" ana", "Bo"), ("ana", "bo"), ("ana", "bo"), ("", "x"), (None, "y"), ("cy", "cy")],
        "f_login string, u_login string",
    )
    write_follow_csv(rows, str(tmp_path / "csv"))
    back = read_follow_csv(spark, str(tmp_path / "csv"))
    pairs = follow_pairs(back)
    assert pairs.count() == 4
    lists = {r["login"]: list(r["following"]) for r in following_lists(pairs).collect()}
    assert lists == {" ana": ["Bo"], "ana": ["bo"], "cy": ["cy"]}


def test_bad_edge_line_fails_the_read(spark, tmp_path):
    path = tmp_path / "bad.txt"
    path.write_text("1 2\n3\n")
    with pytest.raises(Exception):
        read_edge_list(spark, str(path)).collect()


def test_json_archive_reader_and_filters(spark, tmp_path):
    from repograph.sources.archive import drop_missing_keys, push_events, read_archive_json

    # Made-up archive JSON lines: a push, a watch, a push with a string actor, broken JSON.
    path = tmp_path / "events.json"
    path.write_text(
        '{"id": "1", "type": "PushEvent", "actor": {"id": 0, "login": "u0"}, "repo": {"id": 5, "name": "o/r"}, "payload": {"size": 1}}\n'
        '{"id": "2", "type": "WatchEvent", "actor": {"id": 1, "login": "u1"}, "repo": {"id": 5, "name": "o/r"}}\n'
        '{"id": "3", "type": "PushEvent", "actor": "u2", "repo": {"id": 5, "name": "o/r"}}\n'
        '{"id": "4", "type": "Push\n'
    )
    events = read_archive_json(spark, str(path))
    pushes = push_events(events).select("event_id", F.col("actor.id").alias("user_id"), F.col("actor.login").alias("login"))
    assert rows_of(drop_missing_keys(pushes, ["user_id", "login"]), "event_id", "user_id") == [(1, 0)]


def test_only_one_whole_object_is_clean(spark):
    # Archive lines made up for the test.
    good = '{"id":"1","type":"PushEvent","actor":{"id":2,"login":"a"},"repo":{"id":3,"name":"o/r"},"created_at":"2025-07-01T00:00:00Z"'
    lines = [
        (good + "}", None),
        (" " + good + "}\r", None),
        (good + ',"x":{"k":1,"k":2}}', None),
        (good + "} xyz", "malformed"),
        (good + "}" + good + "}", "malformed"),
        (good + "}," + good + "}", "malformed"),
        (good + "},0", "malformed"),
        ("[" + good + "}]", "malformed"),
        (good, "malformed"),
        ("", "malformed"),
        (good.replace('"id":2', '"id":"2"') + "}", "bad_actor"),
        (good.replace('"id":"1"', '"id":1') + "}", None),
        (good.replace('"PushEvent"', "null") + "}", "bad_type"),
        (good.replace("T00:00:00Z", " 00:00:00") + "}", "bad_time"),
    ]
    table = spark.createDataFrame([("f", i, text) for i, (text, _) in enumerate(lines)], "file_name string, line_no long, line string")
    checked = validate_lines(table)
    assert [r.reason for r in checked.orderBy("line_no").collect()] == [reason for _, reason in lines]
    plan = checked.filter("reason = 'malformed'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1
