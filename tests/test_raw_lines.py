"""Raw archive lines: inputs without clean lines, and ids with stray characters."""

import pytest

from repograph.plans import jobs, merges
from repograph.sources.raw_lines import validate_lines
from repograph.streaming.archive import stream_sanitize
from tests.helpers import golden_pushes

LINES = "file_name string, line_no long, line string"
# An archive line made up for the test.
GOOD = '{"id":"1","type":"PushEvent","actor":{"id":2,"login":"a"},"repo":{"id":3,"name":"o/r"},"created_at":"2025-07-01T00:00:00Z"}'


@pytest.mark.parametrize("rows", [[], [("f", 1, "not json"), ("f", 2, "")]])
def test_lines_without_a_clean_one_give_empty_tables(spark, tmp_path, rows):
    lines = spark.createDataFrame(rows, LINES)
    clean, rejected = jobs.sanitize_ingest_job(spark, lines, str(tmp_path / "ingest"))
    assert (clean.count(), rejected.count()) == (0, len(rows))
    assert jobs.events_to_communities_job(spark, lines, str(tmp_path / "communities")).count() == 0
    merged = merges.archive_merge_job(spark, golden_pushes(spark), lines, str(tmp_path / "merge"))
    assert {r.source for r in merged.select("source").distinct().collect()} == {"archive"}
    lines.coalesce(1).write.parquet(str(tmp_path / "landing"))
    clean, rejected = stream_sanitize(spark, str(tmp_path / "landing"), str(tmp_path / "stream"))
    assert (clean.count(), rejected.count()) == (0, len(rows))


def test_stream_before_the_first_file(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    clean, rejected = stream_sanitize(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert clean.count() == rejected.count() == 0


def test_line_ends_inside_values_are_rejected(spark):
    rows = [("f", 1, GOOD), ("f", 2, GOOD.replace('"1"', r'"1\n"')), ("f", 3, GOOD.replace("00Z", r"00Z\n"))]
    checked = validate_lines(spark.createDataFrame(rows, LINES)).orderBy("line_no")
    assert [r.reason for r in checked.collect()] == [None, "bad_id", "bad_time"]
