"""What a batch of the working sessions reads."""

from repograph.streaming import sessions
from tests.helpers import archive, golden_pushes


def test_batches_leave_out_payloads(spark, tmp_path, monkeypatch):
    golden_pushes(spark).write.parquet(str(tmp_path / "landing"))
    given = []
    monkeypatch.setattr(sessions, "run_batches", lambda stream, handle, checkpoint: given.extend(stream.columns))
    sessions.stream_work_sessions(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert given == ["event_id", "user_id", "created_at", "type", "repo_id", "day"]


def test_batches_take_up_only_sessions_near_their_events(spark, tmp_path, monkeypatch):
    landing, day = f"{tmp_path}/landing", 1_440
    event = lambda i, minute: (i, "PushEvent", 1, "u", 1, "r/r", minute)
    taken, merged = [], sessions._merged

    def watched(pieces):
        taken.append(sorted((r.started_at.day, r.events) for r in pieces.filter("not fresh").collect()))
        return merged(pieces)

    monkeypatch.setattr(sessions, "_merged", watched)
    # The second batch has events of the first and the last day, one of them for the second time.
    for rows in [[event(1, 0), event(2, 10 * day), event(3, 20 * day)], [event(4, 60), event(3, 20 * day), event(5, 20 * day + 60)]]:
        archive(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        got = sessions.stream_work_sessions(spark, landing, f"{tmp_path}/out", files_per_batch=1)
    assert taken == [[], [(1, 1), (21, 1)]]
    assert sorted((r.started_at.day, r.events) for r in got.collect()) == [(1, 2), (11, 1), (21, 2)]


def test_late_events_find_a_session_that_began_days_before(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    event = lambda i, minute: (i, "PushEvent", 1, "u", 1, "r/r", minute)
    # Each event comes less than two hours after the one before, but for one that is late.
    for rows in [[event(i, 100 * i) for i in range(60)], [event(61, 6_100)], [event(60, 6_000)]]:
        archive(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        got = sessions.stream_work_sessions(spark, landing, out, files_per_batch=1)
    assert [(r.started_at.day, r.ended_at.day, r.events) for r in got.collect()] == [(1, 5, 62)]
