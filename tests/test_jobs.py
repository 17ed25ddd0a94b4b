"""Jobs: reruns leave tables unchanged, stopped loops resume."""

import random

import pytest
from pyspark.sql import functions as F

from repograph.operators import collaboration as collab
from repograph.operators import recommendations
from repograph.operators.components import connected_components
from repograph.operators.recommendations import learned_repo_recommendations
from repograph.plans import jobs
from repograph.sources.archive import contributions
from repograph.sources.tables import KeyedTable
from repograph.streaming.components import component_growth, incremental_components
from tests.helpers import archive, golden_pushes, rows_of


def test_collaboration_graph_job_rerun_is_unchanged(spark, tmp_path):
    events = str(tmp_path / "events")
    golden_pushes(spark).write.parquet(events)
    out = str(tmp_path / "out")
    jobs.edge_file_job(spark, events, f"{out}/edge_file")
    first = rows_of(jobs.collaboration_graph_job(spark, f"{out}/edge_file", out), "vertex_id", "component_id")
    ranks = rows_of(spark.read.parquet(f"{out}/contributor_ranks"), "user_id", "rank")
    again = rows_of(jobs.collaboration_graph_job(spark, f"{out}/edge_file", out), "vertex_id", "component_id")
    assert first == again == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5)]
    assert rows_of(spark.read.parquet(f"{out}/contributor_ranks"), "user_id", "rank") == ranks
    stats = spark.read.parquet(f"{out}/degree_stats").first()
    assert (stats["n"], stats["mean"]) == (6, 2.0)


def test_keyed_table_replay_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), version=0)
    update = spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string")
    table.upsert(update, version=1)
    table.upsert(update, version=1)
    assert rows_of(table.read(), "k", "v") == [(1, "a"), (2, "c"), (3, "d")]


def scratch_labels(events):
    shared = collab.shared_memberships(contributions(events))
    return rows_of(connected_components(collab.star_edges(shared), "hi", "lo"), "vertex_id", "component_id")


def test_incremental_components_continue_from_any_batch(spark, tmp_path):
    # (minutes, user, repository): later hours of an applied day add a user, and
    # two communities merge on the last day.
    day = 24 * 60
    pushes = [(0, 5, 1), (0, 6, 1), (0, 2, 2), (180, 8, 1), (day, 9, 3), (day, 3, 2), (day + 300, 7, 4)]
    pushes += [(2 * day, 9, 1), (2 * day, 3, 3), (2 * day + 60, 1, 4), (2 * day + 60, 6, 1)]
    rows = [(i, "PushEvent", user, f"u{user}", repo, f"r{repo}", at) for i, (at, user, repo) in enumerate(pushes)]
    out = str(tmp_path / "inc")
    for until in (1, 181, day + 1, 2 * day + 1, 3 * day, 3 * day):
        there = archive(spark, [r for r in rows if r[-1] < until]).withColumn("file_hour", F.col("created_at"))
        labels = rows_of(incremental_components(spark, there, out), "vertex_id", "component_id")
        assert labels == scratch_labels(there)
    assert labels == [(1, 1), (2, 2), (3, 2), (5, 2), (6, 2), (7, 1), (8, 2), (9, 2)]
    growth = [(r.day.day, r.components, r.largest) for r in component_growth(spark, out).orderBy("day").collect()]
    assert growth == [(1, 1, 3), (2, 2, 3), (3, 2, 6)]


def test_quiet_days_store_no_labels_again(spark, tmp_path):
    day = 24 * 60
    pushes = [(0, 4, 1), (0, 6, 1), (day, 2, 1)] + [(n * day, 4, 1) for n in range(2, 40)]
    rows = [(i, "PushEvent", user, f"u{user}", repo, f"r{repo}", at) for i, (at, user, repo) in enumerate(pushes)]
    out = str(tmp_path / "inc")
    events = archive(spark, rows).withColumn("file_hour", F.col("created_at"))
    assert rows_of(incremental_components(spark, events, out), "vertex_id", "component_id") == [(2, 2), (4, 2), (6, 2)]
    assert spark.read.parquet(f"{out}/labels/part*").count() < 12
    growth = [(r.components, r.largest) for r in component_growth(spark, out).orderBy("day").collect()]
    assert growth == [(1, 2)] + [(1, 3)] * 39


def test_changed_input_starts_afresh(spark, tmp_path):
    out = str(tmp_path / "out")
    for n, (lines, expected) in enumerate(
        [
            (["1 2", "3 4"], [(1, 1), (2, 1), (3, 3), (4, 3)]),
            (["1 2", "3 4", "2 3", "5 6"], [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5)]),
        ]
    ):
        edges = str(tmp_path / f"edges{n}")
        spark.createDataFrame([(x,) for x in lines], "value string").write.text(edges)
        assert rows_of(jobs.collaboration_graph_job(spark, edges, out), "vertex_id", "component_id") == expected


def test_learned_recommendations_recover_held_out_repos(spark):
    # Two made-up groups of users, each pushing to its own five repositories;
    # every user skips one repository of their group.
    rows, eid = [], 1
    for group, base in ((0, 100), (1, 200)):
        for u in range(8):
            user = base + u
            for r in range(5):
                if r != u % 5:
                    for _ in range(3):
                        rows.append((eid, "PushEvent", user, f"u{user}", base + r, f"g{group}/r{r}", eid))
                        eid += 1
    # A busy account with sixty repositories of its own must not change the others' lists.
    rows += [(eid + r, "PushEvent", 999, "busy", 900 + r, f"busy/r{r}", eid + r) for r in range(60)]
    recs = learned_repo_recommendations(contributions(archive(spark, rows)), k=1, max_iter=15)
    top = {r["user_id"]: r["repo_id"] for r in recs.collect()}
    hits = sum(1 for user, repo in top.items() if repo == (user // 100) * 100 + (user % 100) % 5)
    assert hits >= 14


def test_best_new_items_equal_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK", 150)
    monkeypatch.setattr(recommendations, "CHUNK", 40)
    rng = random.Random(8)
    vector = lambda: [rng.randrange(64) / 64 for _ in range(4)]
    users, items = {u: vector() for u in range(20)}, {i: vector() for i in range(400)}
    own = {u: set(rng.sample(range(400), 398 if u == 0 else 30)) for u in users}
    table = lambda rows: spark.createDataFrame(list(rows.items()), "id int, features array<float>")
    ratings = spark.createDataFrame([(u, i) for u in own for i in own[u]], "u int, i int")
    got = recommendations._best_new_items(table(users), table(items), ratings, 5).collect()
    score = lambda u, i: sum(a * b for a, b in zip(users[u], items[i]))
    best = {(u, i, score(u, i)) for u in users for i in sorted(set(items) - own[u], key=lambda i: (-score(u, i), i))[:5]}
    assert {tuple(r) for r in got} == best and len(got) == 97
