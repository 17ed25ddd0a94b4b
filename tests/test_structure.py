"""Triangles, distances, influence, the graph export and working sessions against plain Python."""

import itertools
import random
from collections import defaultdict

from repograph.operators import structure
from repograph.operators.collaboration import shared_memberships, star_edges
from repograph.operators.components import connected_components
from repograph.operators.connectors import community_connectors
from repograph.operators.influence import influence_reach
from repograph.operators.structure import closed_triangles, community_distances
from repograph.plans.graph_export import graph_database_job
from repograph.streaming.sessions import stream_work_sessions
from tests.helpers import archive, rows_of, sends_tables_to_all


def random_teams(seed):
    """Memberships with a large team of users alike, small mixed ones and a chain."""
    rng = random.Random(seed)
    teams = {"big": set(range(60)), **{f"t{i}": set(rng.sample(range(50, 160), rng.randint(1, 6))) for i in range(45)}}
    teams |= {f"chain{i}": {1000 + i, 1001 + i} for i in range(12)} | {"pair": {2000, 2001}}
    return teams


def memberships(spark, teams):
    rows = [(repo, user) for repo, users in teams.items() for user in users]
    return shared_memberships(spark.createDataFrame(rows, "repo_name string, user_id long")).checkpoint()


def neighbours(teams):
    near = defaultdict(set)
    for users in teams.values():
        for a, b in itertools.permutations(users, 2):
            near[a].add(b)
    return near


def test_triangles_equal_plain_counts(spark):
    teams = random_teams(1)
    near = neighbours(teams)
    expected = {u: sum(b in near[a] for a, b in itertools.combinations(others, 2)) for u, others in near.items()}
    got = closed_triangles(memberships(spark, teams)).collect()
    assert {r.user_id: r.triangles for r in got} == expected
    for r in got:
        pairs = len(near[r.user_id]) * (len(near[r.user_id]) - 1) / 2
        assert r.clustering == (expected[r.user_id] / pairs if pairs else None)
    assert closed_triangles(memberships(spark, {"alone": {1}})).count() == 0


def test_triangles_within_one_team_are_not_listed(spark, monkeypatch):
    # Everyone in the team also works with one person of their own, so no two members are alike.
    teams = {"team": set(range(20)), **{f"side{i}": {i, 100 + i} for i in range(20)}}
    listed, wedges = [], structure._wedges_between_repos

    def watched(directed):
        listed.append(wedges(directed).count())
        return wedges(directed)

    monkeypatch.setattr(structure, "_wedges_between_repos", watched)
    got = {r.user_id: r.triangles for r in closed_triangles(memberships(spark, teams)).collect()}
    assert got == {**dict.fromkeys(range(20), 171), **dict.fromkeys(range(100, 120), 0)}
    assert listed == [0]


def test_distances_are_close_to_exact_means(spark):
    teams = random_teams(2)
    near, means = neighbours(teams), {}
    for root in sorted(near):
        steps, at = {root: 0}, [root]
        while at:
            at = [v for u in at for v in near[u] if v not in steps and not steps.update({v: steps[u] + 1})]
        total, pairs = means.get(min(steps), (0, 0))
        means[min(steps)] = total + sum(steps.values()), pairs + len(steps) - 1
    shared = memberships(spark, teams)
    got = {r.component_id: r for r in community_distances(shared, connected_components(star_edges(shared), "hi", "lo")).collect()}
    assert got.keys() == means.keys()
    for root, (total, pairs) in means.items():
        assert got[root].size * (got[root].size - 1) == pairs
        assert abs(got[root].mean_distance - total / pairs) <= 0.05 * total / pairs
    assert got[2000].mean_distance == 1


def test_connectors_equal_removing_each_user(spark):
    teams = {name: users for name, users in random_teams(3).items() if name != "big"} | {"big": set(range(20)), "ring1": {3000, 3001}, "ring2": {3001, 3002}, "ring3": {3002, 3000}}
    near, expected = neighbours(teams), []

    def part(start, without):
        seen, at = {start}, [start]
        while at:
            at = [v for u in at for v in near[u] if v != without and v not in seen and not seen.add(v)]
        return frozenset(seen)

    for user in near:
        community = part(user, None)
        parts = {part(v, user) for v in community - {user}}
        if len(parts) > 1:
            expected.append((user, min(community), len(parts), len(community) - 1 - max(map(len, parts))))
    shared = memberships(spark, teams)
    got = community_connectors(shared, connected_components(star_edges(shared), "hi", "lo"))
    assert rows_of(got, "user_id", "component_id", "parts", "cut_off") == sorted(expected)
    assert len(expected) > 10


def test_followers_count_when_they_come_later(spark):
    push = lambda i, user, repo, minute: (i, "PushEvent", user, f"u{user}", repo, f"r/{repo}", minute)
    rows = [push(1, 1, 10, 5), push(2, 1, 11, 5), push(3, 1, 12, 5), push(4, 2, 10, 6), push(5, 3, 10, 5), push(6, 4, 11, 1)]
    rows += [(7, "WatchEvent", 2, None, 11, None, 9), (7, "WatchEvent", 2, None, 11, None, 9), push(8, 5, 12, None), (9, None, 6, "u6", 12, "r/12", 8)]
    edges = spark.createDataFrame([(u, 1, 1) for u in range(1, 8)] + [(1, 4, 1)], "src long, dst long, weight long")
    got = influence_reach(edges, archive(spark, rows))
    assert rows_of(got, "user_id", "followers", "reached", "repos", "arrivals") == [(1, 6, 2, 3, 3), (4, 1, 1, 1, 1)]


def test_export_names_every_node_once(spark, tmp_path):
    rows = [(1, "PushEvent", 1, "old", 1, "a/old", 1), (2, "PushEvent", 1, "new", 1, "a/new", 2), (2, "PushEvent", 1, "new", 1, "a/new", 2)]
    rows += [(3, "WatchEvent", 2, "fan", 5, "b/b", 3)]
    edges = spark.createDataFrame([(2, 1, 3), (7, 7, 1)], "src long, dst long, weight long")
    relations = graph_database_job(spark, archive(spark, rows), edges, str(tmp_path))
    assert rows_of(relations, "relation", "source_id", "target_id", "weight") == [("follows", 2, 1, 3), ("follows", 7, 7, 1), ("pushed_to", 1, 1, 2)]
    accounts = {r.id: r.login for r in spark.read.parquet(f"{tmp_path}/accounts").collect()}
    assert accounts == {1: "new", 2: "fan", 7: None}
    assert rows_of(spark.read.parquet(f"{tmp_path}/repositories"), "id", "name") == [(1, "a/new")]


def test_late_events_join_sessions_across_restarts(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    event = lambda i, minute, user=1, kind="PushEvent", repo=1: (i, kind, user, "u", repo, "r/r", minute)
    arrivals = [
        [event(1, 0), event(2, 119), event(3, 239), event(4, 1_500, repo=2), event(5, 0, user=2, kind=None, repo=None)],
        [event(6, 1_700), event(2, 119), event(7, 5_000, user=None)],
        # The event between the two stored sessions of the first day comes last.
        [event(8, 180, kind="WatchEvent", repo=3), event(6, 1_700), event(9, None)],
    ]
    for rows in arrivals:
        archive(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        got = stream_work_sessions(spark, landing, out, files_per_batch=1)
    minutes = lambda c: f"cast((unix_seconds({c}) - unix_seconds(timestamp'2025-08-01')) / 60 as int) {c}"
    table = got.selectExpr("user_id", minutes("started_at"), minutes("ended_at"), "events", "pushes", "repos")
    assert sorted(map(tuple, table.collect())) == [(1, 0, 239, 4, 3, 2), (1, 1_500, 1_500, 1, 1, 1), (1, 1_700, 1_700, 1, 1, 1), (2, 0, 0, 1, 0, 0)]


def test_distances_keep_growing_tables_off_the_driver(spark):
    pushes = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 3)], "repo_name string, user_id long")
    shared = shared_memberships(pushes)
    assert not sends_tables_to_all(shared)
    distances = community_distances(shared, connected_components(star_edges(shared), "hi", "lo"))
    assert not sends_tables_to_all(distances) and distances.count() == 1


def test_connectors_keep_growing_tables_off_the_driver(spark):
    shared = memberships(spark, {"a": {1, 2}, "b": {2, 3}})
    found = community_connectors(shared, connected_components(star_edges(shared), "hi", "lo"))
    assert not sends_tables_to_all(found) and rows_of(found, "user_id", "parts", "cut_off") == [(2, 2, 1)]
