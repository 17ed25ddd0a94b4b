"""Dense groups, core numbers and recommendation hits against plain Python."""

import random
from collections import Counter, defaultdict

from repograph.operators.groups import core_numbers, dense_communities
from repograph.operators.recommendations import recommendation_hits
from repograph.sources.archive import contributions
from tests.helpers import archive, rows_of

GRAPH = "src long, dst long, weight long"


def random_edges(seed):
    rng = random.Random(seed)
    teams = [range(at, at + rng.randint(2, 9)) for at in range(0, 90, 10)]
    pairs = {(a, b) for team in teams for a in team for b in team if a < b and rng.random() < 0.8}
    pairs |= {tuple(sorted(rng.sample(range(90), 2))) for _ in range(12)}
    return [(a, b, rng.randint(1, 3)) for a, b in sorted(pairs)]


def neighbours(edges):
    near = defaultdict(dict)
    for a, b, w in edges:
        near[a][b] = near[b][a] = w
    return near


def labels_by_hand(edges, rounds=20):
    near = neighbours(edges)
    label = {v: v for v in near}
    for _ in range(rounds):
        new = {}
        for v, others in near.items():
            score = Counter({label[v]: max(others.values())})
            for u, w in others.items():
                score[label[u]] += w
            new[v] = min(score, key=lambda x: (-score[x], x))
        if new == label:
            break
        label = new
    names = {x: min(v for v in label if label[v] == x) for x in label.values()}
    return sorted((v, names[x]) for v, x in label.items())


def cores_by_hand(edges):
    near, core, k = {v: set(others) for v, others in neighbours(edges).items()}, {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for u in near.pop(v):
            near[u].discard(v)
    return sorted(core.items())


def test_groups_and_cores_equal_plain_python(spark):
    for seed in (1, 2):
        edges = random_edges(seed)
        table = spark.createDataFrame(edges, GRAPH)
        assert rows_of(dense_communities(table), "vertex_id", "group_id") == labels_by_hand(edges)
        assert rows_of(core_numbers(table), "user_id", "core") == cores_by_hand(edges)


def test_a_ring_of_pairs_stops(spark):
    edges = [(1, 2, 1), (3, 4, 5)]
    assert rows_of(dense_communities(spark.createDataFrame(edges, GRAPH)), "vertex_id", "group_id") == labels_by_hand(edges)


def test_no_edges_no_groups(spark):
    nothing = spark.createDataFrame([], GRAPH)
    assert dense_communities(nothing).count() == core_numbers(nothing).count() == 0


def test_hits_count_only_later_new_repositories(spark):
    # Users 1 to 4 share two repositories; user 1 comes to c/c, which the others know, after the split.
    past = [(u, name) for u in (1, 2, 3, 4) for name in ("a/a", "b/b")] + [(u, "c/c") for u in (2, 3, 4)] + [(9, "z/z")]
    later = [(1, "c/c"), (1, "a/a"), (9, "a/a"), (5, "b/b")]
    rows = [(i, "PushEvent", u, f"u{u}", 1, name, minute) for minute, part in ((0, past), (10, later), (20, later)) for i, (u, name) in enumerate(part)]
    rows.append((99, "PushEvent", 2, "u2", 1, "a/a", None))
    hits = recommendation_hits(contributions(archive(spark, rows)), "2025-08-01T00:10:00Z").first()
    assert (hits.held_out, hits.popularity_hits, hits.popularity_rate) == (3, 1, 1 / 3)
    assert 1 <= hits.learned_hits <= 3 and hits.learned_rate == hits.learned_hits / 3
    none = recommendation_hits(contributions(archive(spark, rows)), "2026-01-01T00:00:00Z").first()
    assert tuple(none) == (0, 0, None, 0, None)
