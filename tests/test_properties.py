"""Graph operators against brute-force Python on random small graphs."""

import random

import pytest
from pyspark.sql import functions as F
from repograph.operators.components import RoundLimitExceeded, connected_components


def brute_components(edges, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def brute_pagerank(weighted, tol=1e-4, reset=0.15):
    verts = {v for e in weighted for v in e[:2]}
    out_w = {}
    for s, _, w in weighted:
        out_w[s] = out_w.get(s, 0) + w
    rank = {v: reset for v in verts}
    delta = dict(rank)
    while any(d > tol for d in delta.values()):
        recv = {}
        for s, d, w in weighted:
            if delta[s] > tol:
                recv[d] = recv.get(d, 0.0) + delta[s] * w / out_w[s]
        delta = {v: (1 - reset) * recv.get(v, 0.0) for v in verts}
        for v in verts:
            rank[v] += delta[v]
    total = sum(rank.values())
    return {v: r * len(verts) / total for v, r in rank.items()}


def random_memberships(seed):
    rng = random.Random(seed)
    rows = []
    for repo in range(rng.randint(3, 12)):
        size = rng.choice([1, 2, 2, 3, 4, 9])
        for user in rng.sample(range(0, 40), size):
            rows.append((f"r{repo}", user))
            if rng.random() < 0.3:
                rows.append((f"r{repo}", user))
    return rows


def test_components_fail_instead_of_partial_labels(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(64)], "src long, dst long")
    with pytest.raises(RoundLimitExceeded):
        connected_components(chain, max_rounds=1).collect()
    labels = connected_components(chain).agg(F.countDistinct("component_id"), F.min("component_id")).first()
    assert tuple(labels) == (1, 0)
