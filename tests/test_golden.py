"""Hand-sized cases with known answers (ranks cross-checked against GraphX)."""

import pytest
from pyspark.sql import functions as F

from repograph.operators import collaboration as collab
from repograph.operators import communities as comm
from repograph.operators import contributions as agg
from repograph.operators.components import connected_components
from repograph.sources.archive import contributions
from repograph.sources.edge_list import edges_from_lines
from tests.helpers import golden_pushes, rows_of

SYMMETRIC_RANKS = {1: 1.142918768, 2: 1.142918768, 3: 1.218522299, 4: 0.495308282, 5: 1.000165942, 6: 1.000165942}
ONE_WAY_RANKS = {1: 0.533124033, 2: 0.835227651, 3: 1.394119346, 4: 1.718125477, 5: 0.533124033, 6: 0.986279461}
FOLLOWER_RANKS = {3: 1.565854159, 2: 1.151994773, 1: 0.982519155, 5: 0.982519155, 4: 0.317112758}


@pytest.fixture(scope="module")
def pushes(spark):
    return contributions(golden_pushes(spark)).persist()


def test_push_counts_and_map(pushes):
    counts = agg.push_counts(pushes)
    assert counts.agg(F.sum("pushes")).first()[0] == 13
    maps = {r["repo_name"]: r["pushes"] for r in agg.repo_contributor_map(counts).collect()}
    assert maps["org/a"] == {"u1": 3, "u2": 1, "u3": 1}
    assert maps["org/b"] == {"u1": 1, "u2": 2}
    assert set(maps) == {"org/a", "org/b", "org/c", "org/d", "org/e"}


def test_edges_and_degrees(pushes):
    edges = collab.collaboration_edges(pushes)
    assert rows_of(edges, "src", "dst", "weight") == [(1, 2, 2), (1, 3, 1), (2, 3, 1), (3, 4, 1), (5, 6, 1)]
    degrees = collab.collaboration_degrees(collab.shared_memberships(pushes))
    assert rows_of(degrees, "vertex_id", "degree") == [(1, 3), (2, 3), (3, 3), (4, 1), (5, 1), (6, 1)]
    stats = comm.degree_stats(degrees).first()
    assert (stats["n"], stats["mean"], stats["min"], stats["max"]) == (6, 2.0, 1, 3)
    assert stats["stdev"] == pytest.approx(1.0)


def test_small_blocks_give_same_edges(pushes):
    full = rows_of(collab.collaboration_edges(pushes), "src", "dst", "weight")
    assert rows_of(collab.collaboration_edges(pushes, block_size=1), "src", "dst", "weight") == full


def test_components(pushes):
    comps = connected_components(collab.star_edges(collab.shared_memberships(pushes)), "hi", "lo")
    assert rows_of(comps, "vertex_id", "component_id") == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5)]


def test_edge_list_reader(spark):
    lines = spark.createDataFrame([("# c",), ("",), ("1\t2 99",), ("3 3",)], "line string")
    degrees = collab.edge_degrees(edges_from_lines(lines))
    assert rows_of(degrees, "vertex_id", "degree") == [(1, 1), (2, 1), (3, 2)]
    bad = spark.createDataFrame([("1,2",)], "line string")
    with pytest.raises(Exception):
        edges_from_lines(bad).collect()
