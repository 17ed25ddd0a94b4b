"""Connected components by alternating large-star and small-star steps.

The algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii,
"Connected Components in MapReduce and Beyond", SoCC 2014) rewrites the edge
set, preserving connectivity, until every component is a star around its
smallest vertex.  Each step is one grouped minimum and one join, and the
number of rounds grows with the logarithm of the component size rather than
with its diameter, as plain label propagation would.

Edges are kept as ``(hi, lo)`` with ``hi > lo``:

* large-star: every edge ``(hi, lo)`` becomes ``(hi, m(lo))``, where ``m(x)``
  is the smallest of x and its lower neighbours;
* small-star: each vertex ``hi`` with lower neighbours moves them, and
  itself, under the smallest of them.

The edge set is final when no ``lo`` is also a ``hi`` and every ``hi`` has
exactly one ``lo``: then every component is a star whose centre is its
smallest vertex.  An operator that runs out of rounds raises instead of
returning partial labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.operators.iteration import (
    RoundLimitExceeded,
    RoundRunner,
    loop_partitions,
    loop_shuffle_partitions,
    state_of,
)

DEFAULT_MAX_ROUNDS = 100
HEAVY = 1_000
"""Vertices whose edges are spread over all tasks; any other vertex then has less than
a thousandth of all edges."""


def _orient(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected simple edges as distinct ``(hi, lo)``; self-loops dropped."""
    return (
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )


def _with_minimum(e: DataFrame, low: DataFrame, key: str, other: str, spread: bool = True) -> DataFrame:
    """Add to each edge the ``m`` that ``low`` has for its vertex ``key``, if any.

    A giant component ends as one star, so a plain join would send most edges to the
    task of its centre.  The ``HEAVY`` vertices with most edges are looked up in a broadcast
    table instead, and their edges spread by a salt that matches nothing in ``low``.  Edges
    that fit one task have nowhere to spread: without ``spread`` they are joined as they are."""
    if not spread:
        return e.join(low, key, "left").select("hi", "lo", "m")
    heaviest = e.groupBy(key).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")).limit(HEAVY)
    heavy = heaviest.join(low, key, "left").select(key, F.col("m").alias("heavy_m"), F.lit(True).alias("heavy"))
    salted = e.join(F.broadcast(heavy), key, "left").withColumn("salt", F.when(F.col("heavy"), F.xxhash64(other)).otherwise(0))
    # Always 0, but no constant: the optimizer would take that out of the join's keys.
    zero = F.pmod(F.xxhash64(key), F.lit(1))
    found = salted.join(low.withColumn("salt", zero), [key, "salt"], "left")
    return found.select("hi", "lo", F.coalesce("heavy_m", "m").alias("m"))


def _large_star(e: DataFrame, spread: bool = True) -> DataFrame:
    low = e.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("m"))
    return _with_minimum(e, low, "lo", "hi", spread).select("hi", F.coalesce("m", "lo").alias("lo")).distinct()


def _small_star(e: DataFrame, spread: bool = True) -> DataFrame:
    moved = _with_minimum(e, e.groupBy("hi").agg(F.min("lo").alias("m")), "hi", "lo", spread)
    return (
        moved.select("hi", F.col("m").alias("lo"))
        .unionAll(moved.filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), "m"))
        .distinct()
    )


def _is_star_forest(e: DataFrame) -> bool:
    """Whether every vertex is either a centre or has exactly one ``lo``."""
    ends = e.select(F.col("hi").alias("v"), F.lit(1).alias("below")).unionAll(e.select("lo", F.lit(0)))
    each = ends.groupBy("v").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return each.filter(F.col("below") > F.col("least")).isEmpty()


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    vertices: DataFrame | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    state_folder: str | None = None,
    save_every: int = 5,
) -> DataFrame:
    """Weakly connected components: ``(vertex_id, component_id)`` with the
    component id the smallest vertex id of the component, for every endpoint
    of ``edges`` (direction ignored) and every extra vertex given.  A vertex
    whose only edge is a self-loop is its own component."""
    spark = edges.sparkSession
    oriented = _orient(edges, src, dst).persist()
    try:
        with loop_shuffle_partitions(spark, loop_partitions(oriented.count())) as parts:
            e = _star_rounds(spark, oriented, state_of(state_folder, oriented), save_every, max_rounds, parts > 1)
    finally:
        oriented.unpersist()
    return _labels(e, edges, src, dst, vertices)


def _star_rounds(
    spark, oriented: DataFrame, state_folder: str | None, save_every: int, max_rounds: int, spread: bool
) -> DataFrame:
    runner = RoundRunner(spark, state_folder, save_every)
    start, e = runner.resume() or (0, runner.step(0, oriented, F.lit(False), save=True)[0])
    r = start
    while not _is_star_forest(e):
        if r >= max_rounds:
            raise RoundLimitExceeded(f"components not final after {max_rounds} rounds")
        r += 1
        e, _ = runner.step(r, _small_star(_large_star(e, spread), spread), F.lit(False))
    return runner.finish(r, e) if r > start else e


def _labels(e: DataFrame, edges: DataFrame, src: str, dst: str, vertices: DataFrame | None) -> DataFrame:
    """The label of every vertex: the smallest of its own id and the centre it is linked to."""
    ends = edges.select(F.inline(F.array(F.struct(F.col(src).alias("vertex_id")), F.struct(F.col(dst).alias("vertex_id")))))
    if vertices is not None:
        ends = ends.unionAll(vertices.select("vertex_id"))
    linked = e.select(F.col("hi").alias("vertex_id"), F.col("lo").alias("component_id"))
    own = ends.select("vertex_id", F.col("vertex_id").alias("component_id"))
    return linked.unionAll(own).groupBy("vertex_id").agg(F.min("component_id").alias("component_id"))
