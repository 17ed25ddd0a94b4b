"""People who hold a community together: without one of them it falls apart.

Users and the repositories they share form a graph that has the same connected parts as the
collaboration graph, without its pairs.  A breadth-first tree spans each community.  Every
link outside the tree closes a circle with tree links, and tree links on common circles stay
together whoever leaves.  So a user is a connector exactly if the tree links at that user fall
into several such blocks.

Tables that grow with the graph meet in merge joins, which send nothing through the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.operators.components import connected_components
from repograph.operators.iteration import RoundRunner, loop_partitions, loop_shuffle_partitions
from repograph.session import stored


def _levels(runner: RoundRunner, roots: DataFrame, links: DataFrame) -> list[DataFrame]:
    """The breadth-first tree by depth, as tables of (node, parent).

    Users and repositories alternate, so a neighbour of one level is either in the level
    before it or new."""
    levels, found = [], 1
    level = roots.select("node", F.lit(None).cast("string").alias("parent"))
    while found:
        level, found = runner.step(len(levels), level, F.lit(True))
        levels.append(level)
        reached = links.join(level.select(F.col("node").alias("a")), "a").groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        level = reached.join(levels[-2].select("node"), "node", "left_anti") if len(levels) > 1 else reached
    return levels[:-1]


def _blocks(runner: RoundRunner, tree: DataFrame, links: DataFrame) -> DataFrame:
    """(node, block): the links from each ``node`` to its parent, by the circles that hold them
    together.  ``links`` lead from ``a`` to a ``b`` one level above it.

    A circle runs from both ends of a link outside the tree up to where their paths meet.  All
    circles climb one level a round, and those that have met in a pair of nodes go on as one."""
    up = lambda node, parent: tree.select(F.col("node").alias(node), F.col("parent").alias(parent))
    joined = links.join(up("a", "pa"), "a").filter("pa <> b")
    together = [joined.select("a", F.col("pa").alias("b")), joined.select("a", "b")]
    pairs, r, left = joined.select(F.least("pa", "b").alias("x"), F.greatest("pa", "b").alias("y")).distinct(), 0, 1
    while left:
        climbed = pairs.join(up("x", "px"), "x").join(up("y", "py"), "y").filter("px <> py")
        climbed, left = runner.step(r, climbed, F.lit(True))
        together += [climbed.select(F.col("x").alias("a"), F.col("px").alias("b")), climbed.select(F.col("y").alias("a"), F.col("py").alias("b"))]
        pairs, r = climbed.select(F.least("px", "py").alias("x"), F.greatest("px", "py").alias("y")).distinct(), r + 1
    held = together[0]
    for more in together[1:]:
        held = held.unionAll(more)
    found = connected_components(stored(held.distinct(), "held-together"), "a", "b", vertices=tree.select(F.col("node").alias("vertex_id")))
    return found.select(F.col("vertex_id").alias("node"), F.col("component_id").alias("block"))


def community_connectors(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Users without whom the other members of their community are no longer all connected:
    ``(user_id, component_id, parts, cut_off)``.

    ``shared`` are memberships ``(repo, user_id, n, anchor)`` and ``components`` the communities,
    ``(vertex_id, component_id)``.  ``parts`` counts the connected parts that remain, and
    ``cut_off`` the members outside the largest one.  Users with one shared repository are never
    connectors and only count as its members."""
    spark = shared.sparkSession
    repos_of = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("repos"))
    known = stored(shared.join(repos_of.hint("merge"), "user_id"), "memberships")
    user, repo = F.concat(F.lit("u"), F.col("user_id").cast("string")), F.concat(F.lit("r"), "repo")
    links = known.filter("repos > 1").select(user.alias("u"), repo.alias("r"))
    both = stored(links.select(F.inline(F.array(F.struct(F.col("u").alias("a"), F.col("r").alias("b")), F.struct(F.col("r").alias("a"), F.col("u").alias("b"))))), "links")
    own = known.groupBy(repo.alias("node")).agg(F.count_if(F.col("repos") == 1).alias("own"), F.min("anchor").alias("vertex_id"))
    roots = own.join(components, "vertex_id").groupBy("component_id").agg(F.min("node").alias("node"))
    with loop_shuffle_partitions(spark, loop_partitions(both.count())):
        runner = RoundRunner(spark, None)
        levels = _levels(runner, roots, both)
        tree = levels[0].withColumn("depth", F.lit(0))
        for depth, level in enumerate(levels[1:], 1):
            tree = tree.unionAll(level.withColumn("depth", F.lit(depth)))
        tree = stored(tree, "spanning-tree")
        depth = lambda node: tree.select(F.col("node").alias(node), F.col("depth").alias(f"depth_{node}"))
        downward = both.join(depth("a"), "a").join(depth("b"), "b").filter("depth_a > depth_b").select("a", "b")
        blocks = _blocks(runner, tree, stored(downward, "upward-links"))

        # Members below each node, from the deepest level upwards.
        below, counted = None, []
        for r, level in enumerate(reversed(levels)):
            here = level.join(own.select("node", "own"), "node", "left").withColumn("members", F.coalesce("own", F.lit(1)))
            if below is not None:
                more = below.groupBy(F.col("parent").alias("node")).agg(F.sum("members").alias("more"))
                here = here.join(more, "node", "left").withColumn("members", F.col("members") + F.coalesce("more", F.lit(0)))
            below, _ = runner.step(r, here.select("node", "parent", "members"), F.lit(True))
            counted.append(below)
    members = counted[0]
    for level in counted[1:]:
        members = members.unionAll(level)

    placed = known.filter("repos > 1").select("user_id", user.alias("parent")).distinct()
    mine = blocks.select(F.col("node").alias("parent"), F.col("block").alias("upward"))
    parts = members.join(blocks.hint("merge"), "node").join(mine.hint("merge"), "parent").filter("block <> upward").groupBy("parent", "block").agg(F.sum("members").alias("n"))
    lost = parts.groupBy("parent").agg((F.count(F.lit(1)) + 1).alias("parts"), F.sum("n").alias("lost"), F.max("n").alias("largest"))
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    found = placed.join(lost.hint("merge"), "parent").join(components.withColumnRenamed("vertex_id", "user_id").hint("merge"), "user_id")
    found = found.join(sizes.hint("merge"), "component_id")
    others = F.col("size") - 1
    return found.select("user_id", "component_id", "parts", (others - F.greatest("largest", others - F.col("lost"))).alias("cut_off"))
