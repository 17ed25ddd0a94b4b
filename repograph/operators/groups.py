"""Closely knit groups inside the collaboration graph.

Connected components merge every team that shares one member.  Label propagation splits
them along weak links, and core numbers tell the dense centre of the graph from its fringe.
Both repeat a round of messages along edges until nothing changes.  Messages are counted
before they are gathered, so a user with very many collaborators costs no task more than its
distinct labels or numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repograph.operators.iteration import (
    RoundLimitExceeded,
    RoundRunner,
    loop_partitions,
    loop_shuffle_partitions,
)
from repograph.session import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("src").alias("v"), F.col("dst").alias("u")), F.struct(F.col("dst").alias("v"), F.col("src").alias("u")))
    return stored(edges.select(F.inline(ends), "weight"), "both-ways")


def dense_communities(edges: DataFrame, max_rounds: int = 20) -> DataFrame:
    """Groups by label propagation: ``(vertex_id, group_id)``.

    ``edges`` are undirected ``(src, dst, weight)``, each pair once.  Every vertex starts with its own
    id as label.  In each round all vertices at once take the label with the greatest weight of
    edges to vertices that hold it, of equals the smallest; its own label gets the weight of
    its heaviest edge on top, which keeps pairs from swapping labels for ever.  The search
    ends when no label changes, or after ``max_rounds``.  A group is named by its smallest vertex."""
    spark = edges.sparkSession
    links = _both_ways(edges)
    own = stored(links.groupBy("v").agg(F.max("weight").alias("heaviest")), "heaviest-edges")
    with loop_shuffle_partitions(spark, loop_partitions(links.count())):
        runner = RoundRunner(spark, None)
        labels, changed = own.select("v", "heaviest", F.col("v").alias("label")), 1
        for r in range(max_rounds):
            heard = links.join(labels.select(F.col("v").alias("u"), "label"), "u").select("v", "label", "weight")
            votes = heard.unionAll(labels.select("v", "label", "heaviest")).groupBy("v", "label").agg(F.sum("weight").alias("score"))
            best = votes.groupBy("v").agg(F.min(F.struct((-F.col("score")).alias("rank"), "label"))["label"].alias("next"))
            step = labels.join(best, "v").select("v", "heaviest", F.col("next").alias("label"), (F.col("next") != F.col("label")).alias("moved"))
            labels, changed = runner.step(r, step, F.col("moved"))
            if not changed:
                break
    names = labels.groupBy("label").agg(F.min("v").alias("group_id"))
    return labels.join(names, "label").select(F.col("v").alias("vertex_id"), "group_id")


def core_numbers(edges: DataFrame, max_rounds: int = 1_000) -> DataFrame:
    """For each vertex the greatest k such that it belongs to a group in which everyone has at
    least k neighbours inside the group: ``(user_id, core)``.

    ``edges`` are undirected ``(src, dst, weight)``, each pair once; weights do not count.  Starting from
    the number of neighbours, a vertex again and again takes the greatest k for which k of its
    neighbours have at least k.  These numbers only fall, and settle at the core numbers."""
    spark = edges.sparkSession
    links = _both_ways(edges).select("v", "u")
    with loop_shuffle_partitions(spark, loop_partitions(links.count())):
        runner = RoundRunner(spark, None)
        cores, falling = runner.step(0, links.groupBy("v").agg(F.count(F.lit(1)).alias("core")), F.lit(True))
        r = 0
        while falling:
            if r >= max_rounds:
                raise RoundLimitExceeded(f"core numbers not final after {max_rounds} rounds")
            r += 1
            seen = links.join(cores.select(F.col("v").alias("u"), F.col("core").alias("k")), "u").groupBy("v", "k").agg(F.count(F.lit(1)).alias("n"))
            # Of the neighbours with at least k, as many as there are, up to k, count.
            so_far = F.sum("n").over(Window.partitionBy("v").orderBy(F.desc("k")))
            reach = seen.select("v", F.least("k", so_far).alias("reach")).groupBy("v").agg(F.max("reach").alias("next"))
            step = cores.join(reach, "v").select("v", F.col("next").alias("core"), (F.col("next") < F.col("core")).alias("fell"))
            cores, falling = runner.step(r, step, F.col("fell"))
    return cores.select(F.col("v").alias("user_id"), "core")
