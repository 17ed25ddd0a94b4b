"""Node-link export of communities for drawing.

Nodes carry their 0-based position inside their community (ordered by
vertex id) and their login; links reference those positions.  Both are
written as JSON documents of bounded size per community, so a drawing client
reads what it shows, and no task ever holds a giant community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.operators.rankings import position_within_group


def community_nodes(components: DataFrame, directory: DataFrame) -> DataFrame:
    """``(component_id, node, vertex_id, name, group)``: node is the
    vertex's 0-based position among its community's members."""
    numbered = position_within_group(
        components.select("component_id", "vertex_id"), "component_id", [F.col("vertex_id").asc()], "pos"
    )
    names = directory.select(F.col("user_id").alias("vertex_id"), F.col("login").alias("name"))
    return numbered.join(names, "vertex_id", "left").select(
        "component_id",
        (F.col("pos") - 1).cast("bigint").alias("node"),
        "vertex_id",
        "name",
        F.col("component_id").alias("group"),
    )


def community_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(component_id, source, target, value)``: each edge by the node
    positions of its endpoints within their community; value is the weight."""
    src = nodes.select(F.col("vertex_id").alias("src"), "component_id", F.col("node").alias("source"))
    dst = nodes.select(F.col("vertex_id").alias("dst"), F.col("node").alias("target"))
    return (
        edges.join(src, "src")
        .join(dst, "dst")
        .select("component_id", "source", "target", F.col("weight").alias("value"))
    )


CHUNK = 256
"""Nodes of one exported document; a link document joins two such chunks."""


def community_documents(nodes: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and links as documents of bounded size, several per large community:
    ``(component_id, chunk, nodes)`` and ``(component_id, source_chunk,
    target_chunk, links)``."""
    chunk = lambda c: F.floor(F.col(c) / CHUNK).alias(f"{c}_chunk")
    node_rows = nodes.select("component_id", chunk("node"), F.struct("node", "vertex_id", "name", "group").alias("x"))
    link_rows = links.select("component_id", chunk("source"), chunk("target"), F.struct("source", "target", "value").alias("x"))
    listed = lambda name: F.array_sort(F.collect_list("x")).alias(name)
    return (
        node_rows.groupBy("component_id", F.col("node_chunk").alias("chunk")).agg(listed("nodes")),
        link_rows.groupBy("component_id", "source_chunk", "target_chunk").agg(listed("links")),
    )


def write_node_link(nodes: DataFrame, links: DataFrame, path: str) -> None:
    """Write ``nodes`` and ``links`` under ``path`` as JSON documents, one a line."""
    node_documents, link_documents = community_documents(nodes, links)
    node_documents.write.mode("overwrite").json(f"{path}/nodes")
    link_documents.write.mode("overwrite").json(f"{path}/links")
