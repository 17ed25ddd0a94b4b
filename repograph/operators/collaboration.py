"""The collaboration graph: users joined by pushing to the same repository.

A repository with n distinct pushers links every pair of them, n(n-1)/2
edges, so the hottest repository alone can dominate the graph.  Operators
here therefore work from the user-repository *memberships* wherever the
answer allows it:

* vertices, degrees and communities need no pair expansion at all (a degree
  is the sum of ``n - 1`` over a user's repositories, and linking every member
  to the repository's smallest member preserves connectivity);
* only the explicit edge table expands pairs, and it splits each repository
  into blocks of bounded size, so a hot repository is spread over many tasks
  instead of building all of its pairs in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 512
"""Largest member block of one repository handled by one join cell; a cell
emits at most ``block_size ** 2 / 2`` pairs."""


def repo_members(contribs: DataFrame, repo_key: str = "repo_name") -> DataFrame:
    """Distinct ``(repo, user_id)`` memberships."""
    return contribs.select(F.col(repo_key).alias("repo"), F.col("user_id")).distinct()


def shared_memberships(contribs: DataFrame, repo_key: str = "repo_name") -> DataFrame:
    """Memberships of repositories with at least two distinct pushers.

    Columns: ``repo, user_id, n`` (distinct pushers of the repository) and
    ``anchor`` (its smallest pusher id).  Only these repositories create
    edges; a user appears here exactly when they have a collaborator.
    """
    members = repo_members(contribs, repo_key)
    sizes = (
        members.groupBy("repo")
        .agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("anchor"))
        .filter(F.col("n") >= 2)
    )
    # Both tables grow with the archive: a merge join sends neither through the driver.
    return members.join(sizes.hint("merge"), "repo")


def graph_vertices(shared: DataFrame) -> DataFrame:
    """Vertex set of the collaboration graph: users with a collaborator."""
    return shared.select(F.col("user_id").alias("vertex_id")).distinct()


def collaboration_degrees(shared: DataFrame) -> DataFrame:
    """Degree per vertex, counting a partner once per shared repository:
    the sum over the user's repositories of ``n - 1``."""
    return shared.groupBy(F.col("user_id").alias("vertex_id")).agg(
        F.sum(F.col("n") - 1).cast("bigint").alias("degree")
    )


def star_edges(shared: DataFrame) -> DataFrame:
    """Connectivity-preserving sparse edges: each member linked to its
    repository's smallest member.  Columns ``hi, lo`` with ``hi > lo``;
    the size is linear in the memberships, not quadratic."""
    return (
        shared.filter(F.col("user_id") != F.col("anchor"))
        .select(F.col("user_id").alias("hi"), F.col("anchor").alias("lo"))
        .distinct()
    )


def collaboration_edges(
    contribs: DataFrame,
    repo_key: str = "repo_name",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Every pair of distinct users sharing a repository, ``src < dst``, with
    ``weight`` = number of shared repositories.

    Each repository's members are hashed into ``ceil(n / block_size)``
    blocks.  A member of block i is replicated to the join cells ``(i, j)``
    with ``j >= i`` on one side and ``(j, i)`` with ``j <= i`` on the other,
    so each unordered pair meets in exactly one cell of bounded size.  Small
    repositories have one block and are not replicated at all.
    """
    return edges_of_memberships(shared_memberships(contribs, repo_key), block_size)


def edges_of_memberships(shared: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, with_repo: bool = False) -> DataFrame:
    """``collaboration_edges`` from memberships that are already at hand; ``with_repo`` adds the
    first repository that each pair shares."""
    shared = shared.withColumn(
        "blocks", F.ceil(F.col("n") / F.lit(block_size)).cast("int")
    )
    shared = shared.withColumn(
        "block", F.pmod(F.xxhash64("user_id"), F.col("blocks")).cast("int")
    )
    left = shared.select(
        "repo",
        F.col("user_id").alias("a"),
        F.col("block").alias("i"),
        F.explode(F.sequence(F.col("block"), F.col("blocks") - 1)).alias("j"),
    )
    right = shared.select(
        "repo",
        F.col("user_id").alias("b"),
        F.col("block").alias("j"),
        F.explode(F.sequence(F.lit(0), F.col("block"))).alias("i"),
    )
    pairs = left.join(right.hint("merge"), ["repo", "i", "j"]).filter(
        (F.col("i") < F.col("j")) | (F.col("a") < F.col("b"))
    )
    return pairs.groupBy(
        F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"), *[F.min("repo").alias("repo")] * with_repo)


def distinct_collaborator_counts(edges: DataFrame, shared: DataFrame) -> DataFrame:
    """Per user: distinct collaborators (incident pairs) and the number of
    repositories they share with at least one other pusher."""
    ends = edges.select(F.col("src").alias("user_id")).unionAll(
        edges.select(F.col("dst").alias("user_id"))
    )
    partners = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("collaborators"))
    repos = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("shared_repos"))
    return partners.join(repos, "user_id")


def edge_degrees(edges: DataFrame) -> DataFrame:
    """Degree per vertex of a weighted edge table: in-weight plus out-weight,
    so parallel edges count each time and a self-loop counts twice."""
    ends = edges.select(F.col("src").alias("vertex_id"), "weight").unionAll(
        edges.select(F.col("dst").alias("vertex_id"), "weight")
    )
    return ends.groupBy("vertex_id").agg(F.sum("weight").cast("bigint").alias("degree"))


def edge_vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of an edge table."""
    return (
        edges.select(F.col("src").alias("vertex_id"))
        .unionAll(edges.select(F.col("dst").alias("vertex_id")))
        .distinct()
    )
