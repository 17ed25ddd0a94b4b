"""Answers from the tables that the graph jobs publish.

``out`` is the output folder of ``jobs.collaboration_graph_job`` (run with a
directory) or ``jobs.events_to_communities_job``.  Nothing is computed anew: a
roster or a leaderboard costs joins with stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repograph.operators import lookups
from repograph.operators.communities import component_sizes
from repograph.operators.rankings import leaderboard_order, top_k
from repograph.plans import jobs
from repograph.sources.tables import read_result


def community_rosters(spark: SparkSession, out: str, requests: DataFrame) -> DataFrame:
    """For each ``login`` of ``requests`` in a community, that community's members."""
    directory, components = read_result(spark, f"{out}/user_directory"), read_result(spark, f"{out}/components")
    found = lookups.request_components(lookups.request_user_ids(requests, directory), components)
    return lookups.community_roster(found, components, directory)


def top_contributors(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The k highest contributor ranks with their logins."""
    head = top_k(read_result(spark, f"{out}/contributor_ranks"), k, leaderboard_order("rank", "user_id"))
    named = lookups.logins_for_ids(head, read_result(spark, f"{out}/user_directory"))
    return named.select("position", "user_id", "login", "rank")


def answer_requests(spark: SparkSession, out: str, requests: DataFrame) -> DataFrame:
    """What each visitor who typed a login learns: ``(request_id, login, user_id,
    outcome, component_id, members)``.

    ``outcome`` is ``community``, ``solo`` for a known account without collaborators,
    or ``unknown``.  A login that several accounts have is answered for each; case
    and spaces count."""
    directory, components = read_result(spark, f"{out}/user_directory"), read_result(spark, f"{out}/components")
    sizes = component_sizes(components).withColumnRenamed("size", "members")
    placed = components.withColumnRenamed("vertex_id", "user_id")
    outcome = F.when(F.col("component_id").isNotNull(), "community").when(F.col("user_id").isNotNull(), "solo").otherwise("unknown")
    # Merge joins send none of the stored tables through the driver.
    answers = requests.select("request_id", "login").join(directory.hint("merge"), "login", "left").join(placed.hint("merge"), "user_id", "left")
    return answers.join(sizes.hint("merge"), "component_id", "left").select(
        "request_id", "login", "user_id", outcome.alias("outcome"), "component_id", "members"
    )


def top_followed(spark: SparkSession, out: str, k: int = 5) -> DataFrame:
    """The k highest follower ranks that ``jobs.follower_rank_job`` published."""
    return jobs.top_followed(read_result(spark, f"{out}/follower_ranks"), k)
