"""Whose followers turn up where they work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.sources.archive import flatten_events, push_filter
from repograph.session import stored


def influence_reach(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Accounts whose followers appear at the repositories they push to, after them:
    ``(user_id, followers, reached, repos, arrivals)``.

    ``edges`` are follows ``(src, dst)``, each pair once.  A follower arrives at a repository with
    its first event of any kind; that counts if the followed account pushed there earlier.
    ``arrivals`` are pairs of a follower and a repository, ``reached`` and ``repos`` the distinct
    ones of each, and ``followers`` are all that the account has.

    Each follow is tried at the repositories of whichever of the two accounts has fewer, so
    that neither a bot's many repositories nor a star's many followers multiply."""
    flat = flatten_events(events)
    known = flat.filter("user_id is not null and repo_id is not null and created_at is not null")
    visits = stored(
        known.groupBy("user_id", "repo_id").agg(F.min("created_at").alias("arrived"), F.min(F.when(push_filter(flat), F.col("created_at"))).alias("started")),
        "visits",
    )
    starts = visits.filter("started is not null").select(F.col("user_id").alias("dst"), "repo_id", "started")
    arrivals = visits.select(F.col("user_id").alias("src"), "repo_id", "arrived")
    follows = edges.filter("src <> dst").select("src", "dst")
    counted = (
        follows.join(starts.groupBy("dst").agg(F.count(F.lit(1)).alias("pushes_to")), "dst")
        .join(arrivals.groupBy("src").agg(F.count(F.lit(1)).alias("visits")), "src")
    )
    counted = stored(counted, "active-follows")
    from_followed = counted.filter("pushes_to <= visits").join(starts, "dst").join(arrivals, ["src", "repo_id"])
    from_follower = counted.filter("pushes_to > visits").join(arrivals, "src").join(starts, ["dst", "repo_id"])
    columns = ["dst", "src", "repo_id", "arrived", "started"]
    after = stored(from_followed.select(columns).unionAll(from_follower.select(columns)).filter("arrived > started"), "arrivals")
    per = lambda key: after.groupBy("dst", key).agg(F.count(F.lit(1)).alias("n")).groupBy("dst")
    reached = per("src").agg(F.count(F.lit(1)).alias("reached"), F.sum("n").alias("arrivals"))
    repos = per("repo_id").agg(F.count(F.lit(1)).alias("repos"))
    followers = follows.groupBy("dst").agg(F.count(F.lit(1)).alias("followers"))
    return reached.join(repos, "dst").join(followers, "dst").select(F.col("dst").alias("user_id"), "followers", "reached", "repos", "arrivals")
