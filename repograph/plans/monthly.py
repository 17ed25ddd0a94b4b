"""Jobs that follow the archive month by month (UTC)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repograph.functions import PUSH_EVENT, utc_date
from repograph.operators import collaboration as collab
from repograph.operators.components import connected_components
from repograph.sources.archive import contributions, events_between
from repograph.sources.tables import publish_table, read_result

START, END = "2025-07-01T00:00:00Z", "2026-01-01T00:00:00Z"
"""Default period, ``[start, end)``."""


def _month() -> Column:
    return F.trunc(utc_date(F.col("created_at")), "month")


def activity_report_job(spark: SparkSession, events: DataFrame, out: str, start: str = START, end: str = END) -> DataFrame:
    """Publish ``<out>/activity``: what happened each month in the whole archive (``level``
    ``archive``, without id), each ``organization`` and each ``repository``, as ``(month, level,
    id, events, pushes, accounts)``.

    Repeated events count once.  Events without organisation or repository count in the other
    levels.  Figures are first summed per account, month and repository, which all three
    levels share, so that no level groups single events."""
    once = events_between(events, start, end).dropDuplicates(["event_id"])
    each = once.groupBy(_month().alias("month"), F.col("org.id").alias("org"), F.col("repo.id").alias("repo"), F.col("actor.id").alias("account")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.coalesce(F.col("type") == PUSH_EVENT, F.lit(False))).alias("pushes")
    )
    subject = lambda level, key: F.struct(F.lit(level).alias("level"), key.cast("long").alias("id"))
    subjects = F.array(subject("archive", F.lit(None)), subject("organization", F.col("org")), subject("repository", F.col("repo")))
    dealt = each.select("month", F.inline(subjects), "account", "events", "pushes").filter("level = 'archive' or id is not null")
    sums = [F.sum("events").alias("events"), F.sum("pushes").alias("pushes")]
    per_account = dealt.groupBy("month", "level", "id", "account").agg(*sums)
    table = per_account.groupBy("month", "level", "id").agg(*sums, F.count("account").alias("accounts"))
    publish_table(table, f"{out}/activity")
    return read_result(spark, f"{out}/activity")


def community_evolution_job(spark: SparkSession, events: DataFrame, out: str, start: str = START, end: str = END) -> DataFrame:
    """Follow communities of collaborators from month to month: ``(month, component_id, size,
    previous_id, previous_size, shared)``.

    A month's communities join users who pushed to the same repository in that month.  Each row
    pairs one with a community of the month before that shares members; a community without
    such a counterpart has a row of its own, also one that dissolves within the period.
    Publishes the communities as ``<out>/members`` ``(month, component_id, user_id)`` and the
    pairs as ``<out>/evolution``.

    Users and repositories of different months are different vertices, so that one search
    finds the communities of all months."""
    pushes = events_between(contributions(events), start, end)
    monthly = pushes.select(F.struct(_month().alias("month"), "user_id").alias("user_id"), F.struct(_month().alias("month"), "repo_name").alias("repo_name"))
    found = connected_components(collab.star_edges(collab.shared_memberships(monthly)), "hi", "lo")
    members = found.select("vertex_id.month", F.col("component_id.user_id").alias("component_id"), "vertex_id.user_id")
    publish_table(members, f"{out}/members")

    members = read_result(spark, f"{out}/members")
    sizes = members.groupBy("month", "component_id").agg(F.count(F.lit(1)).alias("size"))
    later = lambda df: df.withColumn("month", F.add_months("month", 1)).withColumnRenamed("component_id", "previous_id")
    both = members.join(later(members), ["month", "user_id"]).groupBy("month", "component_id", "previous_id").agg(F.count(F.lit(1)).alias("shared"))
    before = later(sizes).withColumnRenamed("size", "previous_size").filter(F.col("month") < utc_date(F.lit(end).cast("timestamp")))
    table = (
        sizes.join(both, ["month", "component_id"], "left")
        .join(before, ["month", "previous_id"], "full")
        .select("month", "component_id", "size", "previous_id", "previous_size", F.coalesce("shared", F.lit(0)).alias("shared"))
    )
    publish_table(table, f"{out}/evolution")
    return read_result(spark, f"{out}/evolution")
