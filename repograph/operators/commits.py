"""Commits unpacked from push payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repograph.functions import valid_push
from repograph.sources.raw_lines import is_one_object, parse_closed


def _text(field: str) -> Column:
    """A field of ``entry`` if it is a JSON string, else null."""
    is_text = F.expr(f"schema_of_variant(variant_get(entry, '$.{field}'))") == "STRING"
    return F.when(is_text, F.expr(f"try_variant_get(entry, '$.{field}', 'string')"))


def commit_log(events: DataFrame) -> DataFrame:
    """Every distinct commit of each repository with the push that brought it first:
    ``(repo_id, sha, event_id, user_id, pushed_at, message)``.

    ``events`` has the archive layout with ``payload``.  Several pushes can carry one
    commit; the earliest counts, one without time last, then the smaller event id,
    then the earlier place in the payload.  Payloads that are no JSON object, or list
    no commits, add none; entries without a ``sha`` are skipped."""
    usable = valid_push(*[F.col(c) for c in ("type", "actor.id", "actor.login", "repo.id", "repo.name")])
    payload = F.regexp_replace("payload", r"^\s+", "")
    pushes = events.filter(usable).select(
        "event_id",
        F.col("actor.id").alias("user_id"),
        F.col("repo.id").alias("repo_id"),
        F.col("created_at").alias("pushed_at"),
        payload.alias("payload"),
        parse_closed(payload).alias("_doc"),
    )
    listed = F.when(is_one_object(F.col("payload")), F.expr("try_variant_get(_doc, '$[0].commits', 'array<variant>')"))
    entries = pushes.select("event_id", "user_id", "repo_id", "pushed_at", F.posexplode(listed).alias("place", "entry"))
    commits = entries.select("*", _text("sha").alias("sha"), _text("message").alias("message")).filter("sha != ''")
    push = F.struct(F.col("pushed_at").isNull().alias("untimed"), "pushed_at", "event_id", "place", "user_id", "message")
    first = commits.groupBy("repo_id", "sha").agg(F.min(push).alias("first"))
    return first.select("repo_id", "sha", "first.event_id", "first.user_id", "first.pushed_at", "first.message")
