"""Collaboration communities updated batch by batch as pushes arrive.

State:

* labels ``(vertex_id, component_id, day)`` of all users with a collaborator, each with the
  day since which it holds.  Labels only ever fall, so a user's label after some day is the
  smallest one stored up to that day, and days on which it stays cost no further rows;
* one anchor per repository, its first pusher, and since when: everyone who
  pushed there is in the anchor's community, so no other member has to be
  remembered;
* the last archive hour applied.

A run reads only rows of later archive hours.  Each new push links its user to
the repository's anchor.  Link ends are replaced by their current labels, which
gives a small graph over labels; its components say which communities merge, and
the smaller label wins.  When many days wait, up to ``DAYS_AT_ONCE`` of them share
one search for components, which still gives the labels after each."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repograph.operators.components import connected_components
from repograph.plans.jobs import event_date
from repograph.sources.archive import push_filter

DAYS_AT_ONCE = 31
"""Days whose labels are computed together."""
LABELS = "vertex_id long, component_id long, day date"
ANCHORS = "repo string, anchor long, since timestamp"
PROGRESS = "part long, day date, last_hour timestamp"


def _first_pushes(events: DataFrame) -> DataFrame:
    """When each user first pushed to each repository: ``(repo, user_id, hour)``."""
    flat = events.select(
        "type",
        F.col("actor.id").alias("user_id"),
        F.col("actor.login").alias("login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        "file_hour",
    )
    return flat.filter(push_filter(flat)).groupBy(F.col("repo_name").alias("repo"), "user_id").agg(F.min("file_hour").alias("hour"))


def _with_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Links with the current label of each end; a new user is its own."""
    own = lambda side: labels.select(F.col("vertex_id").alias(side), F.col("component_id").alias(f"{side}_label"))
    return links.join(own("a"), "a", "left").join(own("b"), "b", "left").select(
        "day",
        F.coalesce("a_label", "a").alias("from"),
        F.coalesce("b_label", "b").alias("to"),
        F.array_compact(F.array(F.when(F.col("a_label").isNull(), F.col("a")), F.when(F.col("b_label").isNull(), F.col("b")))).alias("new"),
    )


def _labels_by_day(labels: DataFrame, ends: DataFrame, days: list[date]) -> DataFrame:
    """``labels`` and every new label of each of ``days``: the communities of both ends of
    every link up to that day are joined.  Each day has its own copy of the links before it,
    so that one search for components answers for all days."""
    every_day = F.array(*[F.lit(day) for day in days])
    from_then_on = F.explode(F.filter(every_day, lambda d: d >= F.col("since"))).alias("day")
    known = ends.filter(F.col("from") != F.col("to")).groupBy("from", "to").agg(F.min("day").alias("since"))
    known = known.select("from", "to", from_then_on)
    node = lambda label: F.struct("day", F.col(label).alias("label")).alias(label)
    roots = connected_components(known.select(node("from"), node("to")), "from", "to")
    roots = roots.select("vertex_id.day", "vertex_id.label", F.col("component_id.label").alias("component_id"))
    fallen = roots.filter("component_id < label").groupBy("label", "component_id").agg(F.min("day").alias("day"))
    new = ends.select("day", F.explode("new").alias("vertex_id")).groupBy("vertex_id").agg(F.min("day").alias("day"))
    everyone = labels.unionAll(new.select("vertex_id", F.col("vertex_id").alias("component_id"), "day"))
    moved = everyone.select("vertex_id", F.col("component_id").alias("label")).join(fallen, "label")
    return everyone.unionAll(moved.select("vertex_id", "component_id", "day"))


def incremental_components(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Apply the events of archive hours later than the last one applied, in daily
    batches, and return the labels, equal to a computation from scratch.

    ``out`` holds the state, from which the labels after every day can be read; a stopped
    run continues after the last one stored."""
    anchors, progress = f"{out}/anchors", f"{out}/progress"
    for path, schema in ((anchors, ANCHORS), (progress, PROGRESS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    last = spark.read.schema(PROGRESS).parquet(progress).orderBy(F.desc("last_hour")).first()
    part, _, hour = last or (-1, None, None)
    labels = spark.createDataFrame([], LABELS)
    if last:
        labels = _last_labels(spark, out, part)
        events = events.filter(F.col("file_hour") > F.lit(hour))
    # Anchors of later hours are left from a run that stopped before it applied them.
    known = spark.read.schema(ANCHORS).parquet(anchors).filter(F.col("since") <= F.lit(hour))
    known = known.groupBy("repo").agg(F.min("anchor").alias("known"))

    pushes = _first_pushes(events).persist()
    first = pushes.groupBy("repo").agg(F.min(F.struct("hour", "user_id")).alias("first"))
    chosen = first.join(known, "repo", "left").withColumn("anchor", F.coalesce("known", "first.user_id")).persist()
    links = pushes.join(chosen.select("repo", "anchor"), "repo").filter(F.col("user_id") != F.col("anchor"))
    links = links.select(event_date("hour").alias("day"), F.col("user_id").alias("a"), F.col("anchor").alias("b")).persist()
    batches = events.groupBy(event_date("file_hour").alias("day")).agg(F.max("file_hour").alias("hour")).orderBy("day").collect()
    chosen.filter("known is null").select("repo", "anchor", F.col("first.hour").alias("since")).write.mode("append").parquet(anchors)
    for at in range(0, len(batches), DAYS_AT_ONCE):
        part += 1
        days = [day for day, _ in batches[at : at + DAYS_AT_ONCE]]
        ends = _with_labels(links.filter(F.col("day").between(days[0], days[-1])), labels).persist()
        _labels_by_day(labels, ends, days).write.mode("overwrite").parquet(f"{out}/labels/part{part}")
        ends.unpersist()
        applied = [(part, day, hour) for day, hour in batches[at : at + DAYS_AT_ONCE]]
        spark.createDataFrame(applied, PROGRESS).coalesce(1).write.mode("append").parquet(progress)
        labels = _last_labels(spark, out, part)
    for frame in (pushes, chosen, links):
        frame.unpersist()
    return labels.select("vertex_id", "component_id")


def _last_labels(spark: SparkSession, out: str, part: int) -> DataFrame:
    """Each user's label after the last day of a part, and since when."""
    stored = spark.read.schema(LABELS).parquet(f"{out}/labels/part{part}")
    last = stored.groupBy("vertex_id").agg(F.min(F.struct("component_id", "day")).alias("last"))
    return last.select("vertex_id", "last.component_id", "last.day")


def component_growth(spark: SparkSession, out: str) -> DataFrame:
    """How communities grew, from the labels that ``incremental_components`` stored
    in ``out``: ``(day, components, largest)`` after each day, 0 before the first.

    A community is named by its smallest member, and exists while that user's label is its own
    id.  Members stay until it joins a larger one, so its size is the number of users who came."""
    applied = spark.read.schema(PROGRESS).parquet(f"{out}/progress")
    parts = [f"{out}/labels/part{r['part']}" for r in applied.select("part").distinct().collect()]
    every = spark.read.schema(LABELS).parquet(*parts) if parts else spark.createDataFrame([], LABELS)
    came = every.groupBy("vertex_id", "component_id").agg(F.min("day").alias("day"))

    fell = F.min(F.when(F.col("component_id") < F.col("vertex_id"), F.col("day")))
    users = came.groupBy("vertex_id").agg(F.min("day").alias("since"), fell.alias("until"))
    steps = F.inline(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))
    more = users.filter("until is null or until > since").select(steps).groupBy("day").agg(F.sum("n").alias("more"))

    so_far = Window.partitionBy("component_id").orderBy("day")
    sizes = came.groupBy("component_id", "day").agg(F.count(F.lit(1)).alias("n")).select("day", F.sum("n").over(so_far).alias("size"))
    largest = sizes.groupBy("day").agg(F.max("size").alias("size"))

    # One row for each day: small however large the archive is.
    days = applied.select("day").distinct().join(more, "day", "left").join(largest, "day", "left")
    until = Window.orderBy("day")
    none = F.lit(0).cast("long")
    return days.select(
        "day", F.coalesce(F.sum("more").over(until), none).alias("components"), F.coalesce(F.max("size").over(until), none).alias("largest")
    )
