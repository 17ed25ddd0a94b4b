"""How activity at repositories changes over time, and what leads accounts to contribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repograph.functions import utc_date
from repograph.operators.rankings import top_k_per_group
from repograph.sources.archive import events_between, flatten_events, push_filter

START, END = "2025-07-01T00:00:00Z", "2026-01-01T00:00:00Z"
"""Default period, ``[start, end)``."""


def trending_repositories(events: DataFrame, start: str = START, end: str = END, k: int = 10) -> DataFrame:
    """Per week (from Monday, UTC) the ``k`` repositories whose stars rose most over the week
    before: ``(week, position, repo_id, stars, rise)``.

    An account's stars for a repository count once a week.  Only risen ones are listed; equal
    rises go by stars, then by the smaller id."""
    flat = flatten_events(events_between(events, start, end)).filter("type = 'WatchEvent' and user_id is not null and repo_id is not null")
    day = utc_date(F.col("created_at"))
    week = F.date_sub(day, F.weekday(day))
    stars = flat.select(week.alias("week"), "repo_id", "user_id").distinct().groupBy("week", "repo_id").agg(F.count(F.lit(1)).alias("stars"))
    before = stars.select(F.date_add("week", 7).alias("week"), "repo_id", F.col("stars").alias("before"))
    rise = stars.join(before, ["week", "repo_id"], "left").withColumn("rise", F.col("stars") - F.coalesce("before", F.lit(0)))
    best = top_k_per_group(rise.filter("rise > 0"), "week", k, [F.desc("rise"), F.desc("stars"), F.asc("repo_id")])
    return best.select("week", "position", "repo_id", "stars", "rise")


def activity_shifts(events: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """The day on which each repository's pushes per day changed most: ``(repo_id, shifted_on,
    mean_before, mean_after)``.

    That day splits the period so that the squared distances of all days from the mean of
    their side are least; of equals it is the first.  Equivalently, the sum over both sides
    of (pushes squared / days) is greatest.  Between two days with pushes this sum has no
    maximum, so only days with pushes and the days after them are tried, and days without
    pushes need no rows.  Sums are compared as decimals, which keep unequal ones apart for up
    to 10,000 days.  Repositories with the same number of pushes every day are left out."""
    flat = flatten_events(events_between(events, start, end))
    pushes = flat.filter(push_filter(flat)).select("event_id", "repo_id", utc_date(F.col("created_at")).alias("day")).dropDuplicates(["event_id"])
    first, last = (utc_date(F.lit(t).cast("timestamp") - F.expr(f"INTERVAL {s} SECOND")) for t, s in ((start, 0), (end, 1)))
    days = F.datediff(last, first) + 1
    each = pushes.groupBy("repo_id", "day").agg(F.count(F.lit(1)).alias("n"))
    repo = Window.partitionBy("repo_id")
    known = each.select(
        "repo_id",
        "day",
        "n",
        F.sum("n").over(repo).alias("total"),
        F.sum("n").over(repo.orderBy("day")).alias("so_far"),
        ((F.count("n").over(repo) == days) & (F.min("n").over(repo) == F.max("n").over(repo))).alias("steady"),
    ).filter("not steady")
    splits = F.array(
        F.struct(F.col("day").alias("on"), (F.col("so_far") - F.col("n")).alias("s")),
        F.struct(F.date_add("day", 1).alias("on"), F.col("so_far").alias("s")),
    )
    tried = known.select("repo_id", "total", F.inline(splits)).withColumn("d", F.datediff("on", first)).filter((F.col("d") > 0) & (F.col("d") < days))
    exact = lambda c: c.cast("decimal(18,0)")
    s, rest, d, e = exact(F.col("s")), exact(F.col("total") - F.col("s")), F.col("d"), days - F.col("d")
    gain = ((s * s * e + rest * rest * d).cast("decimal(38,0)") / (d * e).cast("decimal(8,0)")).cast("decimal(38,10)")
    best = tried.withColumn("gain", gain).groupBy("repo_id").agg(F.min(F.struct((-F.col("gain")).alias("g"), "on", "d", "s", "total")).alias("b"))
    return best.select(
        "repo_id", F.col("b.on").alias("shifted_on"), (F.col("b.s") / F.col("b.d")).alias("mean_before"),
        ((F.col("b.total") - F.col("b.s")) / (days - F.col("b.d"))).alias("mean_after"),
    )


def contributor_paths(events: DataFrame) -> DataFrame:
    """What accounts do at a repository before their first push there: ``(path, contributors,
    repos)``.

    A path lists the kinds of events before the push, each once, in the order in which they first
    came, joined by ``>``; it is empty for those who begin with a push."""
    flat = flatten_events(events).filter("user_id is not null and repo_id is not null and created_at is not null and type is not null")
    at = F.struct("created_at", "event_id")
    each = flat.groupBy("user_id", "repo_id", "type").agg(F.min(at).alias("first"), F.min(F.when(push_filter(flat), at)).alias("push"))
    kinds = F.collect_list(F.when(F.col("type") != "PushEvent", F.struct("first", "type")))
    pairs = each.groupBy("user_id", "repo_id").agg(F.min("push").alias("push"), kinds.alias("kinds")).filter("push is not null")
    before = F.array_sort(F.filter("kinds", lambda k: k["first"] < F.col("push")))
    paths = pairs.select("repo_id", F.array_join(F.transform(before, lambda k: k["type"]), ">").alias("path"))
    each = paths.groupBy("path", "repo_id").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy("path").agg(F.sum("n").alias("contributors"), F.count(F.lit(1)).alias("repos"))
