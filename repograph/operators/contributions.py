"""Aggregations over contributions (valid pushes) and raw events.

Every operator pre-aggregates on its full grouping key before any per-group
collection, so the shuffle carries one row per distinct key instead of one
row per push; the hot repository (a tenth of all rows) is first reduced
map-side by the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repograph.functions import PUSH_EVENT, latest_login_key, non_empty, utc_date


def push_counts(contribs: DataFrame) -> DataFrame:
    """Push events (not commits) per repository name and pusher login."""
    return contribs.groupBy("repo_name", "login").agg(F.count(F.lit(1)).alias("pushes"))


def repo_push_logins(contribs: DataFrame) -> DataFrame:
    """Per repository name, the login of every push, duplicates kept, sorted.

    Counts are taken per (name, login) first; the list is rebuilt from the
    counts, so only distinct pairs travel to the per-name collection.
    """
    counts = push_counts(contribs)
    return counts.groupBy("repo_name").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("login", "pushes"))),
                lambda e: F.array_repeat(e["login"], e["pushes"].cast("int")),
            )
        ).alias("logins")
    )


def repo_contributor_map(counts: DataFrame) -> DataFrame:
    """Per repository name, a map from each pusher login to its push count.
    Every contributor is kept; entries are built in login order."""
    return counts.groupBy("repo_name").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("login", "pushes")))).alias(
            "pushes"
        )
    )


def repo_contributors(contribs: DataFrame, repo_key: str = "repo_name") -> DataFrame:
    """Distinct pusher ids per repository, ascending."""
    members = contribs.select(repo_key, "user_id").distinct()
    return members.groupBy(repo_key).agg(F.sort_array(F.collect_list("user_id")).alias("user_ids"))


def user_repos(contribs: DataFrame) -> DataFrame:
    """Distinct repository ids per pushing user, ascending."""
    pairs = contribs.select("user_id", "repo_id").distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("repo_id")).alias("repo_ids"))


def repo_activity(contribs: DataFrame) -> DataFrame:
    """Per repository id: names used, pushes and distinct pushers."""
    per_user = contribs.groupBy("repo_id", "repo_name", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    names = per_user.groupBy("repo_id").agg(
        F.sort_array(F.collect_set("repo_name")).alias("names"),
        F.sum("n").alias("pushes"),
    )
    pushers = (
        per_user.select("repo_id", "user_id")
        .distinct()
        .groupBy("repo_id")
        .agg(F.count(F.lit(1)).alias("pushers"))
    )
    return names.join(pushers, "repo_id").select("repo_id", "names", "pushes", "pushers")


def event_type_counts(flat: DataFrame) -> DataFrame:
    """Rows and distinct event ids per event type (null type its own row)."""
    per_id = flat.groupBy("type", "event_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("type").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("distinct_events")
    )


def user_directory(flat: DataFrame) -> DataFrame:
    """The id-to-login directory: per account id, the login of its latest
    event (rows without a time earliest, ties to the greatest login).
    Rows with a null or empty login are ignored."""
    rows = flat.filter(F.col("user_id").isNotNull() & non_empty(F.col("login")))
    return rows.groupBy("user_id").agg(
        F.max(latest_login_key(F.col("created_at"), F.col("login")))["login"].alias("login")
    )


def login_history(flat: DataFrame) -> DataFrame:
    """Every login each account used, with first and last time seen, event
    count and the number of logins of the account (above 1 marks renames)."""
    rows = flat.filter(F.col("user_id").isNotNull() & non_empty(F.col("login")))
    spans = rows.groupBy("user_id", "login").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )
    return spans.withColumn("logins", F.count(F.lit(1)).over(Window.partitionBy("user_id")))


def repo_name_history(flat: DataFrame) -> DataFrame:
    """Every name each repository id was seen under, with time span, event
    and push counts, and the number of names of the id."""
    rows = flat.filter(F.col("repo_id").isNotNull() & non_empty(F.col("repo_name")))
    spans = rows.groupBy("repo_id", "repo_name").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("type") == F.lit(PUSH_EVENT), F.lit(1))).alias("pushes"),
    )
    return spans.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("repo_id")))


def approx_distinct_pushers(contribs: DataFrame, lg_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct pushers per repository name.  Sketches
    merge map-side and stay small for the many small repositories; repeated rows
    cannot raise them.  2**14 registers err by about 0.8 %."""
    sketch = F.hll_sketch_agg("user_id", F.lit(lg_registers))
    return contribs.groupBy("repo_name").agg(F.hll_sketch_estimate(sketch).cast("double").alias("pushers_estimate"))


def approx_distinct_actors_per_type(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct acting accounts per event type."""
    rows = flat.filter(F.col("type").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("type").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("actors_estimate")
    )


def contributor_retention(contribs: DataFrame, last_month: str) -> DataFrame:
    """How many of each month's new pushers push again in the months that follow:
    ``(cohort, months_later, users, active)``.

    A user's cohort is the UTC month of their first push in ``contribs``;
    ``last_month`` is the last month reported, as ``YYYY-MM-01``.  A user's months
    are few, so one aggregation by user carries them all."""
    month = F.trunc(utc_date(F.col("created_at")), "month")
    users = contribs.filter("created_at is not null").groupBy("user_id").agg(F.collect_set(month).alias("months"))
    cohort = F.array_min("months")
    every = F.sequence(cohort, F.lit(last_month).cast("date"), F.expr("interval 1 month"))
    later = users.select(cohort.alias("cohort"), "months", F.posexplode(every).alias("months_later", "month"))
    return later.groupBy("cohort", "months_later").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.array_contains("months", F.col("month"))).alias("active")
    )
