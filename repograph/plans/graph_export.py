"""Export accounts and repositories with their relations for a graph database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repograph.functions import latest_login_key, non_empty
from repograph.sources.archive import contributions
from repograph.sources.tables import publish_table, read_result


def graph_database_job(spark: SparkSession, events: DataFrame, edges: DataFrame, out: str) -> DataFrame:
    """Publish one property graph of accounts and repositories, known by id.

    ``<out>/relations`` ``(relation, source_id, target_id, weight)`` holds who ``pushed_to`` which
    repository, which repository is ``owned_by`` which organisation, both weighted by distinct
    events, and who ``follows`` whom, as weighted in ``edges``.  ``<out>/accounts`` ``(id, login)``
    and ``<out>/repositories`` ``(id, name)`` hold each id of a relation once with its latest login
    or name, null if none is known.  Returns the relations."""
    weigh = lambda rows: rows.groupBy("relation", "source_id", "target_id").agg(F.countDistinct("event_id").alias("weight"))
    relation = lambda name, source, target: (F.lit(name).alias("relation"), F.col(source).alias("source_id"), F.col(target).alias("target_id"))
    pushed = contributions(events).select(*relation("pushed_to", "user_id", "repo_id"), "event_id")
    owned = events.filter("repo.id is not null and org.id is not null").select(*relation("owned_by", "repo.id", "org.id"), "event_id")
    follows = edges.select(*relation("follows", "src", "dst"), F.col("weight").cast("long"))
    publish_table(weigh(pushed).unionAll(weigh(owned)).unionAll(follows), f"{out}/relations", partition_by=["relation"])
    schema = "source_id long, target_id long, weight long, relation string"
    relations = read_result(spark, f"{out}/relations", ["relation", "source_id", "target_id", "weight"], schema)

    is_repo = lambda name: F.col("relation") == name
    ends = F.array(
        F.struct(is_repo("owned_by").alias("repository"), F.col("source_id").alias("id")),
        F.struct(is_repo("pushed_to").alias("repository"), F.col("target_id").alias("id")),
    )
    nodes = relations.select(F.inline(ends)).distinct()

    def named(rows: DataFrame, name: str) -> DataFrame:
        """The latest name of each id; rows are ``(id, name, created_at)``."""
        known = rows.toDF("id", "name", "created_at").filter(F.col("id").isNotNull() & non_empty(F.col("name")))
        return known.groupBy("id").agg(F.max(latest_login_key(F.col("created_at"), F.col("name")))["login"].alias(name))

    logins = events.select("actor.id", "actor.login", "created_at").unionAll(events.select("org.id", "org.login", "created_at"))
    names = events.select("repo.id", "repo.name", "created_at")
    publish_table(nodes.filter("not repository").select("id").join(named(logins, "login"), "id", "left"), f"{out}/accounts")
    publish_table(nodes.filter("repository").select("id").join(named(names, "name"), "id", "left"), f"{out}/repositories")
    return relations
