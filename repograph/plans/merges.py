"""Jobs that merge several sources of one kind of record into one table."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repograph.functions import non_empty
from repograph.plans.jobs import sanitize_ingest_job
from repograph.sources.archive import FLAT_EVENT_COLUMNS, flatten_events
from repograph.sources.edge_list import edges_from_lines
from repograph.sources.tables import publish_table, read_result
from repograph.sources.user_dump import parse_user_lines


def archive_merge_job(spark: SparkSession, events: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Merge archive ``events`` and raw archive ``lines`` into one event table
    without repeats, published as ``<out>/events`` and returned.

    An event in both sources is taken from the archive table; of several lines the
    first by file name and line number counts.  ``source`` tells which it was.  The
    table keeps the archive layout, so every event job reads it.  Unusable rows go to
    ``<out>/rejected_events`` and ``<out>/lines/rejected``, each with a reason.  A
    rerun publishes the same tables."""
    clean, _ = sanitize_ingest_job(spark, lines, f"{out}/lines")
    reason = (
        F.when(~non_empty(F.col("type")), "bad_type")
        .when(F.col("user_id").isNull() | ~non_empty(F.col("login")), "bad_actor")
        .when(F.col("repo_id").isNull() | ~non_empty(F.col("repo_name")), "bad_repo")
        .when(F.col("created_at").isNull(), "bad_time")
    )
    checked = flatten_events(events).withColumn("reason", reason)
    publish_table(checked.filter("reason is not null"), f"{out}/rejected_events")
    archived = checked.filter("reason is null").select(
        *FLAT_EVENT_COLUMNS, F.lit("archive").alias("source"), F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no")
    )
    filed = clean.select(*FLAT_EVENT_COLUMNS, F.lit("file").alias("source"), "file_name", "line_no")
    # "archive" sorts before "file", so the smallest row of an event is the one to keep.
    row = F.struct("source", "file_name", "line_no", *FLAT_EVENT_COLUMNS[1:])
    merged = archived.unionAll(filed).groupBy("event_id").agg(F.min(row).alias("e")).select("event_id", "e.*")
    layout = merged.select(
        "event_id",
        "type",
        F.struct(F.col("user_id").alias("id"), "login").alias("actor"),
        F.struct(F.col("repo_id").alias("id"), F.col("repo_name").alias("name")).alias("repo"),
        "created_at",
        "source",
    )
    publish_table(layout, f"{out}/events")
    return read_result(spark, f"{out}/events")


def _folded(login: Column) -> Column:
    """A login without surrounding spaces, A to Z lowered; null if nothing is left."""
    return F.nullif(F.translate(F.trim(login), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def follow_graph_merge_job(
    spark: SparkSession, follows: DataFrame, edge_lines: DataFrame, events: DataFrame, dump_lines: DataFrame, out: str
) -> DataFrame:
    """Resolve typed follow lists to accounts and merge them with the follower edge
    list: ``(src, dst, in_lists, in_edges)``, published as ``<out>/follows``.

    A login resolves if exactly one account ever had it, in ``events`` or in the
    account dump, letter case and surrounding spaces aside.  Follow rows with a login
    that does not go to ``<out>/unresolved``; ``reason`` says whether it is missing,
    unknown or ambiguous, the follower's first."""
    seen = flatten_events(events).select("user_id", "login").unionAll(parse_user_lines(dump_lines).select("user_id", "login"))
    names = seen.select("user_id", _folded(F.col("login")).alias("name")).filter("user_id is not null and name is not null")
    known = names.groupBy("name").agg(F.min("user_id").alias("id"), F.max("user_id").alias("last")).checkpoint()

    def side(name: str) -> DataFrame:
        return known.select(F.col("name").alias(f"{name}_name"), F.col("id").alias(name), (F.col("id") == F.col("last")).alias(f"{name}_sure"))

    def fault(name: str) -> Column:
        missing, unknown = F.col(f"{name}_name").isNull(), F.col(name).isNull()
        return F.when(missing, "missing").when(unknown, "unknown").when(~F.col(f"{name}_sure"), "ambiguous")

    typed = follows.select("f_login", "u_login", _folded(F.col("f_login")).alias("src_name"), _folded(F.col("u_login")).alias("dst_name"))
    resolved = typed.join(side("src"), "src_name", "left").join(side("dst"), "dst_name", "left")
    resolved = resolved.select("f_login", "u_login", "src", "dst", F.coalesce(fault("src"), fault("dst")).alias("reason")).checkpoint()
    publish_table(resolved.filter("reason is not null"), f"{out}/unresolved", ["f_login", "u_login", "reason"])
    listed = resolved.filter("reason is null").select("src", "dst", F.lit(True).alias("in_lists"), F.lit(False).alias("in_edges"))
    edges = edges_from_lines(edge_lines).select("src", "dst", F.lit(False), F.lit(True))
    merged = listed.unionAll(edges).groupBy("src", "dst").agg(F.max("in_lists").alias("in_lists"), F.max("in_edges").alias("in_edges"))
    publish_table(merged, f"{out}/follows")
    return read_result(spark, f"{out}/follows")
