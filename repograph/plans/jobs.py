"""Batch jobs: read inputs, compute, publish result tables.

Each job writes under an output folder it is given and returns the main
table read back from what it wrote.  Iterative steps keep their round state
under ``<out>/_state``, so a job that stops resumes where it stopped, and a
rerun over the same input finds the finished state and republishes identical
tables.  State is kept apart for each input, so a rerun over other input starts
afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repograph.functions import utc_date
from repograph.operators import collaboration as collab
from repograph.operators import communities as comm
from repograph.operators import contributions as agg
from repograph.operators.components import connected_components
from repograph.operators.lookups import ranks_with_attributes, ranks_with_logins
from repograph.operators.pagerank import collaboration_pagerank, pagerank
from repograph.operators.rankings import leaderboard_order, top_k
from repograph.sources.archive import (
    ARCHIVE_EVENT_SCHEMA,
    contributions,
    push_contributions,
    read_archive_json,
)
from repograph.sources.edge_list import edges_from_lines, read_edge_list, write_edge_list
from repograph.sources.follow_csv import follow_pairs, following_lists, read_follow_csv
from repograph.sources.raw_lines import CLEAN_SCHEMA, clean_events, read_hourly_files, rejected_lines, validate_lines
from repograph.sources.tables import KeyedTable, publish_table, read_result
from repograph.sources.user_dump import parse_user_lines
from repograph.sources.vertex_file import read_vertex_file, write_vertex_file


def read_events(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Archive events read with the declared event schema, from Parquet tables or
    from the archive's hourly files (``json``)."""
    if file_format == "json":
        return read_archive_json(spark, path)
    return spark.read.schema(ARCHIVE_EVENT_SCHEMA).parquet(path)


def event_date(ts: str = "created_at"):
    """UTC calendar date of a time column."""
    return utc_date(F.col(ts))


def edge_file_job(
    spark: SparkSession, events_path: str, out: str, repo_key: str = "repo_name", file_format: str = "parquet"
) -> DataFrame:
    """Write the collaboration edge file (one ``src dst`` line per shared
    repository) and return it read back by the edge-list rules."""
    edges = collab.collaboration_edges(contributions(read_events(spark, events_path, file_format)), repo_key)
    write_edge_list(edges, out)
    return read_edge_list(spark, out)


def vertex_file_job(spark: SparkSession, events_path: str, out: str, file_format: str = "parquet") -> DataFrame:
    """Write the vertex file (user, tab, sorted repository ids) and return
    it read back."""
    write_vertex_file(agg.user_repos(contributions(read_events(spark, events_path, file_format))), out)
    return read_vertex_file(spark, out)


def repo_push_map_job(spark: SparkSession, events_path: str, out: str, file_format: str = "parquet") -> DataFrame:
    """Publish, per repository name, the login-to-push-count map, upserted
    by ``repo_name``."""
    counts = agg.push_counts(contributions(read_events(spark, events_path, file_format)))
    table = KeyedTable(spark, out, ["repo_name"])
    table.upsert(agg.repo_contributor_map(counts))
    return table.read()


def following_lists_job(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Read follow CSV and publish each login's sorted follow list, upserted
    by ``login``."""
    lists = following_lists(follow_pairs(read_follow_csv(spark, csv_path)))
    table = KeyedTable(spark, out, ["login"])
    table.upsert(lists)
    return table.read()


def collaboration_graph_job(
    spark: SparkSession, edge_file: str, out: str, directory: DataFrame | None = None
) -> DataFrame:
    """From the collaboration edge file: communities, contributor ranks and
    degree statistics.  Publishes ``components``, ``component_members``,
    ``contributor_ranks`` and ``degree_stats``, and ``directory`` (user_id, login)
    as ``user_directory`` if given; returns ``components``."""
    edges = read_edge_list(spark, edge_file).persist()
    comps = connected_components(edges, state_folder=f"{out}/_state/components")
    publish_table(comps, f"{out}/components", ["vertex_id", "component_id"])
    comps = read_result(spark, f"{out}/components")
    publish_table(comm.component_members(comps), f"{out}/component_members")
    both = edges.unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    ranks = pagerank(both, state_folder=f"{out}/_state/contributor_ranks")
    publish_table(ranks.select(F.col("vertex_id").alias("user_id"), "rank"), f"{out}/contributor_ranks")
    publish_table(comm.degree_stats(collab.edge_degrees(edges)), f"{out}/degree_stats")
    if directory is not None:
        publish_table(directory, f"{out}/user_directory", ["user_id", "login"])
    edges.unpersist()
    return comps


def follower_rank_job(
    spark: SparkSession, edge_lines: DataFrame, dump_lines: DataFrame, out: str, k: int = 10
) -> DataFrame:
    """Follower PageRank with logins from the user dump.  Publishes
    ``follower_ranks`` (user_id, login, rank) and the ``top_profiles``
    report (the k highest ranks with attributes); returns the ranks."""
    edges = edges_from_lines(edge_lines)
    ranks = pagerank(edges, state_folder=f"{out}/_state/follower_ranks").select(
        F.col("vertex_id").alias("user_id"), "rank"
    )
    users = parse_user_lines(dump_lines)
    publish_table(ranks_with_logins(ranks, users), f"{out}/follower_ranks", ["user_id", "login", "rank"])
    profiles = ranks_with_attributes(ranks, users)
    report = top_k(profiles, k, leaderboard_order("rank", "user_id", "login", "attrs"))
    publish_table(report, f"{out}/top_profiles", ["position", "user_id", "login", "rank", "attrs"])
    return read_result(spark, f"{out}/follower_ranks")


def sanitize_ingest_job(spark: SparkSession, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw archive lines in one scan; publish clean events
    partitioned by UTC event date under ``clean`` and quarantined lines with
    their reason under ``rejected``.  Returns both tables read back; either may be
    empty."""
    validated = validate_lines(lines).persist()
    try:
        clean = clean_events(validated).withColumn("event_date", event_date())
        publish_table(clean, f"{out}/clean", partition_by=["event_date"])
        publish_table(rejected_lines(validated), f"{out}/rejected")
    finally:
        validated.unpersist()
    clean = read_result(spark, f"{out}/clean", schema=f"{CLEAN_SCHEMA}, event_date date")
    return clean, read_result(spark, f"{out}/rejected")


def events_to_communities_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """One application from raw archive lines to published communities:
    validate, keep pushes, link collaborators, then degree, contributor rank
    and community per user.  Publishes ``clean``, ``rejected``,
    ``components``, ``component_members``, ``contributor_ranks`` and
    ``user_directory``; returns ``(vertex_id, component_id, degree, rank)``."""
    clean, _ = sanitize_ingest_job(spark, lines, out)
    flat = clean.select(
        "event_id", "type", "user_id", "login", "repo_id", "repo_name", "created_at"
    )
    shared = collab.shared_memberships(push_contributions(flat)).persist()
    comps = connected_components(collab.star_edges(shared), "hi", "lo", state_folder=f"{out}/_state/components")
    publish_table(comps, f"{out}/components", ["vertex_id", "component_id"])
    comps = read_result(spark, f"{out}/components")
    publish_table(comm.component_members(comps), f"{out}/component_members")
    ranks = collaboration_pagerank(shared, state_folder=f"{out}/_state/contributor_ranks")
    publish_table(ranks.select(F.col("vertex_id").alias("user_id"), "rank"), f"{out}/contributor_ranks")
    publish_table(agg.user_directory(flat), f"{out}/user_directory")
    degrees = collab.collaboration_degrees(shared)
    result = (
        comps.join(degrees, "vertex_id")
        .join(read_result(spark, f"{out}/contributor_ranks").withColumnRenamed("user_id", "vertex_id"), "vertex_id")
        .select("vertex_id", "component_id", "degree", "rank")
    )
    publish_table(result, f"{out}/vertex_profiles")
    shared.unpersist()
    return read_result(spark, f"{out}/vertex_profiles")


def top_followed(follower_ranks: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-ranked accounts of a published follower rank table."""
    return top_k(follower_ranks, k, leaderboard_order("rank", "user_id", "login")).select(
        "position", "user_id", "login", "rank"
    )


def hourly_files_job(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read the archive's hourly files below ``path`` and report per file what arrived.

    ``hour`` comes from the file's name, ``YYYY-MM-DD-H.json.gz``, and is null for other names.
    ``lines`` are ``events`` (clean), ``broken`` (no JSON object) or ``invalid``; ``late`` events
    happened before the file's hour.  ``missing_hours`` counts the hours without a file since
    the latest earlier one with a file.  Publishes the report as ``files`` and the text of all
    broken and invalid lines, with their reason, as ``rejected``."""
    validated = validate_lines(read_hourly_files(spark, path)).persist()
    try:
        publish_table(rejected_lines(validated), f"{out}/rejected", ["file_name", "line", "reason"])
        name = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]|1[0-9]|2[0-3])\.json\.gz\z"
        part = lambda i: F.regexp_extract("file_name", name, i)
        hour = F.try_to_timestamp(F.concat(part(1), F.lit(" "), F.lpad(part(2), 2, "0"), F.lit("+00")), F.lit("yyyy-MM-dd HHx"))
        bad = F.col("reason").isNotNull()
        counts = validated.withColumn("hour", F.when(part(1) != "", hour)).groupBy("file_name", "hour").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~bad).alias("events"),
            F.count_if(F.col("reason") == "malformed").alias("broken"),
            F.count_if(bad & (F.col("reason") != "malformed")).alias("invalid"),
            F.count_if(~bad & (F.col("created_at") < F.col("hour"))).alias("before"),
        )
        publish_table(counts, f"{out}/counts")
    finally:
        validated.unpersist()
    counts = read_result(spark, f"{out}/counts")
    # One row for each hour of the calendar: small however large the archive is.
    hours = counts.filter("hour is not null").select("hour").distinct()
    since = (F.unix_seconds("hour") - F.unix_seconds(F.lag("hour").over(Window.orderBy("hour")))) / 3600
    gaps = hours.withColumn("missing_hours", (since - 1).cast("bigint"))
    late = F.when(F.col("hour").isNotNull(), F.col("before")).alias("late")
    report = counts.join(gaps, "hour", "left")
    publish_table(report.select("file_name", "hour", "lines", "events", "broken", "invalid", late, "missing_hours"), f"{out}/files")
    return read_result(spark, f"{out}/files")
