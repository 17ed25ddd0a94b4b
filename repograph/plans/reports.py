"""Folder-level queries over an archive table folder.

Every function here takes a Spark session and a folder holding the archive
tables as Parquet (``archive_events``, ``archive_lines``, ``follow_csv``,
``follower_edges``, ``user_dump``, ``roster_requests``), reads what it needs
and returns a DataFrame.  Jobs that publish tables write them below a fresh
folder inside the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repograph.operators import activity
from repograph.operators import collaboration as collab
from repograph.operators import communities as comm
from repograph.operators import contributions as agg
from repograph.operators import connectors, groups, lookups, structure
from repograph.operators.commits import commit_log as unpack_commits
from repograph.operators.components import connected_components
from repograph.operators.export import community_links as links_table
from repograph.operators.export import community_nodes as nodes_table
from repograph.operators.export import write_node_link
from repograph.operators.influence import influence_reach as reach
from repograph.operators.pagerank import collaboration_pagerank, pagerank
from repograph.operators.rankings import (
    leaderboard_order,
    position_within_group,
    running_total_within_group,
    top_k,
    top_k_per_group,
    with_global_position,
)
from repograph.operators.recommendations import follow_recommendations as recommend_follows
from repograph.operators.recommendations import learned_repo_recommendations as learned
from repograph.operators.recommendations import recommendation_hits
from repograph.operators.recommendations import related_repositories as related
from repograph.operators.recommendations import repo_recommendations as recommend
from repograph.plans import graph_export, jobs, merges, monthly, published
from repograph.session import checkpoint_dir, scratch_path, state_path
from repograph.sources.archive import FLAT_EVENT_COLUMNS
from repograph.sources.archive import contributions as flatten_pushes
from repograph.sources.archive import events_between, flatten_events
from repograph.sources.edge_list import edges_from_lines
from repograph.sources.follow_csv import follow_pairs as project_follows
from repograph.sources.raw_lines import clean_events, rejected_lines, validate_lines
from repograph.sources.tables import publish_table
from repograph.sources.user_dump import parse_user_lines

ANALYSIS_START = "2025-10-01T00:00:00Z"
ANALYSIS_END = "2026-01-01T00:00:00Z"
"""Default analysis period for the period queries, ``[start, end)``."""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "archive_events")


def _pushes(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_pushes(_events(spark, folder))


def _shared(spark: SparkSession, folder: str, repo_key: str = "repo_name") -> DataFrame:
    return collab.shared_memberships(_pushes(spark, folder), repo_key)


def _kept(df: DataFrame) -> DataFrame:
    """Compute a table that several steps use once, in the checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _components(spark: SparkSession, folder: str, repo_key: str = "repo_name") -> DataFrame:
    return connected_components(collab.star_edges(_shared(spark, folder, repo_key)), "hi", "lo")


def _directory(spark: SparkSession, folder: str) -> DataFrame:
    return agg.user_directory(flatten_events(_events(spark, folder)))


def _follower_edges(spark: SparkSession, folder: str) -> DataFrame:
    return edges_from_lines(_table(spark, folder, "follower_edges"))


def _contributor_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks, resumed from saved state if an earlier run on the same memberships stopped."""
    return collaboration_pagerank(_shared(spark, folder), state_folder=state_path(spark, "contributor_ranks"))


def _request_ids(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.request_user_ids(
        _table(spark, folder, "roster_requests"), _directory(spark, folder)
    )


# Contributions and archive statistics -------------------------------------


def contributions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid push."""
    return _pushes(spark, folder)


def push_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.push_counts(_pushes(spark, folder))


def repo_push_logins(spark: SparkSession, folder: str) -> DataFrame:
    return agg.repo_push_logins(_pushes(spark, folder))


def repo_contributors(spark: SparkSession, folder: str) -> DataFrame:
    return agg.repo_contributors(_pushes(spark, folder))


def repo_activity(spark: SparkSession, folder: str) -> DataFrame:
    return agg.repo_activity(_pushes(spark, folder))


def user_directory(spark: SparkSession, folder: str) -> DataFrame:
    return _directory(spark, folder)


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.event_type_counts(flatten_events(_events(spark, folder)))


def login_history(spark: SparkSession, folder: str) -> DataFrame:
    return agg.login_history(flatten_events(_events(spark, folder)))


def repo_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return agg.repo_name_history(flatten_events(_events(spark, folder)))


def period_push_counts(
    spark: SparkSession, folder: str, start: str = ANALYSIS_START, end: str = ANALYSIS_END
) -> DataFrame:
    return agg.push_counts(events_between(_pushes(spark, folder), start, end))


def approx_distinct_pushers(spark: SparkSession, folder: str) -> DataFrame:
    return agg.approx_distinct_pushers(_pushes(spark, folder))


def approx_distinct_actors_per_type(spark: SparkSession, folder: str) -> DataFrame:
    return agg.approx_distinct_actors_per_type(flatten_events(_events(spark, folder)))


# Collaboration graph --------------------------------------------------------


def collaboration_edges(spark: SparkSession, folder: str) -> DataFrame:
    return collab.collaboration_edges(_pushes(spark, folder))


def collaboration_edges_by_repo_id(spark: SparkSession, folder: str) -> DataFrame:
    return collab.collaboration_edges(_pushes(spark, folder), "repo_id")


def period_collaboration_edges(
    spark: SparkSession, folder: str, start: str = ANALYSIS_START, end: str = ANALYSIS_END
) -> DataFrame:
    return collab.collaboration_edges(events_between(_pushes(spark, folder), start, end))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return collab.graph_vertices(_shared(spark, folder))


def collaboration_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return collab.collaboration_degrees(_shared(spark, folder))


def degree_stats(spark: SparkSession, folder: str) -> DataFrame:
    return comm.degree_stats(collab.collaboration_degrees(_shared(spark, folder)))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return comm.degree_quantiles(collab.collaboration_degrees(_shared(spark, folder)))


def distinct_collaborator_counts(spark: SparkSession, folder: str) -> DataFrame:
    shared = _kept(_shared(spark, folder))
    return collab.distinct_collaborator_counts(collab.edges_of_memberships(shared), shared)


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of users with a collaborator, as ``(vertex_id, component_id)``."""
    return _components(spark, folder)


def components_by_repo_id(spark: SparkSession, folder: str) -> DataFrame:
    return _components(spark, folder, "repo_id")


def components_with_solo_users(spark: SparkSession, folder: str) -> DataFrame:
    pushes = _pushes(spark, folder)
    shared = collab.shared_memberships(pushes)
    everyone = pushes.select(F.col("user_id").alias("vertex_id")).distinct()
    return connected_components(collab.star_edges(shared), "hi", "lo", vertices=everyone)


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return comm.component_sizes(_components(spark, folder))


def component_count(spark: SparkSession, folder: str) -> DataFrame:
    return comm.component_count(_components(spark, folder))


def component_members(spark: SparkSession, folder: str) -> DataFrame:
    return comm.component_members(_components(spark, folder))


def largest_components(spark: SparkSession, folder: str) -> DataFrame:
    """The ten biggest collaboration communities."""
    return comm.largest_components(comm.component_sizes(_components(spark, folder)))


def component_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per community: size, repositories worked on, pushes and top repository."""
    pushes = _pushes(spark, folder)
    comps = connected_components(
        collab.star_edges(collab.shared_memberships(pushes)), "hi", "lo"
    ).persist()
    per_repo = (
        pushes.join(comps.withColumnRenamed("vertex_id", "user_id"), "user_id")
        .groupBy("component_id", "repo_name")
        .agg(F.count(F.lit(1)).alias("p"))
    )
    summary = per_repo.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("repos"),
        F.sum("p").alias("pushes"),
        F.min(F.struct((-F.col("p")).alias("neg"), F.col("repo_name")))["repo_name"].alias("top_repo"),
    )
    return comm.component_sizes(comps).join(summary, "component_id").select(
        "component_id", "size", "repos", "pushes", "top_repo"
    )


def contributor_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return _contributor_ranks(spark, folder).select(F.col("vertex_id").alias("user_id"), "rank")


def contributor_ranks_one_way(spark: SparkSession, folder: str) -> DataFrame:
    edges = collab.collaboration_edges(_pushes(spark, folder))
    return pagerank(edges).select(F.col("vertex_id").alias("user_id"), "rank")


def ranked_contributors(spark: SparkSession, folder: str) -> DataFrame:
    ranks = contributor_ranks(spark, folder)
    return with_global_position(ranks, leaderboard_order("rank", "user_id")).select(
        "position", "user_id", "rank"
    )


def top_contributors_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k highest contributor ranks with directory logins."""
    ranks = contributor_ranks(spark, folder)
    head = top_k(ranks, k, leaderboard_order("rank", "user_id"))
    named = lookups.logins_for_ids(head, _directory(spark, folder))
    return named.select(F.col("position").cast("int"), "user_id", "login", "rank")


def top_contributors_per_component(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    comps = _components(spark, folder)
    # Both tables have a row for each contributor: a merge join sends neither through the driver.
    ranks = contributor_ranks(spark, folder).hint("merge")
    joined = comps.withColumnRenamed("vertex_id", "user_id").join(ranks, "user_id")
    ranked = top_k_per_group(joined, "component_id", k, leaderboard_order("rank", "user_id"))
    return ranked.select(
        "component_id", F.col("position").cast("int"), "user_id", "rank"
    )


def repo_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    pushes = _pushes(spark, folder)
    comps = connected_components(collab.star_edges(collab.shared_memberships(pushes)), "hi", "lo")
    return recommend(collab.repo_members(pushes), comps, k).select(
        "user_id", F.col("position").cast("int"), "repo_name", "score"
    )


def learned_repo_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Repositories recommended by a model fitted on push counts across the
    whole archive."""
    return learned(_pushes(spark, folder), k)


def community_nodes(spark: SparkSession, folder: str) -> DataFrame:
    nodes = nodes_table(_components(spark, folder), _directory(spark, folder))
    out = scratch_path(spark, "community_export")
    edges = collab.collaboration_edges(_pushes(spark, folder))
    write_node_link(nodes, links_table(edges, nodes), out)
    documents = spark.read.schema(
        "component_id long, nodes array<struct<node:long,vertex_id:long,name:string,group:long>>"
    ).json(f"{out}/nodes")
    return documents.select("component_id", F.inline("nodes"))


def community_links(spark: SparkSession, folder: str) -> DataFrame:
    nodes = nodes_table(_components(spark, folder), _directory(spark, folder))
    return links_table(collab.collaboration_edges(_pushes(spark, folder)), nodes)


# Follower graph -------------------------------------------------------------


def read_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    return _follower_edges(spark, folder)


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return parse_user_lines(_table(spark, folder, "user_dump")).select(
        "file_name", "line_no", "user_id", "login", "attrs"
    )


def follower_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank(_follower_edges(spark, folder)).select(
        F.col("vertex_id").alias("user_id"), "rank"
    )


def follower_components(spark: SparkSession, folder: str) -> DataFrame:
    return connected_components(_follower_edges(spark, folder))


def follower_degree_stats(spark: SparkSession, folder: str) -> DataFrame:
    return comm.degree_stats(collab.edge_degrees(_follower_edges(spark, folder)))


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    edges = _follower_edges(spark, folder)
    incoming = edges.groupBy(F.col("dst").alias("user_id")).agg(
        F.sum("weight").alias("in_edges"),
        F.count(F.when(F.col("src") != F.col("dst"), F.lit(1))).alias("followers"),
    )
    outgoing = edges.groupBy(F.col("src").alias("user_id")).agg(F.sum("weight").alias("out_edges"))
    return incoming.join(outgoing, "user_id", "full").select(
        "user_id",
        F.coalesce("in_edges", F.lit(0)).cast("bigint").alias("in_edges"),
        F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_edges"),
        F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
    )


def follower_vertex_logins(spark: SparkSession, folder: str) -> DataFrame:
    ids = collab.edge_vertices(_follower_edges(spark, folder)).withColumnRenamed("vertex_id", "user_id")
    return lookups.logins_for_ids(ids, _directory(spark, folder))


def top_follower_profiles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    ranks = follower_ranks(spark, folder)
    users = parse_user_lines(_table(spark, folder, "user_dump"))
    profiles = ranks.join(users.select("user_id", "login", "attrs").distinct(), "user_id")
    return top_k(profiles, k, leaderboard_order("rank", "user_id", "login", "attrs")).select(
        F.col("position").cast("int"), "user_id", "login", "rank", "attrs"
    )


def follower_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.follower_rank_job(
        spark,
        _table(spark, folder, "follower_edges"),
        _table(spark, folder, "user_dump"),
        scratch_path(spark, "follower_rank_job"),
    )


def top_followed_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    published = follower_rank_job(spark, folder)
    return jobs.top_followed(published, k).select(
        F.col("position").cast("int"), "user_id", "login", "rank"
    )


def graph_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices, edges (with parallels), distinct pairs, components and the
    largest component of the collaboration and follower graphs."""
    shared = _kept(_shared(spark, folder))
    collab_edges = collab.edges_of_memberships(shared)
    collab_comps = connected_components(collab.star_edges(shared), "hi", "lo")
    follow = _follower_edges(spark, folder)
    follow_comps = connected_components(follow)

    def summary(name: str, edges: DataFrame, comps: DataFrame) -> DataFrame:
        e = edges.agg(
            F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("edges"),
            F.count(F.lit(1)).alias("pairs"),
        )
        sizes = comm.component_sizes(comps)
        c = sizes.agg(
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("vertices"),
            F.count(F.lit(1)).alias("components"),
            F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("largest"),
        )
        return _one_row_join(name, c, e)

    return summary("collaboration", collab_edges, collab_comps).unionByName(
        summary("follower", follow, follow_comps)
    )


def _one_row_join(name: str, c: DataFrame, e: DataFrame) -> DataFrame:
    """Combine two single-row aggregates by a constant key."""
    key = F.lit(1).alias("_k")
    return (
        c.select(key, "*")
        .join(e.select(key, "*"), "_k")
        .select(F.lit(name).alias("graph"), "vertices", "edges", "pairs", "components", "largest")
    )


# Requests -------------------------------------------------------------------


def request_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _request_ids(spark, folder)


def request_components(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.request_components(_request_ids(spark, folder), _components(spark, folder))


def request_cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    directory = _kept(_directory(spark, folder))
    requests = _table(spark, folder, "roster_requests")
    comps = _kept(_components(spark, folder))
    found = _kept(lookups.request_components(lookups.request_user_ids(requests, directory), comps))
    return lookups.cluster_members(found, comps, directory)


def community_roster_job(spark: SparkSession, folder: str) -> DataFrame:
    directory = _kept(_directory(spark, folder))
    comps = _kept(_components(spark, folder))
    requests = _table(spark, folder, "roster_requests")
    found = _kept(lookups.request_components(lookups.request_user_ids(requests, directory), comps))
    return lookups.community_roster(found, comps, directory)


def request_profiles(spark: SparkSession, folder: str) -> DataFrame:
    shared = _shared(spark, folder).persist()
    comps = connected_components(collab.star_edges(shared), "hi", "lo").persist()
    return lookups.request_profiles(
        _request_ids(spark, folder),
        comps,
        comm.component_sizes(comps),
        collab.collaboration_degrees(shared),
        collaboration_pagerank(shared),
        pagerank(_follower_edges(spark, folder)),
    )


# Raw lines, follow lists and published jobs ---------------------------------


def sanitize_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    clean, _ = jobs.sanitize_ingest_job(
        spark, _table(spark, folder, "archive_lines"), scratch_path(spark, "sanitize_ingest_job")
    )
    return clean.select(
        "file_name", "line_no", "event_id", "type", "user_id", "login", "repo_id", "repo_name", "created_at"
    )


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_lines(validate_lines(_table(spark, folder, "archive_lines")))


def follow_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return project_follows(_table(spark, folder, "follow_csv"))


def user_directory_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The archive directory upserted with newer entries from raw lines."""
    from repograph.sources.tables import upsert_by_key

    current = _directory(spark, folder).withColumn("source", F.lit("current"))
    clean = clean_events(validate_lines(_table(spark, folder, "archive_lines")))
    updates = agg.user_directory(clean).withColumn("source", F.lit("update"))
    return upsert_by_key(current, updates, ["user_id"])


def edge_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.edge_file_job(
        spark, f"{folder}/archive_events.parquet", scratch_path(spark, "edge_file_job")
    )


def vertex_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.vertex_file_job(
        spark, f"{folder}/archive_events.parquet", scratch_path(spark, "vertex_file_job")
    )


def repo_push_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.repo_push_map_job(
        spark, f"{folder}/archive_events.parquet", scratch_path(spark, "repo_push_map_job")
    )


def collaboration_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "collaboration_graph_job")
    jobs.edge_file_job(spark, f"{folder}/archive_events.parquet", f"{out}/edge_file")
    return jobs.collaboration_graph_job(spark, f"{out}/edge_file", out, _directory(spark, folder))


def events_to_communities_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.events_to_communities_job(
        spark, _table(spark, folder, "archive_lines"), scratch_path(spark, "events_to_communities_job")
    )


def incremental_components(spark: SparkSession, folder: str) -> DataFrame:
    """Communities maintained day by day as pushes arrive (by archive hour)."""
    from repograph.streaming.components import incremental_components as run

    return run(spark, _events(spark, folder), scratch_path(spark, "incremental_components"))


def component_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Number of communities and size of the largest after each day of the archive."""
    from repograph.streaming.components import component_growth as growth
    from repograph.streaming.components import incremental_components as run

    out = scratch_path(spark, "component_growth")
    run(spark, _events(spark, folder), out)
    return growth(spark, out)


def mutual_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Per follower-graph account: distinct accounts it follows, distinct
    followers, and how many of those follow it back (self-loops excluded)."""
    pairs = _follower_edges(spark, folder).filter(F.col("src") != F.col("dst")).select("src", "dst")
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = pairs.join(back, ["src", "dst"]).groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("mutual")
    )
    following = pairs.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("following"))
    followers = pairs.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    ids = collab.edge_vertices(_follower_edges(spark, folder)).withColumnRenamed("vertex_id", "user_id")
    return (
        ids.join(following, "user_id", "left")
        .join(followers, "user_id", "left")
        .join(mutual, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("following", F.lit(0)).alias("following"),
            F.coalesce("followers", F.lit(0)).alias("followers"),
            F.coalesce("mutual", F.lit(0)).alias("mutual"),
        )
    )


def repo_bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository id: the fewest pushers whose valid pushes cover at
    least half of the repository's pushes (pushers taken by push count
    descending, then id), with the total pushes and pushers.  Running sums
    are distributed, so the hot repository's pushers are not one task."""
    per_user = _pushes(spark, folder).groupBy("repo_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("user_id").asc()]
    covered = running_total_within_group(per_user, "repo_id", order, "n", "cum")
    totals = per_user.groupBy("repo_id").agg(F.sum("n").alias("pushes"), F.count(F.lit(1)).alias("pushers"))
    reached = covered.join(totals, "repo_id").filter(F.col("cum") * 2 >= F.col("pushes"))
    # Pushers are ordered by count descending, so the first one reaching half
    # is the one with the most pushes among those that reach it: its rank is
    # the number of pushers ranked at or before it.
    first = reached.groupBy("repo_id", "pushes", "pushers").agg(F.min("cum").alias("at"))
    rank = covered.join(first, "repo_id").filter(F.col("cum") <= F.col("at"))
    return (
        rank.groupBy("repo_id", "pushes", "pushers")
        .agg(F.count(F.lit(1)).alias("bus_factor"))
        .select("repo_id", "bus_factor", F.col("pushes").cast("bigint"), F.col("pushers").cast("bigint"))
    )


# Histories, suggestions and merged sources ------------------------------------


def contributor_retention(
    spark: SparkSession, folder: str, start: str = "2025-07-01T00:00:00Z", end: str = "2026-01-01T00:00:00Z", last_month: str = "2025-12-01"
) -> DataFrame:
    """How many of each month's new contributors push again in later months."""
    return agg.contributor_retention(events_between(_pushes(spark, folder), start, end), last_month)


def commit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct commit per repository and the push that brought it first."""
    return unpack_commits(_events(spark, folder))


def follow_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five accounts for each user to follow next."""
    return recommend_follows(_follower_edges(spark, folder))


def related_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """For each repository the five with the most similar set of pushers."""
    return related(_pushes(spark, folder))


def archive_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """One event table without repeats from the event archive and raw lines."""
    events = merges.archive_merge_job(
        spark, _events(spark, folder), _table(spark, folder, "archive_lines"), scratch_path(spark, "archive_merge_job")
    )
    return events.select("event_id", "type", "actor.*", "repo.*", "created_at", "source").toDF(*FLAT_EVENT_COLUMNS, "source")


def follow_graph_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """One follower graph from typed follow lists and the follower edge list."""
    tables = [_table(spark, folder, t) for t in ("follow_csv", "follower_edges", "archive_events", "user_dump")]
    return merges.follow_graph_merge_job(spark, *tables, scratch_path(spark, "follow_graph_merge_job"))


def community_site_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all tables that a community site reads, then serve both leaderboards and
    answer every request from them."""
    out = scratch_path(spark, "community_site_job")
    jobs.edge_file_job(spark, f"{folder}/archive_events.parquet", f"{out}/edge_file")
    jobs.collaboration_graph_job(spark, f"{out}/edge_file", out, _directory(spark, folder))
    jobs.follower_rank_job(spark, _table(spark, folder, "follower_edges"), _table(spark, folder, "user_dump"), out)
    publish_table(published.top_contributors(spark, out), f"{out}/top_contributors")
    publish_table(published.top_followed(spark, out), f"{out}/top_followed")
    return published.answer_requests(spark, out, _table(spark, folder, "roster_requests"))


# Groups, trends and paths -------------------------------------------------------


def dense_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Closely knit groups of collaborators within the connected communities."""
    return groups.dense_communities(collab.collaboration_edges(_pushes(spark, folder)))


def engaged_core(spark: SparkSession, folder: str) -> DataFrame:
    """How densely connected a group each contributor belongs to."""
    return groups.core_numbers(collab.collaboration_edges(_pushes(spark, folder)))


def learned_repo_recommendations_eval(spark: SparkSession, folder: str, split: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """Hits of learned and of popular recommendations among the pushes after ``split``."""
    return recommendation_hits(_pushes(spark, folder), split)


def trending_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's ten repositories with the greatest rise in stars."""
    return activity.trending_repositories(_events(spark, folder))


def activity_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each repository's push activity changed most."""
    return activity.activity_shifts(_events(spark, folder))


def contributor_paths(spark: SparkSession, folder: str) -> DataFrame:
    """What accounts do at a repository before they first push to it."""
    return activity.contributor_paths(_events(spark, folder))


def closed_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How far each contributor's collaborators also work with each other."""
    return structure.closed_triangles(_kept(_shared(spark, folder)))


def community_distances(spark: SparkSession, folder: str) -> DataFrame:
    """The estimated mean number of steps between two members of each community."""
    shared = _kept(_shared(spark, folder))
    return structure.community_distances(shared, connected_components(collab.star_edges(shared), "hi", "lo"))


def community_connectors(spark: SparkSession, folder: str) -> DataFrame:
    """The people without whom their community falls apart."""
    shared = _kept(_shared(spark, folder))
    return connectors.community_connectors(shared, _kept(connected_components(collab.star_edges(shared), "hi", "lo")))


def influence_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose followers turn up at the repositories they push to, after them."""
    return reach(_follower_edges(spark, folder), _events(spark, folder))


def activity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity of the whole archive, each organisation and each repository."""
    return monthly.activity_report_job(spark, _events(spark, folder), scratch_path(spark, "activity_report_job"))


def community_evolution_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's communities continue, merge, split, appear or dissolve."""
    return monthly.community_evolution_job(spark, _events(spark, folder), scratch_path(spark, "community_evolution_job"))


def graph_database_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and repositories with all relations as one property graph."""
    return graph_export.graph_database_job(
        spark, _events(spark, folder), _follower_edges(spark, folder), scratch_path(spark, "graph_database_job")
    )
