"""Streaming maintenance of the archive-derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from repograph.functions import latest_login_key, non_empty
from repograph.operators import contributions as agg
from repograph.operators.collaboration import DEFAULT_BLOCK_SIZE
from repograph.plans.jobs import event_date
from repograph.sources.archive import ARCHIVE_EVENT_SCHEMA, contributions, flatten_events
from repograph.sources.raw_lines import (
    CLEAN_SCHEMA,
    REJECTED_SCHEMA,
    clean_events,
    rejected_lines,
    validate_lines,
)
from repograph.sources.tables import KeyedTable

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)
"""Declared layout of landed raw archive line files."""


def event_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Archive event files landing in a folder, as a stream with the declared
    event schema."""
    return (
        spark.readStream.schema(ARCHIVE_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Raw archive line files landing in a folder, as a stream."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_batches(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_push_counts(spark: SparkSession, landing: str, out: str, files_per_batch: int = 8) -> DataFrame:
    """Keep push counts per (repository name, login) current.

    Counts live in the stream's checkpointed aggregation state; each batch
    upserts the changed keys into ``<out>/push_counts`` and rebuilds the
    login-to-count maps of the touched repositories in
    ``<out>/repo_contributor_map``.  Late rows count like any other.
    """
    counts_table = KeyedTable(spark, f"{out}/push_counts", ["repo_name", "login"])
    map_table = KeyedTable(spark, f"{out}/repo_contributor_map", ["repo_name"])
    counts = agg.push_counts(contributions(event_stream(spark, landing, files_per_batch)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("repo_name", "login", "pushes").persist()
        counts_table.upsert(changed, version=batch_id)
        current = counts_table.read()
        touched = current.join(changed.select("repo_name").distinct(), "repo_name", "left_semi")
        map_table.upsert(agg.repo_contributor_map(touched), version=batch_id)
        changed.unpersist()

    run_batches(counts, handle, f"{out}/_checkpoint", "update")
    return counts_table.read()


def stream_user_directory(spark: SparkSession, landing: str, out: str, files_per_batch: int = 8) -> DataFrame:
    """Keep the id-to-login directory current: the latest login per account
    by event time (a late row never overrides a later one), upserted into
    ``<out>/user_directory`` by ``user_id`` each batch."""
    table = KeyedTable(spark, f"{out}/user_directory", ["user_id"])
    flat = flatten_events(event_stream(spark, landing, files_per_batch))
    latest = (
        flat.filter(F.col("user_id").isNotNull() & non_empty(F.col("login")))
        .groupBy("user_id")
        .agg(F.max(latest_login_key(F.col("created_at"), F.col("login"))).alias("latest"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select("user_id", F.col("latest.login").alias("login")), version=batch_id)

    run_batches(latest, handle, f"{out}/_checkpoint", "update")
    return table.read()


def stream_sanitize(spark: SparkSession, landing: str, out: str, files_per_batch: int = 8) -> tuple[DataFrame, DataFrame]:
    """Validate landed raw line files; clean rows go to ``<out>/clean``
    partitioned by UTC event date, rejected lines with their reason to
    ``<out>/rejected``.  Each batch writes its own ``batch=<id>`` folders
    with overwrite, so a replayed batch replaces its earlier attempt.  Both tables
    may be empty, also before the first file lands."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = validate_lines(batch).persist()
        clean = clean_events(validated).withColumn("event_date", event_date())
        clean.write.mode("overwrite").partitionBy("event_date").parquet(f"{out}/clean/batch={batch_id}")
        rejected_lines(validated).write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")
        validated.unpersist()

    handle(spark.createDataFrame([], LINE_SCHEMA), -1)
    run_batches(line_stream(spark, landing, files_per_batch), handle, f"{out}/_checkpoint")
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(f"{out}/clean")
    return clean, spark.read.schema(REJECTED_SCHEMA).parquet(f"{out}/rejected")


def new_pairs(new: DataFrame, old: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs ``(src, dst)`` that new members of a repository form with its old
    members and with each other.  Both sides are dealt into blocks by their size,
    and each pair of blocks is joined apart, so that a hot repository spreads."""
    everyone = new.select("repo", "user_id", F.lit(True).alias("fresh")).unionAll(
        old.join(new.select("repo").distinct(), "repo", "left_semi").select("repo", "user_id", F.lit(False))
    )
    counts = everyone.groupBy("repo").agg(
        F.ceil(F.count_if("fresh") / block_size).cast("int").alias("n"), F.ceil(F.count("fresh") / block_size).cast("int").alias("m")
    )
    sized = everyone.join(counts, "repo")
    block = lambda blocks: F.pmod(F.xxhash64("user_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    arrived = sized.filter("fresh").select("repo", F.col("user_id").alias("a"), block("n").alias("i"), every("m").alias("j"))
    members = sized.select("repo", F.col("user_id").alias("b"), "fresh", block("m").alias("j"), every("n").alias("i"))
    once = ~F.col("fresh") | (F.col("a") < F.col("b"))
    return arrived.join(members, ["repo", "i", "j"]).filter(once).select(
        F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
    )


def stream_collaboration_edges(spark: SparkSession, landing: str, out: str, files_per_batch: int = 8) -> DataFrame:
    """Grow the collaboration edge table as pushes arrive.

    The stored state is the set of (repository name, user) memberships and
    the weighted edge table.  A batch's new memberships pair with the
    repository's earlier members and with each other; each such pair adds one
    to the pair's weight.  A repeated or later push by an existing member
    adds nothing.
    """
    members_table = KeyedTable(spark, f"{out}/memberships", ["repo", "user_id"])
    edges_table = KeyedTable(spark, f"{out}/edges", ["src", "dst"])
    pushes = contributions(event_stream(spark, landing, files_per_batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select(F.col("repo_name").alias("repo"), "user_id").distinct()
        old_members = members_table.read(before=batch_id)
        old_edges = edges_table.read(before=batch_id)
        if old_members is None:
            old_members = spark.createDataFrame([], "repo string, user_id long")
        new = seen.join(old_members, ["repo", "user_id"], "left_anti").persist()
        pairs = new_pairs(new, old_members)
        added = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
        if old_edges is None:
            old_edges = spark.createDataFrame([], "src long, dst long, weight long")
        weight = F.coalesce("weight", F.lit(0)) + F.col("w")
        edges_table.upsert(added.join(old_edges, ["src", "dst"], "left").select("src", "dst", weight.alias("weight")), version=batch_id)
        members_table.upsert(new, version=batch_id)
        new.unpersist()

    run_batches(pushes, handle, f"{out}/_checkpoint")
    edges = edges_table.read()
    if edges is None:
        return spark.createDataFrame([], "src long, dst long, weight long")
    return edges
