"""Working sessions of accounts, kept current as events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repograph.functions import PUSH_EVENT
from repograph.sources.tables import KeyedTable
from repograph.streaming.archive import event_stream, run_batches

GAP_SECONDS = 7_200
"""A pause of this length or more ends a session."""
SEEN = "event_id long, batch int, day int"
STORED = "user_id long, started_at timestamp, ended_at timestamp, events long, pushes long, repo_ids array<long>"


def _day(column: str):
    return F.floor(F.unix_seconds(column) / 86_400).cast("int")


def _last_days(sessions: DataFrame) -> dict[int, int]:
    """For each day on which sessions start, the last day that one of them reaches."""
    days = sessions.groupBy(_day("started_at").alias("first")).agg(F.max(_day("ended_at")).alias("last"))
    return {row["first"]: row["last"] for row in days.collect()}


def _merged(pieces: DataFrame) -> DataFrame:
    """Join pieces of sessions that lie less than the gap apart.  ``old`` lists the starts of the
    stored sessions that went in, and ``changed`` tells whether a new event did."""
    user = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    so_far = F.max("ended_at").over(user.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("started_at") - F.unix_micros(so_far)
    opened = pieces.withColumn("opens", F.coalesce(pause >= GAP_SECONDS * 1_000_000, F.lit(True)).cast("int"))
    return opened.withColumn("session", F.sum("opens").over(user)).groupBy("user_id", "session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("pushes").alias("pushes"),
        F.array_distinct(F.flatten(F.collect_list("repo_ids"))).alias("repo_ids"),
        F.collect_list(F.when(~F.col("fresh"), F.col("started_at"))).alias("old"),
        F.max("fresh").alias("changed"),
    )


def stream_work_sessions(spark: SparkSession, landing: str, out: str, files_per_batch: int = 8) -> DataFrame:
    """Keep the table ``<out>/sessions`` current: an account's events, each less than two hours
    after the one before, form a session.  Returns ``(user_id, started_at, ended_at, events,
    pushes, repos)``.

    Late events count however late they are, and may join two stored sessions.  So there is no
    watermark: a batch reads the stored sessions around its events and replaces those that
    change.  Sessions lie in files by the day of their start, so a batch rewrites few days, and
    reads only those whose sessions come near the days of its events.
    Event ids are stored by day too, and a repeated event, which has an equal time, is looked
    for in its own day only.  Events within one hour always share a session and are summed first,
    so a busy account brings few rows.  A batch that is repeated after a stop starts from what the
    batches before it stored."""
    sessions = KeyedTable(spark, f"{out}/sessions", ["user_id", "started_at"], bucket=_day("started_at"))
    seen_path = f"{out}/seen"
    spark.createDataFrame([], SEEN).write.mode("append").partitionBy("batch", "day").parquet(seen_path)
    last_days: dict[int, int] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.dropDuplicates(["event_id"]).persist()
        days = {row["day"] for row in arrived.select("day").distinct().collect()}
        arrived.select("event_id", "day").repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{seen_path}/batch={batch_id}")
        seen = spark.read.schema(SEEN).parquet(seen_path).filter((F.col("batch") < batch_id) & F.col("day").isin(days))
        new = arrived.join(seen.select("day", "event_id"), ["day", "event_id"], "left_anti")
        hours = new.groupBy("user_id", F.floor(F.unix_seconds("created_at") / 3_600).alias("hour")).agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.coalesce(F.col("type") == PUSH_EVENT, F.lit(False))).alias("pushes"),
            F.collect_set("repo_id").alias("repo_ids"),
        )
        pieces = hours.drop("hour").withColumn("fresh", F.lit(True))
        if not last_days and (stored := sessions.read(before=batch_id)) is not None:
            last_days.update(_last_days(stored))
        near = sessions.read(before=batch_id, only=[first for first, last in last_days.items() if not days.isdisjoint(range(first - 1, last + 2))])
        if near is not None:
            pieces = pieces.unionByName(near.join(arrived.select("user_id").distinct(), "user_id", "left_semi").withColumn("fresh", F.lit(False)))
        changed = _merged(pieces).filter("changed").persist()
        removed = changed.select("user_id", F.explode("old").alias("started_at"))
        sessions.upsert(changed.drop("session", "old", "changed"), version=batch_id, removed=removed)
        last_days.update({first: max(last, last_days.get(first, last)) for first, last in _last_days(changed).items()})
        changed.unpersist()
        arrived.unpersist()

    # Chosen here, before the stream is cut into batches: a batch reads all columns it is given.
    rows = event_stream(spark, landing, files_per_batch).filter("actor.id is not null and created_at is not null").select(
        "event_id", F.col("actor.id").alias("user_id"), "created_at", "type", F.col("repo.id").alias("repo_id"), _day("created_at").alias("day")
    )
    run_batches(rows, handle, f"{out}/_checkpoint")
    current = sessions.read()
    current = spark.createDataFrame([], STORED) if current is None else current
    return current.select("user_id", "started_at", "ended_at", "events", "pushes", F.size("repo_ids").cast("long").alias("repos"))
