"""The event archive: one record per event, with nested actor and repository.

Two physical layouts are supported.  Parquet archive tables carry
``event_id, type, actor{id, login}, repo{id, name}, org, created_at,
file_hour, public, payload``; hourly JSON-lines files carry the raw archive
records and are read with a declared schema (see ``raw_lines`` for the strict,
line-by-line validating reader).  Both are flattened to the same columns, so
every operator downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from repograph.functions import valid_push

ACCOUNT = StructType([StructField("id", LongType()), StructField("login", StringType())])
REPOSITORY = StructType([StructField("id", LongType()), StructField("name", StringType())])

ARCHIVE_EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("type", StringType()),
        StructField("actor", ACCOUNT),
        StructField("repo", REPOSITORY),
        StructField("org", ACCOUNT),
        StructField("created_at", TimestampType()),
        StructField("file_hour", TimestampType(), False),
        StructField("public", BooleanType(), False),
        StructField("payload", StringType(), False),
    ]
)
"""Declared layout of an archive event table."""

JSON_EVENT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField("actor", ACCOUNT),
        StructField("repo", REPOSITORY),
        StructField("org", ACCOUNT),
        StructField("created_at", TimestampType()),
        StructField("public", BooleanType()),
    ]
)
"""Declared (narrow) schema for raw archive JSON files.  Declaring it avoids
a schema-inference pass over the whole archive and lets the JSON reader skip
the large ``payload`` documents."""

FLAT_EVENT_COLUMNS = [
    "event_id",
    "type",
    "user_id",
    "login",
    "repo_id",
    "repo_name",
    "created_at",
]
"""Flat event shape shared by every operator."""

CONTRIBUTION_COLUMNS = ["event_id", "user_id", "login", "repo_id", "repo_name", "created_at"]


def read_archive_json(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw JSON-lines archive files with the declared narrow schema,
    returning the archive table layout (``event_id`` parsed from ``id``)."""
    raw = spark.read.schema(JSON_EVENT_SCHEMA).option("mode", "PERMISSIVE").json(path)
    return raw.select(
        F.expr("try_cast(id AS BIGINT)").alias("event_id"),
        "type",
        "actor",
        "repo",
        "org",
        "created_at",
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Project archive events to the flat event shape (nested fields read
    individually, so the scan reads only those leaves)."""
    return events.select(
        F.col("event_id"),
        F.col("type"),
        F.col("actor.id").alias("user_id"),
        F.col("actor.login").alias("login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.col("created_at"),
    )


def push_filter(flat: DataFrame) -> Column:
    """The valid-push predicate over flat event columns."""
    return valid_push(
        flat["type"], flat["user_id"], flat["login"], flat["repo_id"], flat["repo_name"]
    )


def push_contributions(flat: DataFrame) -> DataFrame:
    """One contribution row per valid push of a flat event table.  Repeated
    archive rows stay repeated."""
    return flat.filter(push_filter(flat)).select(*CONTRIBUTION_COLUMNS)


def contributions(events: DataFrame) -> DataFrame:
    """Flatten archive events into one contribution row per valid push."""
    return push_contributions(flatten_events(events))


def events_between(df: DataFrame, start: str, end: str, column: str = "created_at") -> DataFrame:
    """Rows whose time lies in ``[start, end)``; rows without a time drop out.
    The range filter is pushed into the scan as min/max statistics checks."""
    c = F.col(column)
    return df.filter((c >= F.lit(start).cast("timestamp")) & (c < F.lit(end).cast("timestamp")))


def push_events(events: DataFrame, event_type: str = "PushEvent") -> DataFrame:
    """Events of one type, compared exactly (case-sensitive); null types
    drop out.  The filter is pushed into the scan."""
    return events.filter(F.col("type") == F.lit(event_type))


def drop_missing_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key columns are all present; string keys must also be
    non-empty.  Id 0 is a valid key."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for k in keys:
        c = F.col(k)
        cond = cond & c.isNotNull()
        if types.get(k) == "string":
            cond = cond & (c != F.lit(""))
    return df.filter(cond)
