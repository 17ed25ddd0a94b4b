"""The vertex file: one line per pushing user with its repository ids.

Layout: the user id, a tab, then the ascending repository ids joined by a
comma and a space.  Reading the folder back gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_vertex_file(user_repos: DataFrame, path: str) -> None:
    """Write ``(user_id, repo_ids)`` rows as vertex-file text."""
    lines = user_repos.select(
        F.concat(
            F.col("user_id").cast("string"),
            F.lit("\t"),
            F.array_join(F.transform("repo_ids", lambda x: x.cast("string")), ", "),
        ).alias("value")
    )
    lines.write.mode("overwrite").text(path)


def read_vertex_file(spark: SparkSession, path: str) -> DataFrame:
    """Read vertex-file text back into ``(user_id, repo_ids)``."""
    parts = F.split(F.col("value"), "\t", 2)
    ids = F.split(F.get(parts, 1), ", ")
    return spark.read.text(path).select(
        F.get(parts, 0).cast("bigint").alias("user_id"),
        F.transform(ids, lambda x: x.cast("bigint")).alias("repo_ids"),
    )
