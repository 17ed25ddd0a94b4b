"""Follow lists as headed CSV: ``f_login`` follows ``u_login``.

Columns are read as text and selected by name, since column order and extra
columns vary between files.  Values are kept exactly as stored: surrounding
spaces and letter case make different logins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repograph.functions import non_empty

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_follow_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed follow CSV files as string columns ``f_login, u_login``."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return raw.select(F.col("f_login").cast("string"), F.col("u_login").cast("string"))


def write_follow_csv(rows: DataFrame, path: str) -> None:
    """Write follow rows as headed CSV that ``read_follow_csv`` reads back
    unchanged: spaces are preserved, empty strings quoted, nulls left empty."""
    (
        rows.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def follow_pairs(raw: DataFrame) -> DataFrame:
    """Follower and followed login pairs; rows with a missing or empty login
    on either side are dropped, repeats and self-follows kept."""
    return raw.filter(non_empty(F.col("f_login")) & non_empty(F.col("u_login"))).select(
        F.col("f_login").alias("login"), F.col("u_login").alias("followed_login")
    )


def following_lists(pairs: DataFrame) -> DataFrame:
    """Per login, the distinct accounts it follows, ascending."""
    distinct = pairs.select("login", "followed_login").distinct()
    return distinct.groupBy("login").agg(
        F.sort_array(F.collect_list("followed_login")).alias("following")
    )
