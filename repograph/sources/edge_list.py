"""Edge-list text: one ``src dst`` pair of 64-bit ids per line.

Reading follows the usual edge-list conventions: empty lines and lines that
start with ``#`` are skipped; other lines split on runs of spaces or tabs,
the first two fields are the ids and further fields are ignored.  A line with
one field or a non-integer id fails the whole job, so a damaged file never
produces a silently smaller graph.  Repeated lines are parallel edges and are
folded into ``weight``; self-loops are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"


def _strict_id(token: Column, line: Column) -> Column:
    value = token.try_cast("bigint")
    good = token.isNotNull() & token.rlike(_INTEGER) & value.isNotNull()
    return F.when(good, value).otherwise(
        F.raise_error(F.concat(F.lit("edge list: bad line: "), line)).cast("bigint")
    )


def parse_edge_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One ``(src, dst)`` row per edge line of a frame of text lines."""
    text = F.col(line)
    kept = lines.filter((text != "") & ~text.startswith("#"))
    fields = F.split(text, "[ \t]+")
    return kept.select(
        _strict_id(F.get(fields, 0), text).alias("src"),
        _strict_id(F.get(fields, 1), text).alias("dst"),
    )


def edges_from_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Weighted directed edges ``(src, dst, weight)``: one row per distinct
    pair, weight = number of lines giving it."""
    return (
        parse_edge_lines(lines, line)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read edge-list text files into weighted directed edges."""
    return edges_from_lines(spark.read.text(path), "value")


def write_edge_list(edges: DataFrame, path: str) -> None:
    """Write one ``src dst`` line per unit of weight, so that reading the
    folder back with ``read_edge_list`` gives the same weighted edges."""
    lines = edges.select(
        F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"),
        F.explode(F.sequence(F.lit(1), F.col("weight").cast("int"))).alias("_copy"),
    ).select("value")
    lines.write.mode("overwrite").text(path)
