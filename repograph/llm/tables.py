"""Helpers for intermediate tables: distributed numbering and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SLICE = 50_000
"""Rows of one group numbered by one task in ``numbered``."""


def numbered(df: DataFrame, group: str, order: str, as_name: str) -> DataFrame:
    """Add gapless positions from 0 within each ``group``, however large.

    Rows of a group are dealt into slices by a hash of ``order``; counts per
    slice give each slice its first position, and only one slice is ever sorted
    in a task.  Positions follow slice and ``order``, so they repeat on a rerun."""
    slices = df.count() // ROWS_PER_SLICE + 1
    parts = df.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(slices)))
    before = F.sum("_n").over(_window(group, "_slice")) - F.col("_n")
    starts = parts.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n")).withColumn("_start", before)
    place = F.row_number().over(_window([group, "_slice"], order)) - 1
    return (
        parts.withColumn("_place", place)
        .join(starts.drop("_n"), [group, "_slice"])
        .withColumn(as_name, (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_slice", "_place", "_start")
    )


def _window(group, order):
    from pyspark.sql import Window

    return Window.partitionBy(group).orderBy(order)


def crc32_of(column: Column) -> Column:
    """CRC-32 of a value's text form."""
    return F.crc32(column.cast("string").cast("binary"))


BROADCAST_ROWS = 200_000
"""Rows of a narrow table that may be sent to every worker."""


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast after counting ``df``; larger tables join by shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
