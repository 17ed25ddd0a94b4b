"""Sorts, leaderboards and top-k.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
bounded heap (``TakeOrderedAndProject``): no full sort and no shuffle of the
data, only k rows per partition reach the final merge.  Positions over a
whole table are computed without moving every row to one task (see
``with_global_position``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repograph.functions import rank_key


def leaderboard_order(rank: str = "rank", *ties: str) -> list[Column]:
    """Descending rank (rounded), then the tie-breaking columns ascending."""
    return [rank_key(F.col(rank)).desc(), *[F.col(t).asc() for t in ties]]


def top_k(df: DataFrame, k: int, order: list[Column], position: str = "position") -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``position`` column."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: str, k: int, order: list[Column], position: str = "position"
) -> DataFrame:
    """The first k rows of each group with a 1-based ``position``.

    Rows are first cut to each group's best k by a window rank; a huge group
    is sorted within its own partition only, and nothing beyond k survives.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= k)


def with_global_position(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` without a single-partition window.

    The rows are range-partitioned and sorted within partitions, then
    checkpointed so the partitioning is fixed; each row's position is the row
    count of earlier partitions (one small figure per partition) plus its
    offset inside its own partition.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    counts = sorted(
        (r["_part"], r["n"])
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    base = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offset_df), "_part")
        .withColumn(position, (F.col("_offset") + base + F.lit(1)).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )


def position_within_group(
    df: DataFrame, group: str, order: list[Column], position: str = "position"
) -> DataFrame:
    """Number rows 1..n inside each group in ``order`` without sorting any
    group inside a single window task.

    Rows get a global position in ``(group, order)`` order; a group's first
    global position is found with a grouped minimum, and the difference is
    the position inside the group.  A giant group is thus range-split over
    many tasks like any other data.
    """
    numbered = with_global_position(df, [F.col(group).asc(), *order], "_global")
    starts = numbered.groupBy(group).agg(F.min("_global").alias("_start"))
    return (
        numbered.join(starts, group)
        .withColumn(position, (F.col("_global") - F.col("_start") + F.lit(1)).cast("bigint"))
        .drop("_global", "_start")
    )


def running_total_within_group(
    df: DataFrame, group: str, order: list[Column], value: str, out: str = "running"
) -> DataFrame:
    """Running sum of ``value`` along ``order`` inside each group, without
    putting any group into a single window task.

    Rows are range-partitioned on ``(group, order)``, so a hot group spans
    several range partitions.  Each partition keeps its own running sum; the
    totals of earlier partitions (one figure per partition) make it global;
    and subtracting the global sum just before the group's first row turns
    it into the sum within the group.
    """
    spark = df.sparkSession
    keys = [F.col(group).asc(), *order]
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local", F.sum(value).over(within))
    totals = sorted(
        (r["_part"], r["t"] or 0) for r in tagged.groupBy("_part").agg(F.sum(value).alias("t")).collect()
    )
    offsets, running = [], 0
    for part, total in totals:
        offsets.append((part, running))
        running += total
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _before long")
    glob = local.join(F.broadcast(offset_df), "_part").withColumn(
        "_glob", F.col("_before") + F.col("_local")
    )
    starts = glob.groupBy(group).agg(
        F.min_by(F.col("_glob") - F.col(value), F.struct("_part", "_mono")).alias("_start")
    )
    return (
        glob.join(starts, group)
        .withColumn(out, F.col("_glob") - F.col("_start"))
        .drop("_part", "_mono", "_local", "_before", "_glob", "_start")
    )
