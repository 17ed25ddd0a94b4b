"""Community (component) summaries and degree statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.operators.rankings import top_k


def component_sizes(components: DataFrame) -> DataFrame:
    """Members per component."""
    return components.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))


def component_count(components: DataFrame) -> DataFrame:
    """Number of components, one row (0 for an empty graph)."""
    return components.agg(F.count_distinct("component_id").alias("n_components"))


def component_members(components: DataFrame) -> DataFrame:
    """Member ids per component, ascending; the first equals the component
    id.  This is an output format: the primary table stays ``components``,
    which lookups join against, so no query depends on one huge array."""
    return components.groupBy("component_id").agg(
        F.sort_array(F.collect_list("vertex_id")).alias("members")
    )


def largest_components(sizes: DataFrame, k: int = 10) -> DataFrame:
    """The k biggest components (size descending, then id), positions 1..k."""
    return top_k(sizes, k, [F.col("size").desc(), F.col("component_id").asc()]).select(
        "position", "component_id", "size"
    )


def degree_stats(degrees: DataFrame) -> DataFrame:
    """Vertex count, mean, population standard deviation, min and max of a
    degree column; all but ``n`` are null for an empty graph."""
    return degrees.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("degree").alias("mean"),
        F.stddev_pop("degree").alias("stdev"),
        F.min("degree").cast("bigint").alias("min"),
        F.max("degree").cast("bigint").alias("max"),
    )


def degree_quantiles(degrees: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate degree quantiles (Greenwald-Khanna summaries merged across
    partitions); rank error at most ``n / accuracy``."""
    spark = degrees.sparkSession
    row = degrees.agg(
        F.percentile_approx("degree", list(qs), accuracy).alias("d")
    )
    exploded = row.select(
        F.posexplode(F.coalesce(F.col("d"), F.array().cast("array<bigint>"))).alias("i", "degree")
    )
    q_df = spark.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "i int, q double")
    return exploded.join(F.broadcast(q_df), "i").select("q", F.col("degree").cast("bigint"))
