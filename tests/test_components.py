"""Connected components of graphs with one giant centre."""

import pytest
from pyspark.sql import functions as F

from repograph.operators.components import _large_star, _small_star, _with_minimum, connected_components
from repograph.operators.iteration import loop_shuffle_partitions


@pytest.fixture
def many_partitions(spark):
    """Sixteen shuffle partitions, left as they are, and only the broadcasts asked for."""
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def star(spark, leaves, centre):
    ids = spark.range(1, leaves + 1).select(F.col("id").alias("a"), F.lit(centre).cast("long").alias("b"))
    return ids.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))


@pytest.mark.parametrize("centre, key, other", [(0, "lo", "hi"), (10**9, "hi", "lo")])
def test_edges_of_a_giant_centre_spread(spark, many_partitions, centre, key, other):
    edges = star(spark, 20_000, centre)
    low = edges.groupBy(F.col("hi").alias(key)).agg(F.min("lo").alias("m"))
    found = _with_minimum(edges, low, key, other)
    placed = found.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("edges"), F.max("m"))
    sizes = [r.edges for r in placed.collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 2 * 20_000 / 16
    assert _small_star(_large_star(edges)).count() == 20_000


@pytest.mark.parametrize("centre", [0, 10**9])
def test_giant_star_with_tails(spark, centre):
    tails = [(10**6 + i, i + 1) for i in range(50)] + [(10**6 + i, 2 * 10**6 + i) for i in range(50)] + [(-5, -3), (-3, -4)]
    edges = star(spark, 5_000, centre).unionAll(spark.createDataFrame(tails, "hi long, lo long"))
    labels = connected_components(edges, "hi", "lo")
    sizes = {r.component_id: r["count"] for r in labels.groupBy("component_id").count().collect()}
    assert sizes == {min(centre, 1): 5_101, -5: 3}


def test_loops_keep_tables_off_the_driver(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    one, other = spark.range(10), spark.range(5)
    with loop_shuffle_partitions(spark, 2):
        joined = one.join(other, "id")
        joined.collect()
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get(key) == before


def test_labels_are_found_without_a_join(spark):
    labels = connected_components(star(spark, 100, 0), "hi", "lo")
    assert {tuple(r) for r in labels.collect()} == {(i, 0) for i in range(101)}
    assert "Join" not in labels._jdf.queryExecution().executedPlan().toString()
