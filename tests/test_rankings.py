"""Distributed positions and running totals against plain Python."""

import random

from pyspark.sql import functions as F

from repograph.operators.rankings import (
    position_within_group,
    running_total_within_group,
    with_global_position,
)


def _rows():
    rng = random.Random(5)
    # One hot group holding most rows, so it spans several range partitions.
    rows = [(0, i, rng.randint(1, 9)) for i in range(300)]
    rows += [(g, i, rng.randint(1, 9)) for g in range(1, 40) for i in range(rng.randint(1, 6))]
    return rows


def test_positions_and_running_totals(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, id long, v long").repartition(5)
    order = [F.col("v").desc(), F.col("id").asc()]

    expected_pos, expected_cum = {}, {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        total = 0
        for pos, (_, i, v) in enumerate(members, start=1):
            total += v
            expected_pos[(g, i)] = pos
            expected_cum[(g, i)] = total

    got_pos = {(r["g"], r["id"]): r["position"] for r in position_within_group(df, "g", order).collect()}
    assert got_pos == expected_pos
    got_cum = {(r["g"], r["id"]): r["running"] for r in running_total_within_group(df, "g", order, "v").collect()}
    assert got_cum == expected_cum

    flat = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    numbered = with_global_position(df, [F.col("v").desc(), F.col("g").asc(), F.col("id").asc()])
    got = {(r["g"], r["id"]): r["position"] for r in numbered.collect()}
    assert got == {(g, i): p for p, (g, i, _) in enumerate(flat, start=1)}
