"""Keyed tables: an update writes only the buckets that hold its keys."""

import os

from repograph.sources.tables import KeyedTable
from tests.helpers import rows_of


def buckets_of(path, version):
    return [name for name in os.listdir(f"{path}/v{version:06d}") if name.startswith("_bucket=")]


def test_an_update_rewrites_only_its_buckets(spark, tmp_path):
    path = str(tmp_path / "t")
    table = KeyedTable(spark, path, ["k", "j"], buckets=16)
    rows = {(k, str(k)): 0 for k in range(400)}
    frame = lambda d: spark.createDataFrame([(*key, v) for key, v in d.items()], "k long, j string, v long")
    assert table.read() is None
    table.upsert(frame(rows))
    assert len(buckets_of(path, 0)) == 16
    for version, key in enumerate([(7, "7"), (8, "8"), (1000, "new"), (7, "7")], 1):
        rows[key] = version
        assert table.upsert(frame({key: version})) == version
        assert len(buckets_of(path, version)) == 1
        assert rows_of(table.read(), "k", "j", "v") == sorted((*key, v) for key, v in rows.items())
    table.upsert(frame({(7, "7"): 4}), version=4)
    assert rows_of(table.read(), "k", "j", "v") == sorted((*key, v) for key, v in rows.items())
    assert {r.v for r in table.read(before=3).filter("k = 8 or k = 1000").collect()} == {2}


def test_empty_tables_keep_their_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    nothing = spark.createDataFrame([], "k long, v map<string,long>")
    table.upsert(nothing)
    table.upsert(nothing)
    assert table.read().schema == nothing.schema and table.read().count() == 0
    table.upsert(spark.createDataFrame([(1, {"a": 2})], nothing.schema))
    assert [r.asDict() for r in table.read().collect()] == [{"k": 1, "v": {"a": 2}}]
