"""Published result tables.

``publish_table`` overwrites a Parquet table with chosen columns; a rerun on
the same input writes the same rows.  ``KeyedTable`` is for results that are
updated in place (a new row replaces the stored row with the same key): an
update rewrites only the buckets that hold its keys, and a stopped update
leaves the previous version current.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def publish_table(
    df: DataFrame,
    path: str,
    columns: list[str] | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write chosen columns of ``df`` as a table at ``path``, replacing it."""
    out = df.select(*columns) if columns else df
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_result(
    spark: SparkSession, path: str, columns: list[str] | None = None, schema: str | None = None
) -> DataFrame:
    """Scan chosen columns of a published table.  A partitioned table that may hold
    no rows, and so no files, needs its ``schema``."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.select(*columns) if columns else df


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key has no update, plus every update row.
    Update keys must be unique."""
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


class KeyedTable:
    """A Parquet table at ``path`` updated by key.

    Rows lie in ``buckets`` by a hash of their key.  An update writes the buckets it
    touches to a folder ``v<n>`` of its own and lists them in the ``_versions`` log; all
    other buckets stay where an earlier version put them.  The log entry comes last, so
    readers never see a half-written update.  ``bucket`` may name another bucket number, computed
    from key columns, such as a day: then an update of recent rows leaves older files alone."""

    LOG = "version long, bucket int, schema string"

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = 64, bucket: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.buckets = 1 if bucket is not None else buckets
        self.bucket = (F.pmod(F.xxhash64(*keys), F.lit(buckets)) if bucket is None else bucket).cast("int")
        self._log_ready = False

    def _versions(self, before: int | None) -> DataFrame:
        """The log up to the last version below ``before``.  An empty append creates it
        if it is missing (and adds nothing otherwise), so it can always be read."""
        if not self._log_ready:
            self.spark.createDataFrame([], self.LOG).write.mode("append").parquet(f"{self.path}/_versions")
            self._log_ready = True
        log = self.spark.read.schema(self.LOG).parquet(f"{self.path}/_versions")
        return log if before is None else log.filter(F.col("version") < before)

    def version(self, before: int | None = None) -> int | None:
        """The current version, or the last one below ``before``."""
        return self._versions(before).agg(F.max("version")).first()[0]

    def read(self, before: int | None = None, only: list[int] | None = None) -> DataFrame | None:
        """The table, as it stood before a version if one is given; ``only`` some buckets
        of it if they are given.  None if nothing was stored."""
        latest = F.max(F.struct("version", "schema")).alias("at")
        found = self._versions(before).groupBy("bucket").agg(latest).select("bucket", "at.*").collect()
        if not found:
            return None
        schema = StructType.fromJson(json.loads(max((r.version, r.schema) for r in found)[1]))
        held: dict[int, list[int]] = {}
        for row in found:
            if only is None or row.bucket in only:
                held.setdefault(row.version, []).append(row.bucket)
        parts = [self.spark.createDataFrame([], schema)]
        for version, buckets in held.items():
            stored = self.spark.read.schema(StructType([*schema, StructField("_bucket", IntegerType())]))
            rows = stored.parquet(f"{self.path}/v{version:06d}").filter(F.col("_bucket").isin(buckets))
            parts.append(rows.select(schema.names))
        return reduce(DataFrame.unionAll, parts[1:] or parts)

    def upsert(self, updates: DataFrame, version: int | None = None, removed: DataFrame | None = None) -> int:
        """Replace rows by key with ``updates``, take out those with a key in ``removed``, and make
        that the current version.  A key in both is replaced.

        With an explicit ``version`` the update starts from the last version below it, so
        replaying the same numbered update (after a restart) stores the same rows again
        instead of applying them twice."""
        if version is None:
            last = self.version()
            version = 0 if last is None else last + 1
        updates = updates.persist()
        keys = updates.select(self.keys)
        try:
            gone = keys if removed is None else keys.unionByName(removed.select(self.keys))
            touched = [r[0] for r in gone.select(self.bucket).distinct().collect()]
            current = self.read(before=version, only=touched)
            if current is not None and removed is not None:
                current = current.join(removed.select(self.keys), self.keys, "left_anti")
            merged = updates if current is None else upsert_by_key(current, updates, self.keys)
            dealt = merged.withColumn("_bucket", self.bucket).repartition("_bucket")
            dealt.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.path}/v{version:06d}")
        finally:
            updates.unpersist()
        # The first version lists all buckets, so that an empty table has its columns.
        listed = touched if current is not None else sorted({*touched, *range(self.buckets)})
        log = self.spark.createDataFrame([(version, b, merged.schema.json()) for b in listed], self.LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")
        return version
