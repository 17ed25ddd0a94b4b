"""Support for iterative operators (PageRank, connected components).

Each round is computed once and cut from its lineage by a reliable
checkpoint into the session's checkpoint folder, so a lost executor never
replays earlier rounds.  When a state folder is given, rounds are also
written there as Parquet resume points: a job that stops (or loses its
driver) restarts from the last written round and reaches the same result.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repograph.session import checkpoint_dir


def state_of(folder: str | None, rows: DataFrame, **settings: float) -> str | None:
    """The part of a state folder that belongs to the input ``rows`` and the ``settings``.

    Its name comes from the number of rows, an order-free sum of their hashes and the
    settings, so state saved for another computation is never resumed."""
    if folder is None:
        return None
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    seen = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(total, F.lit(0)).alias("sum")).first()
    name = f"rows{seen['n']}-{int(seen['sum']) & 0xFFFFFFFFFFFFFFFF:016x}"
    return "-".join([f"{folder.rstrip('/')}/{name}", *[f"{key}{value}" for key, value in settings.items()]])


class RoundStore:
    """Durable round-by-round state of one iterative computation.

    Layout: ``<folder>/r<round>`` holds the state written after that round
    and ``<folder>/_rounds`` is an append-only table of finished rounds.  A
    round is listed only after its state is fully written, so a stop at any
    moment leaves either the previous or the new round as the resume point.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def _progress(self) -> str:
        return f"{self.folder}/_rounds"

    def _path(self, r: int) -> str:
        return f"{self.folder}/r{r:06d}"

    def last(self) -> tuple[int, DataFrame] | None:
        """The last finished round and its state, or None if none exists.

        An empty append creates the round log if it is missing (and adds
        nothing otherwise), so the log can always be read."""
        self.spark.createDataFrame([], "round int").write.mode("append").parquet(self._progress)
        progress = self.spark.read.parquet(self._progress)
        row = progress.agg(F.max("round").alias("round")).first()
        if row is None or row["round"] is None:
            return None
        r = int(row["round"])
        return r, self.spark.read.parquet(self._path(r))

    def save(self, r: int, state: DataFrame) -> DataFrame:
        """Write the state of round ``r`` and record it as finished."""
        state.write.mode("overwrite").parquet(self._path(r))
        self.spark.createDataFrame([(r,)], "round int").write.mode("append").parquet(
            self._progress
        )


class RoundRunner:
    """Materialises, counts and cuts the state of each round.

    Every round is computed once: the new state is cached, its pending count
    is gathered by an observed metric in the same job, and a reliable
    checkpoint then writes it from the cache.  Checkpointing every round keeps
    each round's plan a plain scan; a chain of cached rounds would carry the
    whole nested plan, whose planning cost grows with every round.  With a
    state folder, every ``save_every`` rounds (and the last one) are also
    written there as resume points.
    """

    def __init__(self, spark: SparkSession, state_folder: str | None, save_every: int = 5):
        self.spark = spark
        self.store = RoundStore(spark, state_folder) if state_folder else None
        self.every = max(1, save_every)
        checkpoint_dir(spark)

    def resume(self) -> tuple[int, DataFrame] | None:
        return self.store.last() if self.store is not None else None

    def step(
        self, r: int, state: DataFrame, pending: Column, save: bool | None = None
    ) -> tuple[DataFrame, int]:
        """Materialise round ``r``; return it, cut from its lineage, and the
        number of rows matching ``pending`` (the work left).  The round is
        saved as a resume point every ``save_every`` rounds unless ``save``
        says otherwise (a resumed state is never rewritten)."""
        metric = Observation(f"round-{uuid.uuid4().hex}")
        observed = state.observe(metric, F.count(F.when(pending, F.lit(1))).alias("pending")).persist()
        cut = observed.checkpoint(eager=True)
        left = int(metric.get["pending"])
        observed.unpersist()
        if save is None:
            save = r % self.every == 0
        if save and self.store is not None:
            self.store.save(r, cut)
        return cut, left

    def finish(self, r: int, state: DataFrame) -> DataFrame:
        """Make sure the final round is a resume point when a store is used."""
        if self.store is not None and r % self.every:
            self.store.save(r, state)
        return state


class RoundLimitExceeded(RuntimeError):
    """An iterative operator did not converge within its round limit."""


ROWS_PER_PARTITION = 200_000
"""Target rows per partition for the tables an iterative loop keeps."""


@contextmanager
def loop_shuffle_partitions(spark: SparkSession, parts: int):
    """Run a loop with its shuffles sized to ``parts`` partitions and restore
    the session settings afterwards.

    Joins are broadcast only where the loop asks for it.  A broadcast table passes through
    the driver, and one that Spark picks for its size would do so again in every round."""
    wanted = {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield parts
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def loop_partitions(rows: int) -> int:
    """Partitions for a loop's cached tables: about ``ROWS_PER_PARTITION`` rows
    each.  Every round runs one task per partition, so a small graph must not pay
    for hundreds of near-empty tasks per round, and partitions of a large one must
    not grow with it."""
    return max(1, -(-rows // ROWS_PER_PARTITION))
