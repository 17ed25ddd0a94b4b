"""Hard negatives for contrastive training, by exact search in packed R-trees.

For an anchor, a hard negative is a vector of another label that scores nearly as high
as one of the anchor's best vectors of its own label (its positives).

The vectors are sorted by label and first component and cut into trees of some thousand
rows.  Each tree is packed by sort-tile-recursive order: rows are sorted by one component and
cut into slabs, each slab by the next component, and so on, until a tile fills a leaf.
Every node has a bounding box, which gives an interval for the inner product of an
anchor with all rows inside.  Boxes are opened from the highest possible score downward; a box
outside all score windows, or strictly below the k-th best score so far, stays closed.

The trees are built once and stored.  Anchors are sent to them in blocks of bounded size."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repograph.session import stored

TREE_ROWS = 8_192
LEAF_ROWS = 64
FAN_OUT = 8
ANCHORS_AT_ONCE = 16_384
"""Anchors that are sent to all workers at a time."""
LEAST, MOST = -(2**63), 2**63 - 1
"""Scores that bound an open window."""


def _packed(values: np.ndarray, rows: np.ndarray, dims: list[int]) -> np.ndarray:
    """Sort-tile-recursive order of ``rows`` by the components ``dims``."""
    if len(rows) <= LEAF_ROWS or not dims:
        return rows
    rows = rows[np.argsort(values[rows, dims[0]], kind="stable")]
    leaves = -(-len(rows) // LEAF_ROWS)
    size = -(-leaves // int(np.ceil(leaves ** (1 / len(dims)) - 1e-9))) * LEAF_ROWS
    return np.concatenate([_packed(values, rows[at : at + size], dims[1:]) for at in range(0, len(rows), size)])


class PackedTree:
    """An R-tree over rows in packed order: each leaf holds the next ``LEAF_ROWS`` rows,
    each inner node the next ``FAN_OUT`` nodes of the level below.  Nodes are numbered
    from the leaves up; the last one is the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        rows = np.column_stack([labels, values])
        lower, upper, group, self.children = [rows], [rows], LEAF_ROWS, []
        first = 0
        while len(lower) == 1 or len(lower[-1]) > 1:
            starts = np.arange(0, len(lower[-1]), group)
            if len(lower) > 1:
                ends = np.append(starts[1:], len(lower[-1]))
                self.children += [(first + a, first + b) for a, b in zip(starts.tolist(), ends.tolist())]
                first += len(lower[-1])
            lower.append(np.minimum.reduceat(lower[-1], starts))
            upper.append(np.maximum.reduceat(upper[-1], starts))
            group = FAN_OUT
        self.leaves = len(lower[1])
        lower, upper = np.concatenate(lower[1:]), np.concatenate(upper[1:])
        self.least_label, self.greatest_label = lower[:, 0], upper[:, 0]
        self.lower, self.upper = lower[:, 1:], upper[:, 1:]

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that a row of each box can have."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        return self.lower @ up + self.upper @ down, self.upper @ up + self.lower @ down

    def search(self, anchor: int, label: int, query: np.ndarray, same: bool, windows: list[BestScores]) -> None:
        """Offer each of ``windows`` the rows that may enter it, of the ``same`` label as
        the anchor or of all others."""
        low, high = self.intervals(query)
        if same:
            fits = (self.least_label <= label) & (label <= self.greatest_label)
        else:
            fits = (self.least_label != label) | (self.greatest_label != label)
        root = len(low) - 1
        queue = [(-high[root], root)]
        while queue:
            node = heapq.heappop(queue)[1]
            useful = [w for w in windows if w.needed <= high[node] and low[node] <= w.most] if fits[node] else []
            if not useful:
                continue
            if node >= self.leaves:
                for child in range(*self.children[node - self.leaves]):
                    heapq.heappush(queue, (-high[child], child))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores = self.values[rows] @ query
            allowed = ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)
            for window in useful:
                inside = np.flatnonzero(allowed & (scores >= window.needed) & (scores <= window.most))
                if len(inside):
                    window.offer(scores[inside].tolist(), self.ids[rows][inside].tolist())


class BestScores:
    """The ``k`` highest scores of a window, of equals those of smaller ids; ``needed`` is the
    least score that can still enter."""

    def __init__(self, k: int, least: int, most: int):
        self.k, self.needed, self.most, self.best = k, least, most, []

    def offer(self, scores: list[int], ids: list[int]) -> None:
        self.best = sorted(self.best + [(-int(score), i) for score, i in zip(scores, ids)])[: self.k]
        if len(self.best) == self.k:
            self.needed = -self.best[-1][0]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each tree: its rows in packed order."""
    for batch in batches:
        for at in range(0, batch.num_rows, TREE_ROWS):
            part = batch.slice(at, TREE_ROWS)
            values = np.asarray(part.column("x").flatten()).reshape(part.num_rows, -1)
            order = _packed(values, np.arange(len(values)), np.argsort(-np.ptp(values, axis=0), kind="stable").tolist())
            ids, labels = (np.asarray(part.column(name))[order] for name in ("vec_id", "label"))
            columns = [pa.array([x], pa.list_(pa.int64())) for x in (ids, labels, values[order].ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["ids", "labels", "x"])


def _search(shared, same: bool, k: int):
    """Search all trees of a partition for every anchor; scores found in one tree keep
    boxes of the next ones closed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(*anchor, {key: BestScores(k, *ends) for key, *ends in windows}) for *anchor, windows in shared.value]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, x = (np.asarray(batch.column(name)[row].values) for name in ("ids", "labels", "x"))
                tree = PackedTree(ids, labels, x.reshape(len(ids), -1))
                for anchor, label, vector, windows in asked:
                    tree.search(anchor, label, vector, same, list(windows.values()))
        found = [(a, key, i, -s) for a, _, _, windows in asked for key, window in windows.items() for s, i in window.best]
        columns = [pa.array(column, pa.int64()) for column in (zip(*found) if found else [[]] * 4)]
        yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "key", "vec_id", "score"])

    return run


def _best(trees: DataFrame, asked: list[tuple], same: bool, k: int, name: str) -> DataFrame:
    """The ``k`` best rows of each window of each anchor, over all trees, with their rank."""
    shared = trees.sparkSession.sparkContext.broadcast(asked)
    found = trees.mapInArrow(_search(shared, same, k), "anchor_id long, key long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), name)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each of ``anchors`` and each of its ``positives`` best vectors of the same label,
    the ``k`` best vectors of other labels that score at least ``percent`` of the positive
    and no more than it: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Both tables have ``vec_id``, ``label`` and ``embedding``.  A score is the inner product of
    components floor(``scale`` * x); it must fit 64 bits.  Equal scores go by the smaller id.
    Fewer rows come back where fewer exist; a positive without a negative has none.

    Rows without id, label or vector, or with a null or non-finite component, take no part.
    Shorter vectors count as ending in zeros.  Rows that share the anchor's id are never its
    positives or negatives; other repeated rows each count.  Of anchors with equal ids, the
    one with the greatest label, then vector, counts."""
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = lambda df: df.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
    width = max(t.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0] for t in (usable(vectors), usable(anchors)))
    whole = F.concat(F.transform(x, lambda v: F.floor(v * scale)), F.array_repeat(F.lit(0).cast("long"), F.lit(max(width, 1)) - F.size(x)))
    quantised = lambda df: usable(df).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("x"))

    rows = quantised(vectors)
    order = ["label", F.col("x")[0], "vec_id"]
    dealt = rows.repartitionByRange(rows.count() // TREE_ROWS + 1, *order).sortWithinPartitions(*order)
    trees = stored(dealt.mapInArrow(_build, "ids array<long>, labels array<long>, x array<long>"), "vector-trees")

    asked = quantised(anchors).groupBy("vec_id").agg(F.max(F.struct("label", "x")).alias("a")).select("vec_id", "a.*")
    asked = stored(asked, "anchors")
    parts = asked.count() // ANCHORS_AT_ONCE + 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    results = []
    for at in range(parts):
        block = [(r[0], r[1], np.array(r[2], dtype=np.int64)) for r in asked.filter(part == at).collect()]
        near = _best(trees, [(*anchor, [(0, LEAST, MOST)]) for anchor in block], True, positives, "positives")
        windows: dict[int, list[tuple[int, int, int]]] = {}
        for anchor, score in near.select("anchor_id", "score").distinct().collect():
            windows.setdefault(anchor, []).append((score, -(-percent * score // 100), score))
        block = [(*anchor, windows[anchor[0]]) for anchor in block if anchor[0] in windows]
        # Positives of equal score share one window, whose key is that score.
        hard = _best(trees, block, False, k, "negatives")
        pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("key"))
        results.append(pairs.join(hard, ["anchor_id", "key"]))
    return reduce(DataFrame.unionAll, results).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("key").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
