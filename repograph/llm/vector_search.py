"""Exact top-k inner products over a bit-sliced index.

Vector components are quantised to whole numbers.  A block of rows keeps, for
each component, one bitmap per binary digit.  A query multiplies and adds these
bitmaps with carry-save adders, 64 rows to a machine word, which gives the
scores of all rows of the block as bitmaps again.  The best rows are then read
from the most significant bitmap downward; rows that tie at the boundary are
resolved by id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; short lists end in zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.asarray(lists.value_lengths()).astype(np.int64)
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = np.asarray(lists.flatten())
    return out


class BitSlicedIndex:
    """Bitmaps of one block of rows; row order decides ties."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.least = values.min(axis=0)
        raised = (values - self.least).astype(np.uint64)
        self.digits = [int(x).bit_length() for x in raised.max(axis=0)]
        words = -(-len(values) // 64)
        padded = np.zeros((words * 64, values.shape[1]), dtype=np.uint64)
        padded[: len(values)] = raised
        self.slices = [
            np.stack([self._packed(padded[:, d] >> np.uint64(b)) for b in range(n)]) if n else np.zeros((0, words), np.uint64)
            for d, n in enumerate(self.digits)
        ]
        self.everyone = self._packed(np.arange(words * 64) < len(values))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits((bits & 1).astype(np.uint8) if bits.dtype != bool else bits, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps, least significant first, of each row's score plus a constant.

        Digits of a negative factor's component are inverted, so that only
        non-negative terms are added."""
        terms: dict[int, list[np.ndarray]] = {}
        for q, slices in zip(query.tolist(), self.slices):
            if not len(slices) or not q:
                continue
            slices = ~slices if q < 0 else slices
            for shift in range(abs(q).bit_length()):
                if abs(q) >> shift & 1:
                    for b in range(len(slices)):
                        terms.setdefault(b + shift, []).append(slices[b])
        total, weight = [], 0
        while terms:
            at = terms.pop(weight, None)
            total.append(self._add(np.stack(at), terms.setdefault(weight + 1, [])) if at else np.zeros_like(self.everyone))
            if not terms.get(weight + 1, [0]):
                del terms[weight + 1]
            weight += 1
        return total

    @staticmethod
    def _add(x: np.ndarray, carries: list[np.ndarray]) -> np.ndarray:
        """Sum bitmaps of one weight into one; what carries goes to the next weight."""
        while len(x) > 1:
            k = max(1, len(x) // 3)
            a, b, c = x[:k], x[k : 2 * k], x[2 * k : 3 * k]
            half = a ^ b
            if len(c):
                carries.extend((a & b) | (half & c))
                x = np.concatenate([half ^ c, x[3 * k :]])
            else:
                carries.extend(a & b)
                x = half
        return x[0]

    def top(self, query: np.ndarray, k: int, without: np.ndarray) -> np.ndarray:
        """Rows of the ``k`` highest scores, earlier rows first among equals.
        ``without``: rows that take no part."""
        open_rows = self.everyone.copy()
        for row in without.tolist():
            open_rows[row // 64] &= ~np.uint64(1 << row % 64)
        chosen, left = np.zeros_like(open_rows), k
        for bitmap in reversed(self.scores(query)):
            with_bit = open_rows & bitmap
            n = int(np.bitwise_count(with_bit).sum())
            if n > left:
                open_rows = with_bit
            else:
                chosen |= with_bit
                open_rows &= ~bitmap
                left -= n
        rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        return np.concatenate([rows(chosen), rows(open_rows)[:left]])


def _search(k: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if index.num_rows and queries.num_rows:
            index = index.sort_by("vec_id")
            width = max(max(t.column("n").to_pylist()) for t in (index, queries))
            ids, wanted = np.asarray(index.column("vec_id")), np.asarray(queries.column("vec_id"))
            built = BitSlicedIndex(_matrix(index.column("x"), width))
            for q, vector in zip(wanted, _matrix(queries.column("x"), width)):
                own = np.arange(np.searchsorted(ids, q), np.searchsorted(ids, q, side="right"))
                rows = built.top(vector, k, own)
                out["query_id"].append(np.full(len(rows), q))
                out["vec_id"].append(ids[rows])
                out["score"].append(built.values[rows] @ vector)
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in out.items()})

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each
    query, searched exactly: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; each component x counts as
    floor(``scale`` * x).  A query is never its own result, ties go to the
    smaller vec_id, and a query with fewer than ``k`` candidates returns them
    all.  Rows without id, without vector, or with a null or non-finite component
    take no part.  Shorter vectors count as ending in zeros.  Repeated rows each
    count as candidates; of queries with equal ids, the greatest vector counts."""

    def quantised(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        whole = F.transform(x, lambda v: F.floor(v * scale))
        return df.filter(F.col("vec_id").isNotNull() & fine).select(
            F.col("vec_id").cast("long"), whole.alias("x"), F.size("embedding").alias("n")
        )

    rows, asked = quantised(vectors), quantised(queries).groupBy("vec_id").agg(F.max("x").alias("x"), F.max("n").alias("n"))
    row_blocks = rows.count() // BLOCK_ROWS + 1
    query_blocks = asked.count() // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, copied to every block of the other table."""
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own), copies)

    found = (
        dealt(rows, "r", row_blocks, "q", query_blocks)
        .groupBy("r", "q")
        .cogroup(dealt(asked, "q", query_blocks, "r", row_blocks).groupBy("r", "q"))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
