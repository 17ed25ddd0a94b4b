"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its distinct word shingles.  ``MINIMA`` hash
minima sketch the set: their full values make the band keys that find
candidates, and only their low ``BITS`` bits are kept, packed, to estimate
similarity by counting equal groups of bits, corrected for chance equality.

Texts with equal sets are merged first.  Sketches that share a band and look
similar are joined into candidate groups, and inside each group every pair is
compared on its full sets, with matrix products.  No step emits all pairs: a
task returns only a spanning forest of the links it confirms, which leaves the
connected classes unchanged.  Buckets and groups of any size are cut into
blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.words import mix, shingle_hashes, word_hashes
from repograph.operators.components import connected_components
from repograph.session import stored

MINIMA = 128
BAND = 5
BITS = 4
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 2_000_000
_PER_WORD = 64 // BITS
_SEEDS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)

SKETCH = "doc_id long, n_shingles long, set_key long, signature binary, bands array<long>"


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, grouped by text and sorted in it, and their counts."""
    h, counts = shingle_hashes(*word_hashes(texts), size)
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.bincount(text[new], minlength=len(counts))


def _minima(h: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """(texts, MINIMA) smallest values of each hash function; all texts have shingles."""
    starts = np.cumsum(counts) - counts
    out = np.empty((len(counts), MINIMA), dtype=np.uint32)
    for at in range(0, len(counts), 64):
        lo, hi = starts[at], starts[at + 64] if at + 64 < len(counts) else len(h)
        for k, seed in enumerate(_SEEDS):
            values = ((h[lo:hi] * seed) >> np.uint64(32)).astype(np.uint32)
            out[at : at + 64, k] = np.minimum.reduceat(values, starts[at : at + 64] - lo)
    return out


def _packed(minima: np.ndarray) -> np.ndarray:
    low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(minima), minima.shape[1] // _PER_WORD, _PER_WORD)
    return np.bitwise_or.reduce(low << (np.arange(_PER_WORD, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def _sketcher(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bands = MINIMA // BAND
        salt = mix(np.arange(1, n_bands * BAND + 1, dtype=np.uint64)).reshape(n_bands, BAND) | np.uint64(1)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                h, counts = _sets(batch.column("text"), size)
                some = counts > 0
                minima = _minima(h, counts[some])
                starts = np.cumsum(counts[some]) - counts[some]
                key = np.zeros(len(counts), dtype=np.uint64)
                if some.any():
                    key[some] = mix(np.add.reduceat(mix(h), starts) + counts[some].astype(np.uint64))
                cut = minima[:, : n_bands * BAND].astype(np.uint64).reshape(-1, n_bands, BAND)
                bands = mix((cut * salt).sum(axis=2, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64))
                signature, rows = _packed(minima), iter(range(int(some.sum())))
                which = [next(rows) if x else None for x in some]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(counts, pa.int64()),
                        pa.array(key.view(np.int64)),
                        pa.array([None if i is None else signature[i].tobytes() for i in which], pa.binary()),
                        pa.array([None if i is None else bands[i].view(np.int64) for i in which], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "signature", "bands"],
                )

    return run


class _Forest:
    """Union-find over the rows of one block pair; keeps the links that joined."""

    def __init__(self, n: int):
        self.up = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def add(self, near: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Join rows ``left[i]`` and ``right[j]`` wherever ``near[i, j]``."""
        for i, row in zip(left, near):
            for j in right[row]:
                a, b = self.root(i), self.root(j)
                if a != b:
                    self.up[b] = a
                    self.links.append((i, j))
            if len(right) > 64 and row.any():
                for j in right[row]:
                    self.up[j] = self.root(i)


def _alike(signatures: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Whether the corrected estimate of similarity is ``least`` or more."""
    ones = np.uint64(sum(1 << (BITS * i) for i in range(_PER_WORD)))
    unequal = np.zeros((len(left), len(right)), dtype=np.int32)
    for w in range(signatures.shape[1]):
        x = signatures[left, w][:, None] ^ signatures[right, w][None, :]
        x |= x >> np.uint64(2)
        x |= x >> np.uint64(1)
        unequal += np.bitwise_count(x & ones)
    chance = 0.5**BITS
    return (1 - unequal / MINIMA - chance) / (1 - chance) >= least


def _overlap(h: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of each left set with each right set."""
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(h, kind="stable")
    h, text = h[order], text[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = h[1:] != h[:-1]
    shingle = np.cumsum(new) - 1
    shared = np.bincount(shingle)[shingle] > 1
    text, shingle = text[shared], shingle[shared]
    column = np.unique(shingle, return_inverse=True)[1]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    width = max(256, (1 << 24) // len(counts))
    for at in range(0, int(column.max(initial=-1)) + 1, width):
        lo, hi = np.searchsorted(column, (at, at + width))
        has = np.zeros((len(counts), min(width, int(column[-1]) + 1 - at)), dtype=np.float32)
        has[text[lo:hi], column[lo:hi] - at] = 1
        total += has[left] @ has[right].T
    return total


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole cells from rows that arrive sorted by ``cell``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = np.asarray(batch.column("cell"))
        cuts = np.flatnonzero(cell[1:] != cell[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(cell)]
        if held and held[-1].column("cell")[0].as_py() != int(cell[0]):
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        for lo, hi in zip(bounds, bounds[1:]):
            held.append(batch.slice(lo, hi - lo))
            if hi < len(cell):
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _linker(links_of):
    """mapInArrow function that returns the spanning links of each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: list[int] = []
        b: list[int] = []
        for cell in _cells(batches):
            ids, side = np.asarray(cell.column("id")), np.asarray(cell.column("side"))
            left, right = np.flatnonzero(side <= 0), np.flatnonzero(side != 0)
            if side[0] == -1:
                right = left
            if len(left) and len(right) and len(ids) > 1:
                for i, j in links_of(cell, left, right):
                    a.append(int(ids[i]))
                    b.append(int(ids[j]))
            if len(a) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["src", "dst"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["src", "dst"])

    return run


def _sketch_links(least: float):
    def links(cell: pa.Table, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        packed = np.frombuffer(b"".join(cell.column("signature").to_pylist()), dtype=np.uint64)
        packed = packed.reshape(cell.num_rows, -1)
        forest = _Forest(cell.num_rows)
        for at in range(0, len(left), 256):
            forest.add(_alike(packed, left[at : at + 256], right, least), left[at : at + 256], right)
        return forest.links

    return links


def _set_links(size: int, percent: int):
    def links(cell: pa.Table, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        text = cell.column("text")
        h, counts = _sets(text.chunk(0) if text.num_chunks else pa.array([], pa.string()), size)
        both = _overlap(h, counts, left, right)
        union = counts[left][:, None] + counts[right][None, :] - both
        forest = _Forest(cell.num_rows)
        forest.add(100 * both >= percent * union, left, right)
        return forest.links

    return links


def _in_cells(members: DataFrame, group: str, blocks: str) -> DataFrame:
    """Deal members of each group into blocks and every pair of blocks into a
    cell.  ``side`` tells the two blocks of a cell apart; -1: the same block."""
    other = F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)).alias("other")
    mine = F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    return (
        members.withColumn("mine", mine)
        .select("*", other)
        .withColumn("cell", F.xxhash64(group, F.least("mine", "other"), F.greatest("mine", "other")))
        .withColumn("side", F.when(F.col("mine") == F.col("other"), -1).otherwise((F.col("mine") > F.col("other")).cast("int")))
        .drop("mine", "other", blocks, group)
    )


def near_duplicate_classes(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Classes of near-duplicate documents.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Two documents are linked when their sets of distinct ``shingle``-word
    shingles share at least ``percent`` hundredths of their union.  Returns
    ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the smallest doc_id
    reachable over links, itself included) and ``kept`` (``doc_id`` is that
    smallest one).

    Texts with fewer words than a shingle count as one shingle.  Null, empty and
    blank texts have an empty set and are linked with nothing.  Rows with equal
    doc_id are one document, linked by each of its texts.  A row without doc_id can't
    name a class: it belongs to that of the documents with an equal set, or has a null
    ``component_id`` and is kept."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketcher(shingle), SKETCH), "sketches")
    same = sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"),
        F.min_by("signature", "doc_id").alias("signature"),
        F.min_by("bands", "doc_id").alias("bands"),
        F.max("n_shingles").alias("n_shingles"),
    )
    same = stored(same, "distinct-sets")

    in_band = same.select("id", F.explode("bands").alias("band"))
    buckets = (
        in_band.groupBy("band")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
        .filter("n > 1")
        .groupBy("n", "who")
        .agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    cells = _in_cells(in_band.join(buckets, "band"), "band", "blocks").join(same.select("id", "signature"), "id")
    spread = (percent / 100 * (1 - percent / 100) / MINIMA) ** 0.5
    looks = _linker(_sketch_links(percent / 100 - 5 * spread))
    sorted_cells = cells.select("cell", "id", "side", "signature").repartition("cell").sortWithinPartitions("cell")
    groups = connected_components(stored(sorted_cells.mapInArrow(looks, "src long, dst long"), "candidates"))

    member = groups.select(F.col("vertex_id").alias("id"), "component_id").join(same.select("id", "n_shingles"), "id")
    sizes = member.groupBy("component_id").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    cells = _in_cells(member.drop("n_shingles").join(sizes, "component_id"), "component_id", "blocks")
    texts = docs.withColumnRenamed("doc_id", "id").join(cells, "id")
    sorted_cells = texts.select("cell", "id", "side", "text").repartition("cell").sortWithinPartitions("cell")
    confirmed = sorted_cells.mapInArrow(_linker(_set_links(shingle, percent)), "src long, dst long")
    classes = connected_components(stored(confirmed, "links"))

    first = same.select("set_key", "id").join(
        classes.select(F.col("vertex_id").alias("id"), "component_id"), "id", "left"
    )
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(first, "set_key", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )
