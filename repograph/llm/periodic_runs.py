"""Repeating passages in texts, found by a dictionary of basic factors.

A run is a stretch of consecutive words that repeats with some period: words one
period apart are equal over at least two periods, and no neighbouring word
continues it.  Loops of generated text, pasted lines and long tables are runs.

For each power of two L, every position gets a number that tells which stretch of L
words starts there; two numbers of half the length make one.  Where the same stretch
starts again at a distance from L to 2L, that distance may be a period.  A stretch
that also starts at most L/2 words earlier continues an arithmetic progression of
occurrences.  At the first word of a run, the stretch there or the one a period later
begins such a progression, since the words before them differ.  So only pairs with a
beginning are looked at, a few for each position.  The numbers of all lengths then tell
how far a proposed period reaches, again by powers of two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORDS_AT_ONCE = 1 << 18
"""Words of several short texts that are searched together; longer texts go alone."""

SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _numbers(keys: np.ndarray) -> np.ndarray:
    """Number equal keys alike from 0; a key that occurs once gets -1."""
    _, numbers, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts > 1
    return np.where(again[numbers], (np.cumsum(again) - 1)[numbers], -1)


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """For L = 1, 2, 4, ... the number of the stretch of L words at each position, -1
    where it occurs nowhere else; up to the last L with a repeated stretch."""
    levels, size, n = [_numbers(words)], 1, len(words)
    while (levels[-1] >= 0).any():
        half = levels[-1]
        at = np.flatnonzero(half[: max(n - size, 0)] >= 0)
        at = at[half[at + size] >= 0]
        whole = np.full(n, -1, dtype=np.int64)
        whole[at] = _numbers(half[at] * n + half[at + size])
        levels.append(whole)
        size *= 2
    return levels[:-1]


def _spans(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [low, high), with the index of their range."""
    sizes = np.maximum(highs - lows, 0)
    which = np.repeat(np.arange(len(lows)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + lows[which]


def _proposals(level: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances in [size, 2 * size) at which a stretch recurs, of pairs
    of which one begins a progression of occurrences."""
    n = len(level)
    at = np.flatnonzero(level >= 0)
    at = at[np.argsort(level[at], kind="stable")]
    # Ranges of positions within one stretch never reach into the next.
    keys = level[at] * 4 * n + at
    begins = np.append(True, np.diff(keys) > size // 2)[: len(keys)]
    heads, head_keys = at[begins], keys[begins]
    which, later = _spans(np.searchsorted(keys, head_keys + size), np.searchsorted(keys, head_keys + 2 * size))
    behind, earlier = _spans(
        np.searchsorted(keys, head_keys - 2 * size, side="right"), np.searchsorted(keys, head_keys - size, side="right")
    )
    first = np.concatenate([heads[which], at[earlier]])
    return first, np.concatenate([at[later], heads[behind]]) - first


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words from positions ``a`` and from ``b`` on."""
    n, reach = len(levels[0]), np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + reach, b + reach
        inside = np.flatnonzero((x < n) & (y < n))
        number = levels[k][x[inside]]
        reach[inside[(number >= 0) & (number == levels[k][y[inside]])]] += 1 << k
    return reach


def runs_of(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs of at least ``least`` words."""
    levels, found = basic_factors(words), []
    for k, level in enumerate(levels):
        start, period = _proposals(level, 1 << k)
        first = (start == 0) | (words[start - 1] != words[start + period - 1])
        start, period = start[first], period[first]
        length = _common(levels, start, start + period) + period
        whole = length >= np.maximum(2 * period, least)
        found.append(np.stack([start[whole], length[whole], period[whole]]))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    start, length, period = np.concatenate(found, axis=1)
    # Multiples of a period give the same stretch again; its smallest period comes first.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _batches(counts: np.ndarray) -> Iterator[slice]:
    """Consecutive texts with together at most ``WORDS_AT_ONCE`` words, one at least."""
    ends, at = np.cumsum(counts), 0
    while at < len(counts):
        before = ends[at] - counts[at]
        stop = max(at + 1, int(np.searchsorted(ends, before + WORDS_AT_ONCE, side="right")))
        yield slice(at, stop)
        at = stop


def _find(least: int):
    def of_texts(ids: pa.Array, texts: pa.ListArray) -> pa.RecordBatch:
        words, counts = texts.flatten(), np.asarray(texts.value_lengths(), dtype=np.int64)
        codes = np.asarray(words.dictionary_encode().indices, dtype=np.int64)
        text = np.repeat(np.arange(len(counts)), counts)
        starts = np.cumsum(counts) - counts
        # A word counts as another one in each text, so that no run leaves its text.
        start, length, period = runs_of(codes * len(counts) + text, least)
        edge = np.zeros(len(codes) + 1, dtype=np.int64)
        np.add.at(edge, start + period, 1)
        np.add.at(edge, start + length, -1)
        kept = np.cumsum(edge[:-1]) == 0
        left = np.append(0, np.cumsum(np.bincount(text[kept], minlength=len(counts))))
        runs = np.append(0, np.cumsum(np.bincount(text[start], minlength=len(counts))))
        run = pa.StructArray.from_arrays([start - starts[text[start]], length, period], names=["start", "length", "period"])
        collapsed = pa.LargeListArray.from_arrays(left, words.filter(pa.array(kept)))
        columns = [
            ids,
            pa.array(counts),
            pa.ListArray.from_arrays(pa.array(runs, pa.int32()), run).cast(_RUNS),
            pc.binary_join(collapsed, pa.scalar(" ", words.type)).cast(pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for i in range(0, len(ids), 256):
                texts = pc.ascii_trim(batch.column("text").slice(i, 256).cast(pa.large_string()), " \t\n\v\f\r")
                lists = pc.split_pattern_regex(texts, SPACE)
                # An empty text splits into one empty word.
                lists = pc.if_else(pc.equal(texts, ""), pa.scalar([], lists.type), lists)
                for part in _batches(np.asarray(lists.value_lengths(), dtype=np.int64)):
                    size = part.stop - part.start
                    yield of_texts(ids.slice(i + part.start, size), lists.slice(part.start, size))

    return run


def periodic_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """All runs of at least ``least`` words in every text of ``documents`` (``doc_id``,
    ``text``): ``doc_id``, ``n_words``, ``runs`` (first word from 0, length and smallest
    period in words, by start, then period) and ``collapsed``, the text's words joined by
    single spaces without those that any run repeats after its first period.

    Words are separated by ASCII white space and compared exactly.  A null text counts as
    empty: no words, no runs, an empty ``collapsed``.  Rows are judged one by one, so null
    or repeated ids and repeated rows stay as they are.  A text is searched whole in one
    task; memory grows with its length, by about 8 bytes a word for each doubling of its
    longest repeated stretch."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_find(least), SCHEMA)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest run (of equals the first, then the
    one of smaller period; null without runs), its ``exponent_milli`` (periods it holds,
    in thousandths, rounded down) and SHA-256 digests of all runs, one ``start,length,period``
    a line, and of the collapsed text."""
    found = periodic_runs(documents)
    by_length = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"], r["length"]))
    longest = F.array_min(by_length)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
