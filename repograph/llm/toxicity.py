"""Toxic text classifier on subword embeddings.

A text is the average of the vectors of its character n-grams, taken within
words and their borders, and a linear softmax layer classifies that average.
Vectors and layer are trained jointly, with numpy, on a bounded sample of
labelled documents.  A misspelt or inflected word that no training text holds
still shares most of its n-grams, and so its vector, with the known word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import crc32_of

SAMPLE_ROWS = 8_000
"""Labelled documents that the model is fitted on, at most."""
THRESHOLD = 0.3
"""Score from which a text counts as toxic."""
LENGTHS = (4, 5, 6)
BUCKETS = 1 << 20
WIDTH = 4
PASSES = 8
_WINDOW = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODE = np.arange(1, 257, dtype=np.uint32)
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]
_CODE[_SPACE] = 0
_CODE = (_CODE * np.uint32(0x9E3779B1)) ^ (_CODE * np.uint32(0x85EBCA6B) >> np.uint32(13))


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each between two spaces, and where each starts."""
    parts = [x.encode() for x in texts.cast(pa.string()).fill_null("").to_pylist()]
    lengths = np.array([len(p) + 1 for p in parts], dtype=np.int64)
    return np.frombuffer(b" " + b" ".join(parts) + b" ", dtype=np.uint8), np.cumsum(lengths) - lengths


def _ngrams(data: np.ndarray, lo: int, hi: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the positions from ``lo`` to ``hi`` where an n-gram
    starts that has white space at its borders only, and its buckets."""
    data = data[lo : hi + LENGTHS[-1]]
    code, space = _CODE[data], _SPACE[data]
    h, inner = code.copy(), np.zeros(len(data), dtype=bool)
    power = 1
    for n in range(2, LENGTHS[-1] + 1):
        power = power * 0x01000193 & 0xFFFFFFFF
        if len(data) < n:
            return
        h = h[: len(data) - n + 1] + code[n - 1 :] * np.uint32(power)
        if n > 2:
            inner = inner[: len(h)] | space[n - 2 : n - 2 + len(h)]
        else:
            inner = inner[: len(h)]
        if n in LENGTHS:
            at = np.flatnonzero(~inner[: hi - lo])
            x = h[at]
            x = (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield at + lo, (x ^ (x >> np.uint32(12))) & np.uint32(BUCKETS - 1)


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct buckets of each text, their shares of its n-grams, and starts."""
    ids, shares, sizes = [], [], []
    for text in texts:
        data, _ = _joined(pa.array([text]))
        buckets, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for lo in range(0, len(data), _WINDOW):
            for _, found in _ngrams(data, lo, min(lo + _WINDOW, len(data))):
                distinct, times = np.unique(found, return_counts=True)
                buckets.append(distinct)
                counts.append(times)
        bucket, where = np.unique(np.concatenate(buckets), return_inverse=True)
        n = np.bincount(where, np.concatenate(counts), len(bucket))
        ids.append(bucket)
        shares.append((n / max(1, n.sum())).astype(np.float32))
        sizes.append(len(bucket))
    return np.concatenate(ids), np.concatenate(shares), np.cumsum([0, *sizes])


def fit(texts: list[str], toxic: np.ndarray, passes: int = PASSES, seed: int = 7) -> dict:
    """Train vectors and softmax layer jointly; returns each bucket's
    contribution to the log-odds of class 1, and the bias.

    N-grams of a single sampled text say nothing about others and keep a zero
    vector.  Without rows, or with one class only, scores are the class share."""
    prior = (float(toxic.sum()) + 0.5) / (len(toxic) + 1)
    bias = float(np.log(prior / (1 - prior)))
    if len(set(toxic.tolist())) < 2:
        return {"weights": np.zeros(BUCKETS, dtype=np.float32), "bias": bias}
    ids, shares, starts = _bags(texts)
    common = np.bincount(ids, minlength=BUCKETS) > 1
    column = (np.cumsum(common) - 1).astype(np.int32)
    keep = common[ids]
    starts = np.concatenate([[0], np.cumsum(keep)])[starts]
    ids, shares = column[ids[keep]], shares[keep]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (int(common.sum()), WIDTH)).astype(np.float32)
    layer = rng.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
    offset = np.array([0, bias], dtype=np.float32)
    state = [np.full_like(x, 1e-6) for x in (vectors, layer, offset)]
    scale = np.float32(100)
    for p in range(passes):
        rate = 0.5 * (1 - p / passes)
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 128)):
            sizes = starts[rows + 1] - starts[rows]
            row = np.repeat(np.arange(len(rows)), sizes)
            at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts[rows], sizes)
            bucket, share = ids[at], shares[at] * scale
            mean = np.stack([np.bincount(row, vectors[bucket, k] * share, len(rows)) for k in range(WIDTH)], axis=1)
            logits = mean @ layer + offset
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), toxic[rows]] -= 1
            error /= len(rows)
            back = error @ layer.T
            used, where = np.unique(bucket, return_inverse=True)
            slope = np.stack([np.bincount(where, back[row, k] * share, len(used)) for k in range(WIDTH)], axis=1)
            for value, part, total, gradient in (
                (vectors, used, state[0], slope),
                (layer, slice(None), state[1], mean.T @ error),
                (offset, slice(None), state[2], error.sum(axis=0)),
            ):
                total[part] += gradient**2
                value[part] -= rate * 0.2 * gradient / np.sqrt(total[part])
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[common] = vectors @ (layer[:, 1] - layer[:, 0]) * scale
    return {"weights": weights, "bias": float(offset[1] - offset[0])}


def _fit_task(table: pa.Table) -> pa.Table:
    model = fit(table.column("text").to_pylist(), np.asarray(table.column("toxic")).astype(np.int64))
    return pa.table({"weights": pa.array([model["weights"].tobytes()], pa.binary()), "bias": [model["bias"]]})


def _scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    data, starts = _joined(texts)
    total, n = np.zeros(len(starts)), np.zeros(len(starts))
    for lo in range(0, len(data), _WINDOW):
        for at, bucket in _ngrams(data, lo, min(lo + _WINDOW, len(data))):
            sums = np.concatenate([[0.0], np.cumsum(weights[bucket], dtype=np.float64)])
            cuts = np.searchsorted(at, np.append(starts, len(data)))
            total += np.diff(sums[cuts])
            n += np.diff(cuts)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + bias, -700, 700)))


def _each_scored(model, then):
    """mapInArrow function: ``then`` of each part of a batch and its scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                yield then(batch, _scores(batch.column("text"), model.value["weights"], model.value["bias"]))

    return run


def _trained(documents: DataFrame, labels: DataFrame, held_out_rest: int, sample_rows: int):
    """The broadcast model, fitted in one task on a bounded sample."""
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter("toxic in (0, 1)")
    sample = known.filter(~_held_out(held_out_rest)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.join(F.broadcast(sample), "doc_id").select("text", "toxic")
    fitted = rows.groupBy().applyInArrow(_fit_task, "weights binary, bias double").first()
    weights = np.frombuffer(fitted["weights"], dtype=np.float32) if fitted else np.zeros(BUCKETS, np.float32)
    return docs.sparkSession.sparkContext.broadcast({"weights": weights, "bias": fitted["bias"] if fitted else 0.0})


def _held_out(rest: int) -> Column:
    return F.coalesce(crc32_of(F.col("doc_id")) % 4 == rest, F.lit(False))


def toxicity_scores(
    documents: DataFrame, labels: DataFrame, held_out_rest: int = 2, threshold: float = THRESHOLD, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Score every whole text of ``documents`` (``doc_id``, ``text``) for toxicity.

    The model learns from ``labels`` (``doc_id``, ``toxic``) of documents whose
    CRC-32 of doc_id as text has a remainder by 4 other than ``held_out_rest``; of
    these, at most ``sample_rows``, picked by a hash of the id.  Returns
    ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` up).

    Null, empty and very short texts score by the bias alone.  Null labels and
    labels without a document are ignored; without any, all score alike."""
    model = _trained(documents, labels, held_out_rest, sample_rows)
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def row(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.mapInArrow(_each_scored(model, row), "doc_id long, score double").select(
        "doc_id",
        _held_out(held_out_rest).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, all columns as they
    are.  Rows are filtered where they are read, without a shuffle."""
    model = _trained(documents, labels, 2, sample_rows)

    def clean(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return batch.filter(pa.array(scores < threshold))

    return documents.mapInArrow(_each_scored(model, clean), documents.schema)
