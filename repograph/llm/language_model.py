"""Corpus language model in a log-frequency Bloom filter.

A text is scored by a smoothed bigram model learnt from the corpus.  Every bigram seen
``LEAST`` times is kept, at any corpus size, in a Bloom filter that also holds how often it
was seen: a bigram of level j, seen 2^(j-1) times or more, is entered together with each
level from 1 to j.  Probing for level 1, 2, ... until one is missing gives the level back.

For a context h and a word w, with q the least count of their level,

    P(w | h) = (1 - BACK_OFF) * q / c(h)   if the bigram is in the filter
    P(w | h) = BACK_OFF * P(w)             otherwise

``P(w)`` is the add-0.1 estimate from exact word counts.  ``c(h)`` is the exact count of a frequent
context, and the most that its level allows for a rare one, which is in the filter too.  So a
known bigram never gets more than its share of its context, and at least a quarter of it.  In
about 1 of 800 cases the filter takes an unknown bigram for a known one, or a level for the next.

The filter is cut into buckets of bounded size, by bigrams for frequent contexts and by
context for rare ones, so that a bigram and its context lie together and no context
overfills a bucket.  Workers get as many buckets at a time as fit ``SEGMENT_BYTES`` and score the
tokens that belong there; the corpus is read once for each such segment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import crc32_of
from repograph.llm.words import mix, word_hashes
from repograph.session import stored

LEAST = 2
"""Occurrences from which a bigram is kept."""
BACK_OFF = 0.4
"""Probability that a context leaves to words that did not follow it."""
FREQUENT_SHARE = 2.0**-20
"""Words of at least this share of the training tokens are known exactly to all workers;
there are at most 2^20 of them.  Counts of other words come by a join."""
BUCKET_TOKENS = 1 << 21
"""Training tokens whose bigrams share a bucket, on average."""
SEGMENT_BYTES = 64 << 20
"""Bytes of the filter that workers hold at a time."""
BITS, PROBES = 14, 10
"""Bits of the filter for each entry, and bits that an entry sets."""
END = np.uint64(0x5DEECE66D1234567)
"""Hash of the token that ends each text; it is also the context of the first word."""

PARTIAL = "doc_id long, held_out boolean, row long, n_tokens long, known long, base double, score double, rare array<long>, backed array<boolean>"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and the number of tokens per text."""
    words, counts = word_hashes(texts)
    out = np.full(len(words) + len(counts), END, dtype=np.uint64)
    out[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    return out, counts + 1


def _contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each token; texts start after an END."""
    return np.concatenate([np.array([END], dtype=np.uint64), tokens[:-1]])


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[new], np.diff(np.append(new, len(values)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, n = _tally(_tokens(batch.column("text"))[0])
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])


class Vocabulary:
    """Frequent words with their exact counts and the logs of P(word), found by hash."""

    def __init__(self, words: np.ndarray, n: np.ndarray, single: np.ndarray):
        order = np.argsort(words)
        self.words, self.n, self.single = words[order], n[order], single[order]
        bits = max(1, len(words).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.words >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64))

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token's word, -1 where it is rare.  Hashes are evenly spread, so about
        one word shares the leading bits of each token."""
        slot = (tokens >> self.shift).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        out, left = np.full(len(tokens), -1), np.flatnonzero(at < end)
        while len(left):
            hit = self.words[at[left]] == tokens[left]
            out[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return out


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _grams(tokens: np.ndarray, word: np.ndarray, frequent: Vocabulary, buckets: int) -> tuple[np.ndarray, ...]:
    """Context, bigram hash and bucket of each token, and the place of its context among the
    ``frequent`` words, as ``word`` has it for the tokens themselves."""
    context = _contexts(tokens)
    gram = mix(context * np.uint64(3) + tokens)
    place = np.concatenate([frequent.find(context[:1]), word[:-1]])
    bucket = np.where(place >= 0, gram, context) % np.uint64(buckets)
    return context, gram, bucket.astype(np.int64), place


def _bits(keys: np.ndarray, level: int, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The places of an entry in a filter of so many bits, one after another."""
    place = mix(keys + np.uint64(level))
    step = mix(place) | np.uint64(1)
    for _ in range(PROBES):
        yield (place % sizes).astype(np.int64)
        place = place + step


def _count_grams(shared, buckets: int):
    """Tally bigrams, and rare contexts, for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in _slices(batches, 2500):
            tokens, _ = _tokens(batch.column("text"))
            context, gram, bucket, place = _grams(tokens, frequent.find(tokens), frequent, buckets)
            rare = place < 0
            gram, bucket = np.concatenate([gram, context[rare]]), np.concatenate([bucket, bucket[rare]])
            order = np.lexsort((gram, bucket.astype(np.min_scalar_type(buckets))))
            gram, bucket = gram[order], bucket[order]
            new = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (bucket[1:] != bucket[:-1]))[: len(gram)])
            n = np.diff(np.append(new, len(gram))).astype(np.uint32)
            gram, bucket = gram[new], bucket[new]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
            ends = np.append(starts[1:], len(bucket))
            rows = [(int(bucket[a]), gram[a:b].tobytes(), n[a:b].tobytes()) for a, b in zip(starts, ends)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "grams", "n"])

    return run


def _fill(tallies: pa.Table) -> pa.Table:
    """The filter of one bucket: each kept entry with all levels up to its own."""
    grams, n = (np.frombuffer(b"".join(tallies.column(c).to_pylist()), dtype=t) for c, t in (("grams", np.uint64), ("n", np.uint32)))
    grams, which = np.unique(grams, return_inverse=True)
    n = np.bincount(which, weights=n, minlength=len(grams))
    grams, levels = grams[n >= LEAST], np.frexp(n[n >= LEAST])[1]
    size = max(64, -(-int(levels.sum()) * BITS // 64) * 64)
    bits = np.zeros(size, dtype=np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for places in _bits(grams[levels >= level], level, np.uint64(size)):
            bits[places] = 1
    bucket = tallies.column("bucket")[0].as_py()
    return pa.table({"bucket": pa.array([bucket], pa.int64()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


class CountFilter:
    """Some consecutive buckets of the filter, numbered from ``first``."""

    def __init__(self, first: int, last: int, buckets: dict[int, bytes]):
        parts = [buckets.get(b, b"") for b in range(first, last + 1)]
        self.first, self.last = first, last
        self.sizes = np.array([8 * len(p) for p in parts], dtype=np.uint64)
        self.starts = np.cumsum(self.sizes).astype(np.int64) - self.sizes.astype(np.int64)
        self.bytes = b"".join(parts)

    def levels(self, bucket: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 if it is not in the filter."""
        data = np.frombuffer(self.bytes, dtype=np.uint8)
        starts, sizes = self.starts[bucket - self.first], self.sizes[bucket - self.first]
        out, left, level = np.zeros(len(keys), dtype=np.int64), np.flatnonzero(sizes > 0), 0
        while len(left):
            level += 1
            place, step = mix(keys[left] + np.uint64(level)), None
            for _ in range(PROBES):
                at = (place % sizes[left]).astype(np.int64) + starts[left]
                held = data[at >> 3] >> (at & 7) & 1 == 1
                # Most keys fail at the first place, so steps are worked out for the others.
                left, place = left[held], place[held]
                step = mix(place) | np.uint64(1) if step is None else step[held]
                place = place + step
            out[left] = level
        return out


def _scorer(shared, part, buckets: int):
    """Sums over the tokens of each text that belong to one part of the filter; rare words
    are listed, with whether their context backs off to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        known_grams = part.value
        for batch in _slices(batches):
            tokens, lengths = _tokens(batch.column("text"))
            text = np.repeat(np.arange(len(lengths)), lengths)
            word = frequent.find(tokens)
            context, gram, bucket, place = _grams(tokens, word, frequent, buckets)
            here = (bucket >= known_grams.first) & (bucket <= known_grams.last)
            if not here.all():
                context, gram, bucket, place, tokens, word, text = (x[here] for x in (context, gram, bucket, place, tokens, word, text))
            # Frequent bigrams take the most probes, and each is probed for once.
            gram, first, again = np.unique(gram, return_index=True, return_inverse=True)
            level = known_grams.levels(bucket[first], gram)[again]
            known = np.flatnonzero(level)
            share = np.zeros(len(known))
            often = place[known] >= 0
            share[often] = frequent.n[place[known[often]]]
            rare_level = known_grams.levels(bucket[known[~often]], context[known[~often]])
            share[~often] = 2.0**rare_level - 1
            # A rare context is missing only if its bigram passed for known by chance.
            fine = share > 0
            known, share = known[fine], np.minimum(2.0 ** (level[known[fine]] - 1) / share[fine], 1)
            backed = np.ones(len(tokens), dtype=bool)
            backed[known] = False
            here = word >= 0
            base = np.where(here, frequent.single[word], 0.0) if len(frequent.words) else np.zeros(len(tokens))
            score = np.where(backed, base + np.log10(BACK_OFF), 0.0)
            score[known] = np.log10((1 - BACK_OFF) * share)
            total = lambda x: pa.array(np.bincount(text, weights=x, minlength=len(lengths)))
            rare = np.flatnonzero(~here)
            offsets = pa.array(np.searchsorted(text[rare], np.arange(len(lengths) + 1)), pa.int32())
            columns = [
                *[batch.column(name) for name in ("doc_id", "held_out", "row")],
                pa.array(lengths, pa.int64()),
                total(here).cast(pa.int64()),
                total(base),
                total(score),
                pa.ListArray.from_arrays(offsets, pa.array(tokens[rare].view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(backed[rare])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "row", "n_tokens", "known", "base", "score", "rare", "backed"])

    return run


def _segments(filled: DataFrame, buckets: int) -> Iterator[CountFilter]:
    """The filter in parts of bounded size, which cover all buckets."""
    sizes = dict(filled.select("bucket", F.length("bits")).collect())
    first, held = 0, 0
    for bucket in range(buckets):
        size = sizes.get(bucket, 0)
        if bucket > first and held + size > SEGMENT_BYTES:
            yield CountFilter(first, bucket - 1, dict(filled.filter(F.col("bucket").between(first, bucket - 1)).collect()))
            first, held = bucket, 0
        held += size
    yield CountFilter(first, buckets - 1, dict(filled.filter(F.col("bucket") >= first).collect()))


def language_model_scores(documents: DataFrame, held_out_part: int = 10) -> DataFrame:
    """Score every text of ``documents`` (``doc_id``, ``text``) by log10
    probability under a model learnt from the documents that are not held out:
    those whose CRC-32 of ``doc_id`` as text is no multiple of ``held_out_part``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the
    add-0.1 word model alone) and ``score``.  Null texts count as empty and have
    one token, the end.  A null doc_id is never held out.  Each row is scored on
    its own, repeated rows too; without training rows every word is unknown."""
    held_out = F.coalesce(crc32_of(F.col("doc_id")) % held_out_part == 0, F.lit(False))
    docs = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("string"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    training = docs.filter(~F.col("held_out")).select("text")
    counts = stored(
        training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    tokens, vocabulary = int(total["tokens"]), int(total["words"])
    whole = tokens + 0.1 * (vocabulary + 1)
    single = F.log10((F.col("n") + 0.1) / whole)

    frequent = F.col("n") >= FREQUENT_SHARE * tokens
    top = counts.filter(frequent).select("word", "n", single.alias("single")).toPandas()
    columns = [top[c].to_numpy(dtype=t) for c, t in (("word", np.int64), ("n", np.float64), ("single", np.float64))]
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast(Vocabulary(columns[0].view(np.uint64), *columns[1:]))

    buckets = tokens // BUCKET_TOKENS + 1
    tallies = training.mapInArrow(_count_grams(shared, buckets), "bucket long, grams binary, n binary")
    filled = stored(tallies.groupBy("bucket").applyInArrow(_fill, "bucket long, bits binary"), "gram-filter")
    scored = []
    for segment in _segments(filled, buckets):
        scored.append(stored(docs.mapInArrow(_scorer(shared, sc.broadcast(segment), buckets), PARTIAL), "partial-scores"))
    every = reduce(DataFrame.unionAll, scored)

    unseen = F.coalesce("single", F.lit(float(np.log10(0.1 / whole))))
    listed = every.select("row", F.inline(F.arrays_zip("rare", "backed"))).withColumnRenamed("rare", "word")
    rare = listed.join(counts.filter(~frequent).select("word", single.alias("single")), "word", "left").groupBy("row").agg(
        F.count("single").alias("known"), F.sum(unseen).alias("base"), F.sum(F.when(F.col("backed"), unseen)).alias("score")
    )
    # Equal rows share one key, so their sums hold every copy.
    sums = every.select("row", "known", "base", "score").unionAll(rare).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("known", "base", "score")])
    sums = sums.join(scored[0].groupBy("row").agg(F.count(F.lit(1)).alias("copies")), "row")
    return scored[0].select("row", "doc_id", "held_out", "n_tokens").join(sums, "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )
