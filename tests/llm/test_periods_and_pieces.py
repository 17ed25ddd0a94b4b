"""Periodic runs against brute force, subword pieces against the library that made the
model, hard negatives against a scan of all pairs."""

import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from repograph.llm.hard_negatives import mine_hard_negatives
from repograph.llm.periodic_runs import periodic_runs, run_digests, runs_of
from repograph.llm.pieces import PieceEncoder, decode_ids, encode_texts, round_trip_digests

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " \t\n", "one", "x " * 30_000, "é 漢字 \U0001F600​", "a b\x1fc", " lead", "trail  ", "▁ <s> <0x41>", "z" * 50_000]


def every_run(words, least):
    """All runs by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def texts_with_periods(rng):
    for _ in range(150):
        size = rng.randint(1, 80)
        words = [rng.choice("abc") for _ in range(size)]
        period = rng.randint(1, size)
        words = [words[i % period] if i < rng.choice([size, size - 3]) else words[i] for i in range(size)]
        yield rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_of_small_alphabets_equal_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 50))]
        got = [tuple(map(int, run)) for run in zip(*runs_of(np.array(words, dtype=np.int64), 2))]
        assert got == every_run(words, 2)


def test_runs_and_collapsed_texts(spark):
    texts = [*ODD_TEXTS, *texts_with_periods(random.Random(4))]
    rows = [(i, text, "clash", 0) for i, text in enumerate(texts)] + [(None, "a b " * 9, "clash", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, words int")
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    assert [(r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got if r.doc_id is None] == [(18, [(0, 18, 2)], "a b")] * 2
    for row in (r for r in got if r.doc_id is not None and (texts[r.doc_id] or "") != "x " * 30_000):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = every_run(words, 12)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert (row.n_words, [tuple(x) for x in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [tuple(x) for r in got if r.doc_id == 4 for x in r.runs] == [(0, 30_000, 1)]


def test_longest_run_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "q " + "a b c " * 5 + "d " * 15), (2, "no run")], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_digests(docs).collect()}
    assert rows[1][1:6] == (2, 1, 15, 3, 5000)
    assert rows[2][1:6] == (0, None, None, None, None)
    assert run_digests(docs.limit(0)).count() == 0


def test_pieces_equal_the_library():
    library, encoder, rng = sentencepiece.SentencePieceProcessor(model_file=MODEL), PieceEncoder(MODEL), random.Random(5)
    parts = [*"abeth019.'\n\t\r", " ", "  ", "   ", "▁", "é", "漢", "\U0001F600", "<0x41>", "</s>", "́", *rng.sample(list(encoder.ids), 300)]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)] + [t for t in ODD_TEXTS if t]
    for text in texts:
        assert encoder.encode(text) == library.encode(text, add_bos=True, add_eos=True), text


def test_texts_survive_encoding(spark):
    rows = [(i, text, [1]) for i, text in enumerate(ODD_TEXTS)] + [(None, "again", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    encoded = encode_texts(docs, MODEL)
    back = {r.doc_id: r.text for r in decode_ids(encoded, MODEL).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert back == {i: library.decode(library.encode(text or "")) for i, text, _ in rows}
    assert {r.doc_id: r.n_tokens for r in round_trip_digests(docs, MODEL).collect()}[0] == 2
    assert encode_texts(docs.limit(0), MODEL).count() == 0


def negatives_by_scan(rows, anchors, scale=256):
    whole = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows]
    for a, label, vector in (r for r in whole if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in whole if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and 80 * -s <= 100 * -n <= 100 * -s]
            yield from ((a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits[:5], 1))


@pytest.mark.parametrize("labels", [2, 40])
def test_hard_negatives_equal_a_scan(spark, labels):
    rng = random.Random(labels)
    centres = [[rng.gauss(0, 0.5) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(labels), [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(700)]
    rows += [(i, i % 2, rows[3][2]) for i in range(700, 760)]
    bad = [(1000, None, [1.0]), (1001, 1, None), (None, 1, [1.0] * 6), (1002, 1, [math.nan] * 6), (1003, 1, [None] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows + bad], "vec_id long, label int, embedding array<double>, score int")
    got = mine_hard_negatives(table, table.filter("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(negatives_by_scan(rows, set(range(0, 760, 50))))


def test_hard_negatives_of_few_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9, 0.0]), (0, 2, [1.0])], "vec_id long, label int, embedding array<float>")
    assert [tuple(r) for r in mine_hard_negatives(table, table.filter("label = 1 and vec_id = 0")).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert mine_hard_negatives(table, table.limit(0)).count() == mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
