"""Language model, personal data, toxicity and URL lists."""

import collections
import datetime as dt
import hashlib
import math
import random
import re
import zlib

import pytest

from repograph.llm import language_model
from repograph.llm.language_model import language_model_scores
from repograph.llm.personal_data import personal_data_spans, without_personal_data
from repograph.llm.toxicity import toxicity_scores, without_toxic
from repograph.llm.url_lists import judge_captures


def crc(i):
    return zlib.crc32(str(i).encode())


def test_word_model_is_exact_and_bigrams_help(spark):
    rng = random.Random(1)
    phrases = ["the cat sat on the mat", "a dog ran home", "Rain fell ALL day", "é É"]
    rows = [(i, " ".join(rng.choices(phrases, k=rng.randint(0, 30)))) for i in range(300)] + [(300, None), (301, "unseen " * 3)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in rows], "doc_id int, text string, score double")
    got = {r.doc_id: r for r in language_model_scores(docs).collect()}
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in rows}
    counts = collections.Counter(w for i, ws in tokens.items() if crc(i) % 10 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert (got[i].n_tokens, got[i].train_tokens, got[i].held_out) == (len(words), n, crc(i) % 10 == 0)
        assert got[i].n_known == sum(counts[w] > 0 for w in words)
        assert got[i].score <= 0
    held_out = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


@pytest.mark.parametrize("settings", [{}, {"FREQUENT_SHARE": 0.02, "BUCKET_TOKENS": 400, "SEGMENT_BYTES": 2000}])
def test_bigram_scores_equal_brute_force(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(language_model, name, value)
    rng = random.Random(2)
    pairs = [f"w{rng.randrange(60)} v{rng.randrange(60)}" for _ in range(200)]
    rows = [(i, " ".join(rng.choices(pairs, k=rng.randint(0, 8)))) for i in range(400)] + [(7, "w1 v1")] * 2
    got = language_model_scores(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    words = lambda text: [None, *text.split(), None]
    train = [words(t) for i, t in rows if crc(i) % 10]
    seen = collections.Counter(p for t in train for p in zip(t, t[1:]))
    counts = collections.Counter(w for t in train for w in t[1:])
    total = sum(counts.values())

    def probability(h, w):
        if seen[h, w] < 2:
            return 0.4 * (counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))
        frequent = counts[h] >= settings.get("FREQUENT_SHARE", 0) * total
        of = counts[h] if frequent else 2 ** counts[h].bit_length() - 1
        return 0.6 * min(1, 2 ** (seen[h, w].bit_length() - 1) / of)

    expected = sorted((i, sum(math.log10(probability(*p)) for p in zip(words(t), words(t)[1:]))) for i, t in rows)
    same = [math.isclose(a[1], r.score, rel_tol=1e-9) for a, r in zip(expected, sorted(got, key=lambda r: (r.doc_id, r.score)))]
    # The filter may take a bigram, or a level, for one that it holds.
    assert len(got) == len(rows) and sum(same) > 0.95 * len(rows)


def test_language_model_of_nothing(spark):
    assert language_model_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def test_patterns_equal_plain_search(spark):
    # Addresses and numbers below are made up for the test.
    parts = ["a@b.com", "_x@y.org", "+1 (408) 555-7800", "4111 1111 1111 1111", "1111-", "1.2.3.4", "5.6.7.8.9.10.11.12"]
    parts += ["256.1.1.1", "001.2.3.4", "é", "\U0001f600", " ", ".", "-", "+", "@", "7", "\n", "%", "0000000000000000"]
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14)))) for i in range(800)] + [(900, None), (901, "1 " * 20_000)]
    got = {r.doc_id: r for r in personal_data_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, text in rows:
        found = [(k, m) for k, p in KINDS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        listed = ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in found)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert got[i].spans.startswith(listed)


def test_terms_that_disclose_an_address_go_too(spark):
    # The person and the address are made up for the test.
    fill = ["the cat sat on a mat", "we went home early today", "numbers do not lie at all", "rain fell over hills", "music played"]
    rows = [(i, f"{fill[i % 5]} {i} Quillon wrote boss@corp.com about {fill[(i + 1) % 5]} {i}") for i in range(6)]
    rows += [(100 + i, f"{fill[i % 5]} and wrote about {i}") for i in range(300)] + [(999, None)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id int, text string, email string")
    clean = {r.doc_id: r for r in without_personal_data(docs).collect()}
    assert clean[0].text == "the cat sat on a mat 0 [term] wrote [email] about we went home early today 0"
    assert clean[0].email == "kept" and clean[999].text is None and len(clean) == len(rows)
    assert all(clean[i].text == t for i, t in rows if i >= 100)


def test_disclosing_terms_go_wherever_they_stand(spark):
    # The person and the address are made up for the test.
    fill = ["the cat sat on a mat", "we went home early today", "numbers do not lie at all", "rain fell over hills", "music played"]
    rows = [(i, f"{fill[i % 5]} {i} Quillon wrote quillon@corp.com about {fill[(i + 1) % 5]} {i}") for i in range(6)]
    rows += [(100 + i, f"{fill[i % 5]} and wrote about {i}") for i in range(300)]
    far = "and wrote about the cat " * 5
    rows += [(500, "Then QUILLON left; Quillons and xQuillon stay, quillon"), (501, f"Quillon {far}quillon@corp.com")]
    clean = {r.doc_id: r.text for r in without_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert clean[500] == "Then [term] left; Quillons and xQuillon stay, [term]"
    assert clean[501] == f"[term] {far}[email]"
    assert clean[0] == "the cat sat on a mat 0 [term] wrote [email] about we went home early today 0"


def test_rows_are_masked_whatever_their_id(spark):
    # The addresses are made up for the test.
    rows = [(None, "Ask a@b.com"), (None, "or 1.2.3.4 now"), (7, "c@d.org first"), (7, "the second is e@f.net"), (7, "clean text")]
    clean = without_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    expected = [(None, "Ask [email]"), (None, "or [ip] now"), (7, "[email] first"), (7, "the second is [email]"), (7, "clean text")]
    assert sorted(map(repr, map(tuple, clean))) == sorted(map(repr, expected))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)
    plain = ["river", "stone", "window", "garden", "letter", "morning", "teacher", "yellow"]
    rows, labels = [], []
    for i in range(1200):
        words = rng.choices(plain, k=rng.randint(5, 40))
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = "blargh" + rng.choice(["ed", "ing", "s", "er", "y"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(5000, None), (5001, ""), (5002, "A")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    known = spark.createDataFrame([*labels, (7777, 1), (None, 1), (5000, None)], "doc_id int, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, known).collect()}
    held_out = [(got[i].predicted, t) for i, t in labels if crc(i) % 4 == 2]
    assert all(got[i].held_out == (crc(i) % 4 == 2) for i, _ in labels)
    assert sum(p == t for p, t in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows)
    kept = {r.doc_id for r in without_toxic(docs, known).collect()}
    assert len(kept & {i for i, t in labels if t}) < 10 and {5000, 5001} <= kept
    assert toxicity_scores(docs, known.limit(0)).count() == len(rows)


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = spark.createDataFrame(
        [
            ("spam", "http://Bad.org/", "add", day(3)),
            ("spam", "bad.org", "add", day(4)),
            ("spam", "bad.org", "remove", day(6)),
            ("spam", "bad.org", "add", day(9)),
            ("adult", "x.net/a/b", "add", day(1)),
            ("adult", None, "add", day(1)),
            ("adult", "y.net/1/2/3/4/5/6/7/8/9/10", "add", day(1)),
        ],
        "list_name string, entry string, action string, dated timestamp",
    )
    cases = [
        ("https://www.bad.org/q?x=1", 2, []),
        ("https://m.bad.org/", 3, ["spam:bad.org"]),
        ("https://bad.org", 6, []),
        ("http://bad.org:80/z", 20, ["spam:bad.org"]),
        ("http://x.net/a/b/c", 20, ["adult:x.net/a/b"]),
        ("http://x.net/a/bc", 20, []),
        ("http://y.net/1/2/3/4/5/6/7/8/9/10/11", 5, ["adult:y.net/1/2/3/4/5/6/7/8/9/10"]),
        ("http://y.net/1/2/3/4/5/6/7/8/9", 5, []),
        ("http://notbad.org", 5, []),
        (None, 5, []),
        ("http://bad.org", None, []),
    ]
    rows = [(i, u, d and day(d), "clash") for i, (u, d, _) in enumerate(cases)] * 2
    captures = spark.createDataFrame(rows, "page_id int, url string, fetched_at timestamp, key string")
    got = judge_captures(captures, entries).collect()
    assert len(got) == len(rows)
    assert all(r.matches == cases[r.page_id][2] and r.blocked == bool(r.matches) for r in got)
