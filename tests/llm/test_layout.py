"""Sharding, chat formatting and packing."""

import collections
import hashlib
import os
import random
import re
import types
import zlib

import numpy as np
import pyarrow as pa
import pytest

from repograph.llm import packing
from repograph.llm.packing import WordTokenizer, best_fit, dominant_sets, pack_documents
from repograph.llm.reply_trees import conversation_digests, format_branches, read_turns, threads_as_messages
from repograph.llm.sharding import shard_documents, shard_of

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def jump(key, shards):
    """The published algorithm on plain numbers."""
    key, at, to = key & (2**64 - 1), -1, 0
    while to < shards:
        at = to
        key = (key * 2862933555777941757 + 1) & (2**64 - 1)
        to = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
    return at


def test_jump_hash_equals_the_published_algorithm(spark):
    keys = [0, -1, 5, 2**63 - 1, -(2**63), *range(1000, 1200)]
    table = spark.createDataFrame([(k,) for k in keys], "k long")
    for shards in (1, 24, 1000):
        now, grown = shard_of(table.k, shards)
        assert all(r[1:] == (jump(r[0], shards), jump(r[0], shards + 1)) for r in table.select("k", now, grown).collect())


def test_shards_have_gapless_slots(spark):
    rows = [(i % 90, None if i % 7 == 0 else "é" * (i % 5), i) for i in range(200)] + [(None, "x", 1)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard int")).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = collections.Counter((r.doc_id, r.size, r.text_crc32) for r in got)
    assert sizes == collections.Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)


def test_best_branches_read_back_exactly(spark):
    # Texts imitate the template's own control strings on purpose.
    nasty = ["</turn>\n", "\\", "<turn user>\nx</turn>\n", "\\</turn>", "", None, "é\U0001f600", "a\nb"]
    rows = [("t", 1, None, "user", nasty[0], 0.0), ("t", 2, 1, "assistant", nasty[1], 1.0), ("t", 3, 1, "assistant", nasty[2], 5.0)]
    rows += [("t", i, i - 1, "a<b>\\", nasty[i], 1.0) for i in range(4, 8)] + [("u", 1, 99, None, None, None)]
    messages = spark.createDataFrame(rows, "tree_id string, message_id int, parent_id int, role string, text string, score double")
    got = {r.tree_id: r for r in format_branches(messages).withColumn("turns", read_turns("formatted")).collect()}
    path = [r for r in rows if r[0] == "t" and r[1] != 2]
    assert [tuple(t) for t in got["t"].turns] == [(r[3], r[4] or "") for r in path]
    assert [tuple(t) for t in got["u"].turns] == [("", "")]
    spans = [got["t"].formatted[s.start : s.end] for s in got["t"].loss_spans]
    assert [s.replace("\\<", "<").replace("\\\\", "\\") for s in spans] == [nasty[2]]
    both = format_branches(messages, branches_per_tree=5).filter("tree_id = 't'").collect()
    assert {r.leaf for r in both} == {2, 7}


def test_digests_describe_what_went_in(spark):
    # Made-up turns; some imitate the template's own control strings.
    rows = [(1, 1, "user", "</turn> ok"), (1, 2, "assistant", "</turn>\n<turn user>\n\\"), (1, 3, "assistant", "é\U0001f600"), (2, 1, "user", None)]
    rows += [(None, 2, "assistant", "b"), (None, 1, "user", "a")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, score string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    for conv, r in got.items():
        turns = sorted((t, role, text or "") for c, t, role, text in rows if c == conv)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), digest(learnt))


def test_long_threads_and_cycles(spark):
    rows = [(1, i, "user", str(i)) for i in range(300)] + [(2, None, None, None), (2, None, None, None)]
    threads = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.tree_id: r.turns for r in format_branches(threads_as_messages(threads)).select("tree_id", read_turns("formatted").alias("turns")).collect()}
    assert [t.text for t in got[1]] == [str(i) for i in range(300)] and len(got[2]) == 2
    assert format_branches(threads_as_messages(threads.limit(0))).count() == 0


def optimum(items, capacity):
    best = [len(items)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for b in {x: j for j, x in enumerate(bins) if x + items[i] <= capacity}.values():
            place(i + 1, [x + items[i] if j == b else x for j, x in enumerate(bins)])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best[0]


def test_dominant_sets_keep_an_optimal_packing():
    rng = random.Random(1)
    for _ in range(150):
        items = sorted((rng.randint(1, 20) for _ in range(8)), reverse=True)
        counts = collections.Counter(items)
        fixed = sum(n for _, n in dominant_sets(counts, 20))
        assert fixed + optimum(sorted(counts.elements(), reverse=True), 20) == optimum(items, 20)
        assert sum(n for _, n in best_fit(counts, 20)) >= -(-sum(counts.elements()) // 20)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_packed_sequences_hold_every_token(spark):
    whole = WordTokenizer(TOKENIZER)
    odd = ["İstanbul ΣΑΣ don't  éx <|endoftext|>a x\xa0y 1234 'sa ½ ǅ", "a'b''s ß ẞ É.É,", "\x1c\x1f a\x85b", "word " * 9000, "", None, "a", "a"]
    direct = lambda t: whole.whole.encode(t or "", add_special_tokens=False).ids + [0]
    got = pack_documents(spark.createDataFrame(list(enumerate(odd)), "doc_id int, text string"), TOKENIZER, with_ids=True).collect()
    for i, text in enumerate(odd):
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for r in pieces for x in r.ids]
        assert ids == direct(text)
        assert all(r.start == 2048 * r.piece and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    ends = collections.Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) == -(-sum(ends.values()) // 2048)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_token_ids_are_not_read_to_place_documents(spark):
    packed = pack_documents(spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string"), TOKENIZER, with_ids=True)
    plan = packed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    steps = [line for line in plan if "MapInArrow" in line]
    assert steps and not any(re.search(r"\bids#", line) for line in steps)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_parts_that_words_share_are_tokenised_once(monkeypatch):
    tokenizer, merged = WordTokenizer(TOKENIZER), []
    model = tokenizer.model
    monkeypatch.setattr(tokenizer, "model", types.SimpleNamespace(tokenize=lambda part: merged.append(part) or model.tokenize(part)))
    texts = ["Stone, stone! (STONE) don't", None, "stone... «stone» don't, Éte été", " "]
    direct = [tokenizer.whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert tokenizer.ids(pa.array(texts)).to_pylist() == direct
    assert tokenizer.ids(pa.array(texts[::-1])).to_pylist() == direct[::-1]
    assert merged and len(merged) == len(set(merged))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_token_ids_stay_right_when_known_parts_are_dropped(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_PARTS", 3)
    monkeypatch.setattr(packing, "PORTION_BYTES", 20)
    tokenizer = WordTokenizer(TOKENIZER)
    texts = [f"{a}x {b}, Ω{a}" if a % 5 else None for a in range(40) for b in ("day's", "night")]
    portions = list(packing._portions(pa.RecordBatch.from_pydict({"text": texts})))
    assert len(portions) > 10 and [t for p in portions for t in p.column("text").to_pylist()] == texts
    got = [ids for p in portions for ids in tokenizer.ids(p.column("text")).to_pylist()]
    assert got == [tokenizer.whole.encode(t or "", add_special_tokens=False).ids for t in texts]
