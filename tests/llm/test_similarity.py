"""Near-duplicates, vector search and decontamination against brute force."""

import itertools
import math
import random

from repograph.llm.decontamination import contaminated_documents
from repograph.llm.near_duplicates import near_duplicate_classes
from repograph.llm.vector_search import top_inner_products


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def classes(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    least = {i: i for i in sets}
    changed = True
    pairs = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Étoile", "étoile"]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        for _ in range(8):
            edited = [rng.choice(vocabulary) if rng.random() < 0.02 * base / 4 else w for w in words]
            rows.append((len(rows), " ".join(edited)))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "one two"), (1004, "ONE  two"), (1005, "x " * 40_000), (1006, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id int, text string, bands string, id int")
    got = near_duplicate_classes(docs, shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == classes(rows, 3, 85)
    assert len(got) == len(rows)


def test_near_duplicates_without_or_with_repeated_ids(spark):
    text, other, third = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    rows = [(None, text), (None, other), (None, None), (4, text), (5, third), (5, text), (6, third)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.n_shingles, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (0, 36, 0, True), (0, 36, 4, False), (4, 36, 4, True), (5, 36, 4, False), (5, 36, 5, True), (6, 36, 5, False)
    ]


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(200)]
    rows += [(i, rows[3][1]) for i in range(200, 240)]
    bad = [(500, None), (520, [None] * 8), (540, [math.nan] * 8), (560, [math.inf] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows + bad], "vec_id long, embedding array<double>, score string")
    got = top_inner_products(table, table.filter("vec_id % 20 = 0"), k=20).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    assert {tuple(r) for r in got} == expected


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0]), (20, [-1.0])], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in top_inner_products(table, table).collect()} == {(0, 1, 20, -4096), (20, 1, 0, -4096)}
    assert top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_questions_are_found_with_other_values(spark):
    question = "A train leaves with 40 km left and Anna pays 12 dollars to Bert, so how much does Anna keep?"
    changed = "Well. A train leaves with 75 km left and Carla pays 9 dollars to Dora, so how much does Carla keep? Yes."
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id int, text string")
    docs = spark.createDataFrame(
        [
            (1, question),
            (2, changed),
            (3, changed.replace("Carla keep", "Emil keep")),
            (4, "too short"),
            (5, None),
            (6, ""),
            (7, changed.replace("Carla keep", "7 boxes weigh")),
        ],
        "doc_id int, text string",
    )
    found = contaminated_documents(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (4, 3), (7, 1)}
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_stray_phrases_do_not_clear_a_document(spark):
    question = "The bus leaves with 40 km left and Anna pays 12 dollars to Bert, so how much does Anna keep?"
    other = question.replace("Anna pays", "Carla pays").replace("Anna keep", "Emil keep")
    benchmark = spark.createDataFrame([(1, question), (2, "Why 5 km?")], "item_id int, text string")
    texts = [(1, other), (2, other + " The bus leaves with 5 km left too."), (3, question + " " + other), (4, "why  5 KM"), (5, "Why 6 km?"), (6, "Ask why 5 km?"), (None, question)]
    found = contaminated_documents(spark.createDataFrame(texts, "doc_id int, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(3, 1, 0), (4, 2, 0)}
    assert {r.last_word for r in found if r.item_id == 2} == {2}


def test_two_values_may_become_one(spark):
    benchmark = spark.createDataFrame([(1, "He buys 3 apples and 5 pears at the market, so how many fruits are there?")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "He buys 4 apples and 4 pears at the market, so how many fruits are there?")], "doc_id int, text string")
    assert [r.doc_id for r in contaminated_documents(docs, benchmark).collect()] == [1]


def test_copies_are_found_in_other_case_and_wrapping(spark):
    question = "On the long way to the old harbour we met Anna Berg and she sold us fresh bread for the trip."
    texts = [question.lower(), question.upper(), question.replace(" Anna", "\nAnna").replace(" Berg", "  Berg"), question.title()]
    benchmark = spark.createDataFrame([(1, question)], "item_id int, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.matched for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {0: 1.0, 1: 1.0, 2: 1.0, 3: 1.0}


def test_long_excerpts_are_found(spark):
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "field", "tower", "glass") for b in "abcdefghij"][:59]
    numbers = " ".join(map(str, range(100, 130)))
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, f"{numbers} {' '.join(reversed(words))}")], "item_id int, text string")
    texts = ["so " + " ".join(words[10:50]) + " and on", " ".join(words[:12]) + " or " + " ".join(words[30:42]), " ".join(map(str, range(500, 530)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()] == [(0, 1)]


def test_planted_questions_are_found(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    texts = benchmark.collect()
    holding = {(d.doc_id, b.item_id) for d in docs.collect() for b in texts if b.text in (d.text or "")}
    assert holding <= {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()}
