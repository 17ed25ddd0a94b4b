"""Find benchmark questions in documents, also with their values changed.

Texts become templates: numbers, names and units turn into typed placeholders,
so a question with other figures or other people gives the same template.
Windows of template words are matched by hash, and windows of the plain words in
lower case too, since names can't be told in a copy of other case.  Where a question has
placeholders, its values must be replaced consistently: one value in the
question always by the same one in the document.  Two values may become one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repograph.llm.tables import broadcast_if_small
from repograph.session import stored

WINDOW = 5
SHARE = 0.8
PASSAGE = 13
"""Words in a row that make a copied passage, whatever their share of the question."""
UNITS = (
    "mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "hours", "minutes", "seconds", "days",
    "weeks", "months", "years", "miles", "feet", "inches", "pounds", "ounces", "meters", "metres", "kilometers",
    "kilometres", "grams", "kilograms", "liters", "litres", "dollars", "euros", "cents", "percent", "degrees",
)
"""Words that count as units after a number."""
NUMBER, NAME, UNIT = "\u0001number", "\u0001name", "\u0001unit"
_NAME_START = r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})"
_BETWEEN = r"(?:[^\p{L}\p{N}\u0001.,]|(?<![0-9])[.,]|[.,](?![0-9]))+"


def _words(text: Column) -> Column:
    """Words in lower case; capitalised ones inside a sentence carry a mark,
    however the text is wrapped."""
    marked = F.lower(F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), _NAME_START, "\u0001"))
    return F.filter(F.split(marked, _BETWEEN), lambda w: w != "")


def _template(words: Column) -> Column:
    number = lambda w: (w >= "0") & (w < ":")
    slot = lambda w: F.when(number(w), F.lit(NUMBER)).when(w.startswith("\u0001"), F.lit(NAME))

    def kind(w: Column, i: Column) -> Column:
        return F.coalesce(slot(w), F.when(w.isin(*UNITS) & number(F.get(words, i - 1)), F.lit(UNIT)), w)

    return F.transform(words, kind)


def _templates(texts: DataFrame, key: str) -> DataFrame:
    rows = texts.select(F.col(key).cast("long").alias(key), _words(F.col("text").cast("string")).alias("words"))
    return rows.select(key, "words", _template(F.col("words")).alias("template"))


def _windows(templates: DataFrame, key: str) -> DataFrame:
    """(key, at, last, part, window, same) for each run of ``WINDOW`` words, from word ``at`` to
    word ``last``: ``part`` is the hash of its template, ``window`` that hash and, where it
    differs, the one of the plain words.  ``same`` tells whether a match of ``window`` means the
    same first word.  A shorter text is one window of its plain words."""
    size = F.size("template")
    hashed = lambda words, i: F.xxhash64(F.slice(words, i + 1, F.lit(WINDOW)))
    starts = F.when(size > 0, F.sequence(F.lit(0), F.greatest(size - WINDOW, F.lit(0))))
    plain = F.transform("words", lambda w: F.translate(w, "\u0001", ""))
    rows = templates.select(key, "template", plain.alias("plain"), starts.alias("starts"))
    word = lambda i: (~F.get("template", i).startswith("\u0001")).alias("word")
    part = lambda i: F.when(size < WINDOW, hashed("plain", i)).otherwise(hashed("template", i))
    end = lambda i: F.least(i + WINDOW, size) - 1
    pair = lambda i: F.struct(i.alias("at"), end(i).alias("last"), part(i).alias("part"), hashed("plain", i).alias("plain"), word(i))
    each = rows.select(key, F.inline(F.transform("starts", pair)))
    windows = each.select(key, "at", "last", "part", "plain", "word", F.explode(F.array_distinct(F.array("part", "plain"))).alias("window"))
    return windows.select(key, "at", "last", "part", "window", (F.col("word") | (F.col("window") == F.col("plain"))).alias("same"))


def _slots(templates: DataFrame, key: str, name: str) -> DataFrame:
    """Placeholders and the values they stand for: (key, at, value)."""
    pairs = F.transform("template", lambda t, i: F.struct(i.alias("at"), t.alias("kind"), F.get("words", i).alias(name)))
    found = F.filter(pairs, lambda p: p["kind"].isin(NUMBER, NAME, UNIT))
    return templates.select(key, F.inline(found)).drop("kind")


def _passages(hits: DataFrame) -> DataFrame:
    """(doc_id, item_id) with a run of matched windows as long as a passage.
    Windows that start with a placeholder for another value don't add to its
    length, so rows of numbers or names are no passage."""
    pair = ["doc_id", "item_id", "shift"]
    places = hits.groupBy(*pair, (F.col("at") - F.col("shift")).alias("item_at")).agg(F.max("same").cast("int").alias("same"))
    run = F.col("item_at") - F.row_number().over(Window.partitionBy(*pair).orderBy("item_at"))
    runs = places.withColumn("run", run).groupBy(*pair, "run").agg(F.sum("same").alias("length"))
    return runs.filter(F.col("length") > PASSAGE - WINDOW).select("doc_id", "item_id").distinct()


def _changed_at_random(hits: DataFrame, documents: DataFrame, questions: DataFrame) -> DataFrame:
    """(doc_id, item_id) where one value is replaced by several.  Only values inside
    matched windows count: beyond them the document may go on otherwise.  Of the places at
    which a document matches a question, only those that hold nearly as much of it as the
    best one are judged, so that a stray phrase elsewhere neither clears nor condemns."""
    asked = _slots(questions, "item_id", "asked").withColumnRenamed("at", "item_at")
    first = F.col("at") - F.col("shift")
    matched = hits.select("doc_id", "item_id", "shift", F.explode(F.sequence(first, first + WINDOW - 1)).alias("item_at"))
    runs = matched.distinct().join(asked, ["item_id", "item_at"])
    given = _slots(documents, "doc_id", "given")
    pairs = runs.withColumn("at", F.col("item_at") + F.col("shift")).join(given, ["doc_id", "at"])
    pairs = pairs.select("doc_id", "item_id", "shift", "asked", "given").distinct()
    counts = pairs.groupBy("doc_id", "item_id", "shift").agg((F.count(F.lit(1)) - F.countDistinct("asked")).alias("clashes"))
    held = hits.groupBy("doc_id", "item_id", "shift").agg(F.countDistinct("part").alias("n"))
    best = held.groupBy("doc_id", "item_id").agg(F.max("n").alias("best"))
    judged = held.join(best, ["doc_id", "item_id"]).filter(F.col("n") >= SHARE * F.col("best"))
    least = F.min(F.coalesce("clashes", F.lit(0))).alias("clashes")
    return judged.join(counts, ["doc_id", "item_id", "shift"], "left").groupBy("doc_id", "item_id").agg(least).filter("clashes > 0")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Questions of ``benchmark`` (``item_id``, ``text``) that stand in
    ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``matched`` (the share of the question's
    distinct template windows in the document: ``share`` or more, or any share where
    a passage of ``PASSAGE`` words was copied), ``first_word``
    and ``last_word`` (where the matched windows lie, by word from 0).  A question
    shorter than a window can't be told from ordinary text, so it is found only in documents
    that hold nothing else.  Texts without words match nothing.  Repeated questions match each.
    Rows of one doc_id count as one document; rows without doc_id can't be reported and are
    left out."""
    questions, docs = _templates(benchmark, "item_id"), _templates(documents.filter("doc_id is not null"), "doc_id")
    asked = stored(_windows(questions, "item_id").drop("last").withColumnRenamed("at", "item_at"), "question-windows")
    size = asked.groupBy("item_id").agg(F.countDistinct("part").alias("windows"))
    hits = stored(
        _windows(docs, "doc_id")
        .select("doc_id", "at", "last", "window")
        .join(broadcast_if_small(asked), "window")
        .select("doc_id", "item_id", "part", "same", "at", "last", (F.col("at") - F.col("item_at")).alias("shift")),
        "question-hits",
    )
    found = (
        hits.groupBy("doc_id", "item_id")
        .agg(F.countDistinct("part").alias("n"), F.min("at").alias("first_word"), F.max("last").alias("last_word"))
        .join(size, "item_id")
        .withColumn("matched", F.col("n") / F.col("windows"))
        .join(_passages(hits).withColumn("copied", F.lit(True)), ["doc_id", "item_id"], "left")
        .filter((F.col("matched") >= share) | F.col("copied"))
        .select("doc_id", "item_id", "matched", "first_word", "last_word")
    )
    with_slots = stored(questions.filter(F.exists("template", lambda t: t.startswith("\u0001"))).select("item_id").distinct(), "slotted")
    if with_slots.isEmpty():
        return found
    suspects = stored(hits.join(found, ["doc_id", "item_id"], "left_semi").join(with_slots, "item_id", "left_semi"), "slotted-hits")
    ids = broadcast_if_small(suspects.select("doc_id").distinct())
    clashing = _changed_at_random(suspects, docs.join(ids, "doc_id", "left_semi"), questions)
    return found.join(clashing, ["doc_id", "item_id"], "left_anti")
