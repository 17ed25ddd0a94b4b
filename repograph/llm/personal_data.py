"""Find and remove personal data, and the terms that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern.  That is
not enough when a text keeps a term that always stands next to one of them: who
reads the term learns the entity.  So the corpus tells how much each nearby term
discloses.  With p(e) the share of documents that hold entity e, and p(e | t) the
share of documents with term t in which t stands near e, the term discloses

    PMI(e, t) / IC(e) = log(p(e | t) / p(e)) / -log p(e)

of the entity's information.  Terms above a threshold are personal data
themselves wherever they stand, also far from the entity and in texts without it.
A passage copied many times counts once, so that copies prove nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import broadcast_if_small
from repograph.session import stored

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
"""Kinds of personal data.  Guards and possessive repeats keep the time linear in
the text, whatever it holds, and change no match."""
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
"""What every match of a kind contains; texts without it are not searched."""
TERM = "term"
WORD = r"(?<![\p{L}\p{N}])\p{L}[\p{L}\p{N}]{2,}+"
"""What can be a term."""
REACH = 60
"""Code points before and after an entity in which terms count as near."""
MIN_CONTEXTS = 3
DISCLOSURE = 0.9
SPAN = "array<struct<start:int,end:int,value:string>>"


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        twice = d * 2
        return total + F.when(i % 2 == 0, d).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return _luhn(F.regexp_replace(value, "[ -]", ""))
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, holds) -> Column:
    """Start, end and value of each match for which ``holds(value)``, from the
    lengths of the matches and of the pieces between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        keep = part["value"].isNotNull() & holds(part["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), add)["spans"]


def _spans(text: Column, kind: str) -> Column:
    """The spans of one kind of ``PATTERNS``."""
    found = _matches(text, F.lit(PATTERNS[kind]), lambda value: _holds(kind, value))
    possible = F.contains(text, F.lit(SIGNS[kind])) if SIGNS[kind] else text.rlike("[0-9]{2}")
    if kind == "card":
        possible = text.rlike(PATTERNS[kind])
    return F.when(possible, found).otherwise(F.array().cast(SPAN))


def _per_kind(kinds, of) -> Column:
    """One array of ``of(kind, span)`` over the span columns of all kinds."""

    def column(kind: str) -> Column:
        return F.transform(kind, lambda span: of(kind, span))

    return F.flatten(F.array(*[column(kind) for kind in kinds]))


def _near_terms(docs: DataFrame) -> DataFrame:
    """Words near each entity: (doc_id, entity, term, context)."""

    def surroundings(kind: str, span: Column) -> Column:
        first = F.greatest(span["start"] - REACH, F.lit(0))
        before = F.struct(first.alias("from"), F.substring("text", first + 1, span["start"] - first).alias("words"))
        after = F.struct(span["end"].alias("from"), F.substring("text", span["end"] + 1, F.lit(REACH)).alias("words"))
        entity = F.concat(F.lit(f"{kind}:"), F.lower(span["value"]))
        return F.struct(entity.alias("entity"), F.array(before, after).alias("sides"))

    each = docs.filter(" or ".join(f"size({k}) > 0" for k in PATTERNS))
    one = each.select("doc_id", F.explode(_per_kind(PATTERNS, surroundings)).alias("e")).select("doc_id", "e.*")
    sides = F.col("sides")
    context = F.xxhash64(F.transform(sides, lambda s: F.lower(s["words"])))
    side = one.select("doc_id", "entity", context.alias("context"), F.explode(sides).alias("s")).select("doc_id", "entity", "context", "s.*")
    # Words cut off at the outer end of the window do not count.
    parts = F.arrays_zip(F.split("words", WORD, -1).alias("gap"), F.regexp_extract_all("words", F.lit(WORD), F.lit(0)).alias("value"))
    none = F.array().cast(SPAN)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(part["value"].isNotNull(), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.col("from").alias("at"), none.alias("spans")), add)["spans"]
    cut = ((F.col("w.start") == F.col("from")) & (F.col("from") > 0)) | (F.col("w.end") == F.col("from") + REACH)
    rows = side.select("doc_id", "entity", "context", "from", F.explode(found).alias("w")).filter(~cut)
    return rows.select("doc_id", "entity", "context", F.lower("w.value").alias("term"))


def disclosing_terms(docs: DataFrame, near: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """The (entity, term) pairs whose disclosure reaches ``threshold``, judged on
    all documents; needs ``MIN_CONTEXTS`` different passages."""
    pairs = near.groupBy("entity", "term").agg(
        F.countDistinct("context").alias("contexts"), F.countDistinct("doc_id").alias("together")
    )
    pairs = stored(pairs.filter(F.col("contexts") >= MIN_CONTEXTS), "near-terms")
    if pairs.isEmpty():
        return pairs.select("entity", "term")
    entities = near.groupBy("entity").agg(F.countDistinct("doc_id").alias("with_entity"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}[\p{L}\p{N}]{2,}+"), F.lit(0)))
    spread = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    p_entity = F.col("with_entity") / F.greatest(F.lit(docs.count()), F.col("with_entity") + 1)
    share = F.col("together") / F.greatest("with_term", "together")
    disclosed = (F.log(share) - F.log(p_entity)) / -F.log(p_entity)
    return pairs.join(entities, "entity").join(spread, "term").filter(disclosed >= threshold).select("entity", "term")


def _disclosing_words(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The words of each text that are among ``terms``, as they are written there:
    (text_key, words)."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    each = docs.select(F.md5("text").alias("text_key"), words.alias("words")).select("text_key", F.explode("words").alias("word"))
    held = each.withColumn("term", F.lower("word")).join(broadcast_if_small(terms), "term")
    return held.groupBy("text_key").agg(F.sort_array(F.collect_set("word")).alias("words"))


def _term_spans(text: Column, words: Column, others: Column) -> Column:
    """Every place of ``words`` in a text that is not part of one of the ``others``."""
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    within = lambda t: F.exists(others, lambda s: (s["start"] <= t["start"]) & (t["end"] <= s["end"]))
    found = F.filter(_matches(text, pattern, lambda value: F.lit(True)), lambda t: ~within(t))
    return F.when(words.isNotNull(), found).otherwise(F.array().cast(SPAN))


def _with_spans(documents: DataFrame, threshold: float) -> DataFrame:
    """``documents`` with ``_found``, the spans of each kind in the row's own text.

    Rows are told apart by doc_id and text, so a doc_id may be null or repeated."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = documents.select(F.xxhash64(F.col("doc_id").cast("long"), text).alias("doc_id"), text.alias("text"))
    near = stored(_near_terms(docs.select("*", *[_spans(F.col("text"), k).alias(k) for k in PATTERNS])), "near-entities")
    terms = stored(disclosing_terms(docs, near, threshold).select("term").distinct(), "disclosing-terms")
    words = stored(_disclosing_words(docs, terms).toDF("_text_key", "_words"), "disclosing-words")
    marked = documents.withColumn("_found", F.struct(*[_spans(text, k).alias(k) for k in PATTERNS]))
    marked = marked.withColumn("_text_key", F.md5(text)).join(broadcast_if_small(words), "_text_key", "left")
    others = _per_kind([f"_found.{k}" for k in PATTERNS], lambda _, span: span)
    return marked.withColumn("_found", F.col("_found").withField(TERM, _term_spans(text, F.col("_words"), others)))


def find_personal_data(documents: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """Personal data in each whole text of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id`` and, for each kind in ``PATTERNS`` and for ``term``, an
    array of (start, end, value) in code points, end excluded, in text order.
    A null text counts as empty and has none."""
    return _with_spans(documents, threshold).select(F.col("doc_id").cast("long"), "_found.*")


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """Counts by kind and all spans as text, ``kind:start:end`` joined by commas;
    ``base_sha256`` is the digest of the spans found by pattern alone."""

    def listed(kinds) -> Column:
        return F.array_join(_per_kind(kinds, lambda kind, s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])), ",")

    return find_personal_data(documents).select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in (*PATTERNS, TERM)],
        F.sha2(listed(PATTERNS).cast("binary"), 256).alias("base_sha256"),
        listed((*PATTERNS, TERM)).alias("spans"),
    )


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each piece of personal data in ``text`` replaced by its
    kind in square brackets; overlapping ones become one.  Other columns stay.
    Each row is masked by its own text, whether its doc_id is null, repeated or neither."""

    def labelled(kind: str) -> Column:
        return F.transform(f"_found.{kind}", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    every = F.array_sort(F.flatten(F.array(*[labelled(kind) for kind in (*PATTERNS, TERM)])))
    marked = _with_spans(documents, DISCLOSURE).withColumn("_found", every)

    def replace(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["out"], F.array(piece)).alias("out"))
        )

    done = F.aggregate("_found", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), replace,
                       lambda s: F.concat(F.array_join(s["out"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return marked.withColumn("text", F.when(F.size("_found") > 0, done).otherwise(F.col("text"))).select(*documents.columns)
