"""Format the best branches of reply trees as training conversations.

Messages point to the message they reply to.  Self-joins double the reach of
these pointers each round, so a tree of depth d needs log2(d) joins.  The same
tables of pointers give each branch its score and then list the messages of the
chosen branches; texts join in only at the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repograph.session import stored


MAX_ROUNDS = 40
_TURN = r"(?s)<turn ((?:[^\\<>]|\\.)*+)>\n((?:[^\\<]|\\.)*+)</turn>\n"


def threads_as_messages(conversations: DataFrame) -> DataFrame:
    """Messages of plain threads (``conv_id``, ``turn``, ``role``, ``text``): each
    row replies to the one before it by turn.  Rows without turn come first; rows
    of equal turn are ordered by role and text."""
    order = Window.partitionBy("tree_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text")
    return rows.withColumn("message_id", F.row_number().over(order).cast("long")).select(
        "tree_id",
        "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(0.0).alias("score"),
    )


def _pointers(nodes: DataFrame) -> list[DataFrame]:
    """Tables k = 0, 1, ... of (tree_id, id, up, gain): ``up`` is the ancestor
    2**k replies above and ``gain`` the scores on the way, that of ``id`` excluded."""
    own = nodes.select("tree_id", F.col("message_id").alias("up"), F.col("score").alias("gain"))
    first = nodes.select("tree_id", F.col("message_id").alias("id"), F.col("parent_id").alias("up"))
    tables = [stored(first.join(own, ["tree_id", "up"]).select("tree_id", "id", "up", "gain"), "replies")]
    while not tables[-1].isEmpty():
        if len(tables) > MAX_ROUNDS:
            raise ValueError("replies form a cycle")
        last = tables[-1]
        above = last.select("tree_id", F.col("id").alias("up"), F.col("up").alias("top"), F.col("gain").alias("more"))
        further = last.join(above, ["tree_id", "up"])
        tables.append(stored(further.select("tree_id", "id", F.col("top").alias("up"), (F.col("gain") + F.col("more")).alias("gain")), "replies"))
    return tables[:-1]


def _branches(nodes: DataFrame, pointers: list[DataFrame]) -> DataFrame:
    """Each leaf with its depth and the mean score from root to leaf."""
    answered = nodes.filter("parent_id is not null").select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    at = nodes.join(answered, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf"), F.col("message_id").alias("id"), F.col("score").alias("total"), F.lit(0).cast("long").alias("depth")
    )
    for k in reversed(range(len(pointers))):
        jumped = F.col("up").isNotNull()
        at = at.join(pointers[k], ["tree_id", "id"], "left").select(
            "tree_id",
            "leaf",
            F.coalesce("up", "id").alias("id"),
            (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.when(jumped, F.lit(1 << k)).otherwise(0)).alias("depth"),
        )
    return at.select("tree_id", "leaf", "depth", (F.col("total") / (F.col("depth") + 1)).alias("branch_score"))


def _messages_of(branches: DataFrame, pointers: list[DataFrame]) -> DataFrame:
    """Every message of each branch with its place from the root.

    From the longest pointers to the shortest, each message found so far leads to
    one more above it, so that each is reached once, by one join."""
    columns = ["tree_id", "leaf", "branch_score", "place"]
    found = branches.select("tree_id", "leaf", "branch_score", F.col("depth").alias("place"), F.col("leaf").alias("id"))
    for k in reversed(range(len(pointers))):
        above = found.join(pointers[k].select("tree_id", "id", "up"), ["tree_id", "id"])
        above = above.select("tree_id", "leaf", "branch_score", (F.col("place") - (1 << k)).alias("place"), F.col("up").alias("id"))
        found = found.unionAll(stored(above, "branch-messages"))
    return found.select(*columns, F.col("id").alias("message_id"))


def _escaped(text: Column, signs: str) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for sign in signs:
        text = F.replace(text, F.lit(sign), F.lit("\\" + sign))
    return text


def unescaped(text: Column) -> Column:
    """Undo the escapes of a formatted role or text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_branches(messages: DataFrame, branches_per_tree: int = 1, learn_role: str = "assistant") -> DataFrame:
    """Format the ``branches_per_tree`` best root-to-leaf paths of each tree.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree),
    ``parent_id``, ``role``, ``text`` and ``score``.  Branches rank by mean score,
    then by smaller leaf.  Returns ``tree_id``, ``leaf``, ``branch_score``,
    ``formatted`` and ``loss_spans``: where, in code points (end excluded), the
    texts of ``learn_role`` stand.

    A turn reads ``<turn ROLE>``, a line end, the text and ``</turn>``.  Inside
    roles and texts a backslash precedes each backslash and angle bracket, so
    texts can neither end a turn nor start one, and ``read_turns`` gives back
    exactly what went in.  A message whose parent is missing is a root; null
    roles, texts and scores count as empty and 0; a cycle of replies raises.  Messages
    without ``tree_id`` form one tree."""
    # Inside a struct one null equals another, so that joins keep the tree without id.
    messages = messages.withColumn("tree_id", F.struct("tree_id"))
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    nodes = stored(nodes, "messages")
    pointers = _pointers(nodes)
    best = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "leaf")
    chosen = _branches(nodes, pointers).withColumn("_rank", F.row_number().over(best))
    chosen = stored(chosen.filter(F.col("_rank") <= branches_per_tree).drop("_rank"), "branches")

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit("<turn "), _escaped(role, "<>"), F.lit(">\n"))
    turns = messages.select("tree_id", "message_id", (role == learn_role).alias("learn"), head.alias("head"), _escaped(text, "<").alias("body"))
    turn = F.struct("place", "learn", "head", "body")
    grouped = (
        _messages_of(chosen, pointers)
        .join(turns, ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf", "branch_score")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    tail = "</turn>\n"

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(tail)).alias("at"), F.when(t["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return grouped.select(
        "tree_id.tree_id",
        "leaf",
        "branch_score",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "").alias("formatted"),
        F.aggregate("turns", empty, add)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    part = lambda group: F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(group))
    return F.transform(
        F.arrays_zip(part(1).alias("role"), part(2).alias("text")),
        lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole threads and describe what can be read back from the output:
    turns, their SHA-256, and length and SHA-256 of the text to learn from."""
    rows = format_branches(threads_as_messages(conversations))
    learnt = F.transform("loss_spans", lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    rows = rows.select("tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learnt, "").alias("learnt"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
