"""Stable shards by jump consistent hashing.

The shard of a document follows from its id and the number of shards alone, with
no table to keep.  Going from n to n + 1 shards moves only the documents that
the new shard takes over, about one in n + 1.  The hash is Lamping and Veach's
"A Fast, Minimal Memory, Consistent Hash Algorithm", written as column
arithmetic: its 64-bit generator state is kept in two halves, so that no product
leaves the range of a long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import numbered

_FACTOR = 2862933555777941757
_LOW = 0xFFFFFFFF
_STEPS = 40


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """state * _FACTOR + 1 modulo 2**64, by 16-bit parts of the state."""
    f_high, f_low = F.lit(_FACTOR >> 32), F.lit(_FACTOR & _LOW)
    part = lambda x, shift: F.shiftright(x, shift).bitwiseAND(0xFFFF)
    upper = part(low, 16) * f_low
    lower = part(low, 0) * f_low + F.shiftleft(upper.bitwiseAND(0xFFFF), 16) + 1
    carry = F.shiftright(lower, 32) + F.shiftright(upper, 16)
    crossed = part(high, 0) * f_low + F.shiftleft((part(high, 16) * f_low).bitwiseAND(0xFFFF), 16)
    new_high = crossed.bitwiseAND(_LOW) + (low * f_high).bitwiseAND(_LOW) + carry
    return new_high.bitwiseAND(_LOW), lower.bitwiseAND(_LOW)


def _jumps(key: Column, shards: int, steps: int) -> Column:
    """Follow the key's jumps until one reaches ``shards``: ``at`` is its shard
    and ``to`` the jump that left the range."""

    def step(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        to = F.floor((state["to"] + 1) * (F.lit(2.0**31) / (F.shiftright(high, 1) + 1)))
        jumped = F.struct(high.alias("high"), low.alias("low"), state["to"].alias("at"), to.cast("long").alias("to"))
        return F.when(state["to"] < shards, jumped).otherwise(state)

    start = F.struct(
        F.shiftright(key, 32).bitwiseAND(_LOW).alias("high"),
        key.bitwiseAND(_LOW).alias("low"),
        F.lit(-1).cast("long").alias("at"),
        F.lit(0).cast("long").alias("to"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)


def shard_of(key: Column, shards: int) -> tuple[Column, Column]:
    """The shard of a whole-number key among ``shards``, and among one more.

    A key takes about ln(shards) jumps.  The few that need more than the usual
    number start over with as many as there can be."""
    some = _jumps(key, shards, min(_STEPS, shards))
    all_jumps = some if shards <= _STEPS else F.when(some["to"] >= shards, some).otherwise(_jumps(key, shards, shards))
    shard = all_jumps["at"].cast("int")
    return shard, F.when(all_jumps["to"] == shards, F.lit(shards)).otherwise(shard)


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Assign every row of ``documents`` (``doc_id``, ``text``) to a shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for the id),
    ``text_crc32``, ``law`` (``key``: id and shard count decide), ``shard``,
    ``slot`` (the row's place in its shard, gapless from 0) and ``grown_shard``
    (the shard if there were one more).

    A null text has no bytes and the checksum of an empty one; a null doc_id
    counts as 0.  Repeated ids share a shard and have a slot each."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    shard, grown = shard_of(F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long")), shards)
    rows = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard.alias("shard"),
        grown.alias("grown_shard"),
    )
    placed = numbered(rows, "shard", "doc_id", "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
