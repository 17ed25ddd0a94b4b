"""Filter web captures by dated URL lists, as the lists stood at fetch time.

A list is a history: entries are added and removed on dates.  Each entry's
history becomes validity intervals, and a capture is judged only by intervals
that hold its fetch time.  So a crawl can be filtered again later with the same
result, and a site is not blamed for what happened before or after.

An entry names a host, which covers its subdomains, or a host with the start of
a path, in whole path segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?#]*(/[^?#]*)"


def _host(url: Column) -> Column:
    return F.regexp_replace(F.lower(F.regexp_extract(F.trim(url), _HOST, 1)), r"^www\.|\.+$", "")


def _segments(url: Column) -> Column:
    return F.filter(F.split(F.regexp_extract(F.trim(url), _PATH, 1), "/"), lambda s: s != "")


def _joined(host: Column, segments: Column) -> Column:
    return F.array_join(F.concat(F.array(host), segments), "/")


def covering_keys(url: Column, longest: int) -> Column:
    """All entry keys that cover a URL: its host and each parent domain, alone and
    with each start of the path of up to ``longest`` segments."""
    labels = F.split(_host(url), r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    path = F.slice(_segments(url), 1, longest)
    starts = F.transform(F.sequence(F.lit(0), F.size(path)), lambda n: F.slice(path, 1, n))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: _joined(h, s))))
    return F.when(F.length(_host(url)) > 0, F.array_distinct(keys))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated ``entries`` (``list_name``, ``entry``, ``action``, ``dated``) into
    (``list_name``, ``key``, ``valid_from``, ``valid_to``), the end excluded and null
    while the entry stands.  ``action`` is ``add`` or ``remove``; of several at one
    time the removal counts.  Adding what stands, or removing what doesn't, changes
    nothing.  Rows without entry or date are ignored."""
    key = _joined(_host(F.col("entry")), _segments(F.col("entry")))
    rows = entries.filter(F.col("action").isin("add", "remove") & F.col("dated").isNotNull() & (F.length(_host(F.col("entry"))) > 0))
    rows = rows.select("list_name", key.alias("key"), "dated", (F.col("action") == "add").alias("stands"))
    rows = rows.groupBy("list_name", "key", "dated").agg(F.min("stands").alias("stands"))
    history = Window.partitionBy("list_name", "key").orderBy("dated")
    changes = rows.withColumn("before", F.lag("stands", 1, False).over(history)).filter("stands != before")
    return changes.withColumn("valid_to", F.lead("dated").over(history)).filter("stands").select(
        "list_name", "key", F.col("dated").alias("valid_from"), "valid_to"
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every row of ``captures`` (``page_id``, ``url``, ``fetched_at``) with what the
    lists said about it when it was fetched: ``blocked`` and ``matches``, the sorted
    ``list_name:key`` of all entries that covered it.

    Captures without usable URL or fetch time match nothing and are not blocked.
    Repeated rows are judged alike and all returned.  Captures of one host at one
    time are judged once, so a host with a large share of the crawl stays cheap."""
    longest = max(entries.agg(F.max(F.size(_segments(F.col("entry"))))).first()[0] or 0, 0)
    pages = captures.select("page_id", "url", "fetched_at", covering_keys(F.col("url"), longest).alias("_keys"))
    cases = pages.select("_keys", "fetched_at").distinct().select("*", F.explode("_keys").alias("key"))
    listed = validity_intervals(entries)
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    named = F.array_sort(F.collect_set(F.concat_ws(":", "list_name", "key"))).alias("matches")
    verdicts = cases.join(listed, "key").filter(active).groupBy("_keys", "fetched_at").agg(named)
    judged = pages.join(verdicts, ["_keys", "fetched_at"], "left")
    return judged.select(
        "page_id",
        "url",
        "fetched_at",
        F.col("matches").isNotNull().alias("blocked"),
        F.coalesce("matches", F.array().cast("array<string>")).alias("matches"),
    )
