"""Repository recommendations from a user's community.

For each vertex, candidates are repositories pushed to by members of its
community but never by the user; the score is the number of distinct members
who pushed there.  Emitting every (member, candidate) pair of a large
community would be quadratic, so the top k are found from ranked lists: each
community's repositories are numbered by (score desc, name), and since a
user's own repositories all appear in that list, the user's best k
candidates lie within the first ``k + own`` positions.  Each user therefore
emits only ``k + own`` candidate positions, minus its own ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repograph.operators.collaboration import collaboration_edges, repo_members, shared_memberships, star_edges
from repograph.operators.components import connected_components
from repograph.operators.rankings import position_within_group, top_k_per_group, with_global_position
from repograph.session import stored

BLOCK = 100_000
"""Items that are sent to all workers at a time."""
CHUNK = 5_000
"""Items that are scored for a user at a time."""


def repo_recommendations(members: DataFrame, components: DataFrame, k: int = 5) -> DataFrame:
    """Top-k repositories per vertex: ``(user_id, position, repo_name, score)``.

    ``members`` are distinct ``(repo, user_id)`` memberships of valid pushes;
    ``components`` the ``(vertex_id, component_id)`` labels."""
    labelled = members.join(
        components.select(F.col("vertex_id").alias("user_id"), "component_id"), "user_id"
    )
    scores = labelled.groupBy("component_id", "repo").agg(F.count(F.lit(1)).alias("score"))
    ranked = position_within_group(
        scores, "component_id", [F.col("score").desc(), F.col("repo").asc()], "pos"
    )
    own = labelled.join(ranked.select("component_id", "repo", "pos"), ["component_id", "repo"])
    own_pos = own.select("user_id", "pos")
    budget = own.groupBy("user_id", "component_id").agg(F.count(F.lit(1)).alias("owned"))
    slots = budget.select(
        "user_id",
        "component_id",
        F.explode(F.sequence(F.lit(1), F.col("owned") + F.lit(k))).alias("pos"),
    )
    free = slots.join(own_pos, ["user_id", "pos"], "left_anti")
    picked = free.join(ranked, ["component_id", "pos"])
    w = Window.partitionBy("user_id").orderBy("pos")
    return (
        picked.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("user_id", "position", F.col("repo").alias("repo_name"), "score")
    )


def _best_in_block(shared, k: int):
    """Merge each user's ``best`` (score, i) with the items of one block, which come
    by falling length; ``open`` tells whether a later item could still enter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, lengths, after = shared.value
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                x = np.array(row["x"], dtype=np.float64)
                reach, own = np.linalg.norm(x) * (1 + 1e-9), np.array(row["own"], dtype=np.int64)
                best = [(b["score"], b["i"]) for b in row["best"]]
                at, is_open = 0, True
                while is_open and at < len(ids):
                    part = slice(at, at + CHUNK)
                    new = np.flatnonzero(~np.isin(ids[part], own))
                    score, item = (vectors[part] @ x)[new], ids[part][new]
                    top = np.lexsort((item, -score))[:k]
                    best = sorted([*best, *zip(score[top].tolist(), item[top].tolist())], key=lambda b: (-b[0], b[1]))[:k]
                    at += CHUNK
                    longest = lengths[at] if at < len(ids) else after
                    is_open = len(best) < k or best[-1][0] < reach * longest
                out.append({**row, "best": [{"score": b[0], "i": b[1]} for b in best], "open": is_open})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([*[f for f in batch.schema if f.name != "open"], pa.field("open", pa.bool_())]))

    return run


def _best_new_items(users: DataFrame, items: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    """``(u, i, score)`` of the ``k`` best items of each user among all those the user
    has no rating for.

    No score exceeds the product of both vectors' lengths.  So items are read by
    falling length, a block at a time, and a user is done when no shorter item can
    reach the k-th score."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, y: total + y.cast("double") * y))
    ranked = with_global_position(items.select("id", "features", length.alias("length")), [F.desc("length"), F.asc("id")], "place")
    ranked = stored(ranked, "ranked-items")
    own = ratings.groupBy("u").agg(F.collect_list(F.col("i").cast("long")).alias("own"))
    waiting = users.select(F.col("id").alias("u"), F.col("features").alias("x")).join(own, "u")
    waiting = waiting.withColumn("best", F.array().cast("array<struct<score:double,i:bigint>>"))
    schema = "u int, x array<float>, own array<long>, best array<struct<score:double,i:bigint>>, open boolean"
    total, start, done = ranked.count(), 0, []
    while start < total:
        # One item more than the block tells how long the later ones can be.
        block = ranked.filter(F.col("place").between(start + 1, start + BLOCK + 1)).orderBy("place").toPandas()
        after = float(block["length"].iloc[BLOCK]) if len(block) > BLOCK else 0.0
        block = block.iloc[:BLOCK]
        vectors = np.array(block["features"].tolist(), dtype=np.float64)
        shared = users.sparkSession.sparkContext.broadcast((block["id"].to_numpy(np.int64), vectors, block["length"].to_numpy(), after))
        state = stored(waiting.select("u", "x", "own", "best").mapInArrow(_best_in_block(shared, k), schema), "best-items")
        start += BLOCK
        done.append(state if start >= total else state.filter("not open"))
        waiting = state.filter("open")
        if start < total and waiting.isEmpty():
            break
    found = reduce(DataFrame.unionByName, done) if done else waiting
    return found.select("u", F.inline("best")).select("u", F.col("i").cast("int").alias("i"), "score")


def learned_repo_recommendations(
    contribs: DataFrame,
    k: int = 5,
    rank: int = 16,
    max_iter: int = 10,
    reg_param: float = 0.1,
    alpha: float = 1.0,
    seed: int = 7,
) -> DataFrame:
    """Repositories recommended by a collaborative-filtering model fitted on
    implicit push feedback: ``(user_id, position, repo_id, score)``.

    Push counts per (user, repository id) are the implicit ratings of an
    alternating-least-squares model (Spark ML, blocked factor updates).
    Account and repository ids are 64-bit, so they are renumbered densely
    (by a distributed sort, not a driver-side index).  The k are the model's best
    among all repositories the user does not push to yet.
    """
    from pyspark.ml.recommendation import ALS

    counts = contribs.groupBy("user_id", "repo_id").agg(F.count(F.lit(1)).cast("float").alias("pushes"))
    users = with_global_position(counts.select("user_id").distinct(), [F.col("user_id").asc()], "u")
    repos = with_global_position(counts.select("repo_id").distinct(), [F.col("repo_id").asc()], "i")
    ratings = (
        counts.join(users, "user_id")
        .join(repos, "repo_id")
        .select((F.col("u") - 1).cast("int").alias("u"), (F.col("i") - 1).cast("int").alias("i"), "pushes")
        .persist()
    )
    model = ALS(
        userCol="u",
        itemCol="i",
        ratingCol="pushes",
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        alpha=alpha,
        nonnegative=True,
        coldStartStrategy="drop",
        seed=seed,
    ).fit(ratings)
    candidates = _best_new_items(model.userFactors, model.itemFactors, ratings, k)
    w = Window.partitionBy("u").orderBy(F.col("score").desc(), F.col("i").asc())
    picked = candidates.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    user_ids = users.select((F.col("u") - 1).cast("int").alias("u"), "user_id")
    repo_ids = repos.select((F.col("i") - 1).cast("int").alias("i"), "repo_id")
    return (
        picked.join(user_ids, "u")
        .join(repo_ids, "i")
        .select("user_id", F.col("position").cast("int"), "repo_id", F.col("score").cast("double"))
    )


def follow_recommendations(edges: DataFrame, k: int = 5) -> DataFrame:
    """Whom to follow next: ``(user_id, position, candidate_id, score)``.

    ``edges`` are distinct ``(src, dst)``, src follows dst.  Candidates are the
    accounts followed by those that a user follows, without the user and without
    those followed already; the score counts the accounts that lead there."""
    follows = edges.filter("src != dst").select("src", "dst")
    onward = follows.select(F.col("src").alias("dst"), F.col("dst").alias("candidate_id"))
    reached = follows.join(onward, "dst").filter("src != candidate_id")
    scores = reached.groupBy(F.col("src").alias("user_id"), "candidate_id").agg(F.count(F.lit(1)).alias("score"))
    known = follows.select(F.col("src").alias("user_id"), F.col("dst").alias("candidate_id"))
    new = scores.join(known, ["user_id", "candidate_id"], "left_anti")
    best = top_k_per_group(new, "user_id", k, [F.desc("score"), F.asc("candidate_id")])
    return best.select("user_id", "position", "candidate_id", "score")


def related_repositories(contribs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` repositories whose pushers overlap most with each repository's own:
    ``(repo_id, position, related_id, shared, similarity)``.

    ``similarity`` is the share of common pushers among those of either.  Pairs come
    from the same block-wise expansion as the collaboration graph, with users and
    repositories in each other's place, so an account that pushes everywhere spreads
    over many tasks."""
    swapped = contribs.select(F.col("user_id").alias("repo_name"), F.col("repo_id").alias("user_id"))
    members = repo_members(swapped)
    pairs = collaboration_edges(swapped).withColumnRenamed("weight", "shared")
    sizes = members.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: sizes.select(F.col("id").alias(side), F.col("n").alias(f"{side}_n"))
    either = F.col("src_n") + F.col("dst_n") - F.col("shared")
    scored = pairs.join(of("src"), "src").join(of("dst"), "dst").withColumn("similarity", F.col("shared") / either)
    ends = F.array(*[F.struct(F.col(a).alias("repo_id"), F.col(b).alias("related_id")) for a, b in (("src", "dst"), ("dst", "src"))])
    both = scored.select(F.inline(ends), "shared", "similarity")
    best = top_k_per_group(both, "repo_id", k, [F.desc("similarity"), F.desc("shared"), F.asc("related_id")])
    return best.select("repo_id", "position", "related_id", "shared", "similarity")


def recommendation_hits(contribs: DataFrame, split: str, k: int = 5) -> DataFrame:
    """How many later pushes to new repositories two recommenders foresee, in one row.

    Both learn from pushes before ``split`` (those without a time included) and name up to ``k``
    repositories for each user.  Held out are the user-repository pairs, by repository name, that
    have a later push and no earlier one.  ``popularity`` recommends by community,
    ``learned`` by the model; each rate is null if nothing is held out."""
    later = F.coalesce(F.col("created_at") >= F.lit(split).cast("timestamp"), F.lit(False))
    past = stored(contribs.filter(~later), "past-pushes")
    held = contribs.filter(later).select("user_id", "repo_name").distinct().join(past, ["user_id", "repo_name"], "left_anti")
    components = connected_components(star_edges(shared_memberships(past)), "hi", "lo")
    popular = repo_recommendations(repo_members(past), components, k)
    # The model only needs some key for a repository; here it is the name.
    learned = learned_repo_recommendations(past.withColumn("repo_id", F.col("repo_name")), k).withColumnRenamed("repo_id", "repo_name")
    for name, found in (("popularity", popular), ("learned", learned)):
        held = held.join(found.select("user_id", "repo_name", F.lit(1).alias(name)), ["user_id", "repo_name"], "left")
    counts = held.agg(F.count(F.lit(1)).alias("held_out"), F.count("learned").alias("learned_hits"), F.count("popularity").alias("popularity_hits"))
    rate = lambda hits: F.try_divide(hits, "held_out")
    return counts.select(
        "held_out", "learned_hits", rate("learned_hits").alias("learned_rate"), "popularity_hits", rate("popularity_hits").alias("popularity_rate")
    )
