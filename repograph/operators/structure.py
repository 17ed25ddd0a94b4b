"""How contributors are placed in the collaboration graph: in closed teams or between them,
and near to or far from each other.

Users who share exactly the same repositories have the same collaborators.  Such users count as
one class with a size, which turns the thousands of pushers of a hot repository into few vertices
and makes the answers exact without the pairs between them.

Tables with a row for each user or class meet in merge joins, which send nothing through the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repograph.operators.collaboration import edges_of_memberships
from repograph.operators.iteration import RoundLimitExceeded, RoundRunner, loop_partitions, loop_shuffle_partitions
from repograph.session import stored

SKETCH_BITS = 12
"""Distinct counts use sketches of 2**12 registers: about 1.6 % standard error, at most 4 kB each."""


def user_classes(shared: DataFrame) -> DataFrame:
    """``(user_id, class_id, size)``: users with equal sets of shared repositories form a class,
    named by its smallest user.

    ``shared`` are memberships ``(repo, user_id, ...)``, each once.  Sets are compared by their
    size and two 64-bit digests, so that a user of very many repositories stays one short row."""
    digest = lambda salt: F.bit_xor(F.xxhash64("repo", F.lit(salt)))
    sets = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), digest(1).alias("h1"), digest(2).alias("h2"))
    classes = sets.groupBy("n", "h1", "h2").agg(F.min("user_id").alias("class_id"), F.count(F.lit(1)).alias("size"))
    return sets.join(classes.hint("merge"), ["n", "h1", "h2"]).select("user_id", "class_id", "size")


def _class_memberships(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``(repo, class_id)``, each once: what the class's first user shares."""
    firsts = classes.filter("user_id = class_id").select("user_id")
    return shared.join(firsts.hint("merge"), "user_id", "left_semi").select("repo", F.col("user_id").alias("class_id"))


def _wedges_between_repos(directed: DataFrame) -> DataFrame:
    """``(first, second, third)``: pairs of links that leave a class through different repositories.

    Of the class's ``main`` repository, which makes most of its links, no pairs are formed at all."""
    more = directed.select("first", F.col("second").alias("third"), F.col("repo").alias("other"), F.col("main").alias("other_main"))
    pairs = directed.filter("not main").join(more.hint("merge"), "first").filter("repo != other and (other_main or second < third)")
    return pairs.select("first", F.least("second", "third").alias("second"), F.greatest("second", "third").alias("third"))


def closed_triangles(shared: DataFrame) -> DataFrame:
    """How far each user's collaborators also work with each other: ``(user_id, triangles,
    clustering)``.

    ``triangles`` counts the pairs of collaborators who are collaborators themselves, and
    ``clustering`` is their share of all pairs of collaborators, null for a user with one.

    Triangles between three classes are found by their two links to the class with fewest
    neighbours: these are at most as many as the square root of all links, also for a hub.
    Each link carries one repository that makes it.  Two links with the same one always close to a
    triangle, so these are counted by sums; only pairs of links through different repositories
    are listed and checked.  A team of n classes then costs its links, not n cubed."""
    classes = stored(user_classes(shared), "user-classes")
    member = _class_memberships(shared, classes)
    repos = member.groupBy("repo").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    repos = stored(repos.withColumn("number", F.monotonically_increasing_id()), "numbered-repositories")
    sized = member.join(repos.hint("merge"), "repo").select(F.col("number").alias("repo"), F.col("class_id").alias("user_id"), "n")
    links = stored(edges_of_memberships(sized, with_repo=True).select("src", "dst", "repo"), "class-links")
    sizes = classes.select("class_id", "size").distinct()
    ends = F.array(F.struct(F.col("src").alias("class_id"), F.col("dst").alias("other")), F.struct(F.col("dst").alias("class_id"), F.col("src").alias("other")))
    near = links.select(F.inline(ends)).join(sizes.toDF("other", "b"), "other").join(sizes, "class_id")
    own = near.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("degree"), F.sum("b").alias("others"), F.sum(F.expr("(size - 1) * b + b * (b - 1) div 2")).alias("within")
    )
    own = stored(own, "class-neighbours")

    rank = own.join(sizes, "class_id").select("class_id", F.struct("degree", "class_id", "size").alias("at"))
    low, high = rank.toDF("src", "x"), rank.toDF("dst", "y")
    directed = links.join(low, "src").join(high, "dst").select(F.least("x", "y").alias("first"), F.greatest("x", "y").alias("second"), "repo")
    directed = directed.withColumn("main", F.col("repo") == F.mode("repo").over(Window.partitionBy("first")))
    directed = directed.withColumn("team", F.sum("second.size").over(Window.partitionBy("first", "repo")))
    directed = stored(directed, "directed-links")
    others = F.col("team") - F.col("second.size")
    twice = lambda who, pairs: F.struct(F.col(f"{who}.class_id"), pairs.alias("twice"))
    same_repo = directed.select(F.inline(F.array(twice("first", F.col("second.size") * others), twice("second", 2 * F.col("first.size") * others))))

    wedges = _wedges_between_repos(directed)
    closed = wedges.join(directed.select(F.col("first").alias("second"), F.col("second").alias("third")), ["second", "third"], "left_semi")
    credit = lambda who, a, b: twice(who, 2 * F.col(f"{a}.size") * F.col(f"{b}.size"))
    credits = F.array(credit("first", "second", "third"), credit("second", "first", "third"), credit("third", "first", "second"))
    between = same_repo.unionAll(closed.select(F.inline(credits))).groupBy("class_id").agg(F.expr("sum(twice) div 2").alias("between"))

    some = lambda name: F.coalesce(F.col(name), F.lit(0))
    rows = classes.join(own, "class_id", "left").join(between, "class_id", "left")
    rows = rows.select(
        "user_id",
        (F.expr("(size - 1) * (size - 2) div 2") + some("within") + some("between")).alias("triangles"),
        (F.col("size") - 1 + some("others")).alias("k"),
    )
    pairs = F.expr("k * (k - 1) div 2")
    return rows.select("user_id", "triangles", F.when(F.col("k") > 1, F.col("triangles") / pairs).alias("clustering"))


def community_distances(shared: DataFrame, components: DataFrame, max_rounds: int = 1_000) -> DataFrame:
    """The estimated mean number of steps between two members of each community:
    ``(component_id, size, mean_distance)``.

    A step leads from a user to anyone who shares a repository.  Each round widens by one step the
    set of users that a class reaches, kept as a sketch of distinct ids: repositories unite
    the sketches of their members, and classes those of their repositories.  Everyone not yet
    reached after r steps adds one to the distance, so the mean follows from the sizes of these
    sets.  The search ends when no set grows."""
    spark = shared.sparkSession
    classes = stored(user_classes(shared), "user-classes")
    member = stored(_class_memberships(shared, classes), "class-memberships")
    sizes = classes.select("class_id", "size").distinct()
    first = shared.groupBy("repo").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("s"))
    with loop_shuffle_partitions(spark, loop_partitions(16 * member.count())):
        runner = RoundRunner(spark, None)
        united = lambda repos: member.join(repos, "repo").groupBy("class_id").agg(F.hll_union_agg("s").alias("s"))
        seen = F.hll_sketch_estimate("s")
        state = united(first).select("class_id", "s", seen.alias("reached"), F.lit(0).cast("long").alias("so_far"))
        state, growing = runner.step(0, state, F.lit(True))
        r = 0
        while growing:
            if r >= max_rounds:
                raise RoundLimitExceeded(f"distances not final after {max_rounds} rounds")
            r += 1
            repos = member.join(state.select("class_id", "s"), "class_id").groupBy("repo").agg(F.hll_union_agg("s").alias("s"))
            before = state.select("class_id", F.col("reached").alias("before"), "so_far")
            grown = united(repos).withColumn("reached", seen).join(before, "class_id")
            step = grown.select("class_id", "s", "reached", (F.col("so_far") + F.col("before")).alias("so_far"), (F.col("reached") != F.col("before")).alias("grew"))
            state, growing = runner.step(r, step, F.col("grew"))
    # Shares of the final set, itself an estimate, so that errors common to both cancel.
    missing = F.lit(r) - F.col("so_far") / F.col("reached")
    placed = components.select(F.col("vertex_id").alias("class_id"), "component_id")
    each = state.select("class_id", missing.alias("missing")).join(sizes.hint("merge"), "class_id").join(placed.hint("merge"), "class_id")
    total = each.groupBy("component_id").agg(F.sum("size").alias("size"), F.sum(F.col("missing") * F.col("size")).alias("missing"))
    return total.select("component_id", "size", (1 + F.greatest(F.col("missing"), F.lit(0.0)) / (F.col("size") - 1)).alias("mean_distance"))
