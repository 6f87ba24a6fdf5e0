"""Graph loops over ``vertices(id)`` and ``edges(src, dst)`` DataFrames.

Both loops write every round to the session's shared folder (``materialize``), so the plan stays
one round deep, a lost executor only costs the current round, and size estimates do not compound.
Only a "did anything change" answer returns to the driver each round. Both raise an error at their
round limit instead of returning an unsettled answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.plans import arrange, materialize, release
from tessera.session import fresh_dir, shared_root


class NotConvergedError(RuntimeError):
    """Raised when an iterative operator reaches its round limit before settling."""


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, component)``: each vertex labelled with the smallest id of its weakly connected component.

    Edge direction, duplicates and self-links do not matter; an isolated vertex keeps its own id.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in MapReduce
    and Beyond", SoCC 2014) on canonical edges ``(a, b)`` with ``a > b``. Writing ``m(u)`` for the
    smallest of ``u`` and its smaller neighbours:

    - large star replaces every edge ``(a, b)`` by ``(a, m(b))``;
    - small star replaces every edge ``(a, b)`` by ``(b, m(a))`` and adds ``(a, m(a))``.

    Each round is one aggregate and two joins; the number of rounds grows with the logarithm of the
    component size rather than with the diameter, so long chains settle quickly. The edge set is
    settled when it is a set of stars: no vertex has two smaller neighbours and no vertex is both a
    centre and a leaf. The centre of a star is then the smallest id of its component.
    """
    shared_root(vertices.sparkSession)
    canonical = (
        edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    e = materialize(canonical, "edges")
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        # Stored minima make both sides of the large-star join plain shuffles, which adaptive execution can
        # split where one centre holds most edges.
        smallest = materialize(_min_smaller(e), "smallest")
        previous, e = e, materialize(_small_star(_large_star(e, smallest)), "star_edges")
        release(previous)
        release(smallest)
    else:
        if not _is_star_forest(e):
            raise NotConvergedError(f"connected components did not settle in {max_rounds} rounds")
    centre = e.select(F.col("a").alias("id"), F.col("b").alias("component"))
    ids = vertices.select("id").distinct()
    return ids.join(centre, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _min_smaller(e: DataFrame) -> DataFrame:
    return e.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(e: DataFrame, smallest: DataFrame) -> DataFrame:
    m = smallest.withColumnRenamed("a", "b")
    return e.join(m, "b", "left").select("a", F.coalesce("m", "b").alias("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = _min_smaller(e)
    joined = e.join(m, "a")
    moved = joined.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = m.select("a", F.col("m").alias("b"))
    return moved.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when no vertex has two smaller neighbours and no vertex is both a centre and a leaf.

    One aggregation per vertex over both ends of every edge answers both questions in a single job.
    """
    ends = e.select(F.col("a").alias("v"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        e.select(F.col("b").alias("v"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    per_vertex = ends.groupBy("v").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    bad = per_vertex.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    return bad.limit(1).count() == 0


def shortest_paths(
    vertices: DataFrame,
    edges: DataFrame,
    source: int,
    max_rounds: int = 100_000,
    unreachable: int | None = None,
) -> DataFrame:
    """``(id, distance)``: fewest directed edges from ``source``; 0 at the source, null if unreachable.

    Breadth-first search that only expands the newest frontier: each round joins the frontier to the
    edges, removes vertices already reached and stores the new level, whose row count tells the loop
    whether the search is over. All levels are sub-folders of one folder, read as a single scan, so the
    plan of a round does not grow with the depth. The edges are deduplicated, stripped of self-links and
    stored once; adaptive execution broadcasts the frontier while it is small and shuffles it
    otherwise. If ``source`` is not a vertex every distance is null. ``unreachable`` replaces null,
    e.g. 2147483647 for the classic sentinel.
    """
    spark = vertices.sparkSession
    shared_root(spark)
    ids = vertices.select("id").distinct()
    adj = materialize(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "adjacency")
    visited, kind = fresh_dir(spark, "stages", "levels"), ids.schema["id"].dataType.simpleString()

    def store(level: DataFrame, depth: int) -> DataFrame:
        level.write.parquet(f"{visited}/distance={depth}")
        return spark.read.schema(f"id {kind}").parquet(f"{visited}/distance={depth}")

    depth, frontier = 0, store(ids.where(F.col("id") == F.lit(source)), 0)
    reached = spark.read.schema(f"id {kind}, distance bigint")
    while not frontier.isEmpty():
        if depth >= max_rounds:
            raise NotConvergedError(f"shortest paths did not settle in {max_rounds} rounds")
        depth += 1
        found = frontier.join(adj, frontier["id"] == adj["src"]).select(F.col("dst").alias("id")).distinct()
        frontier = store(found.join(reached.parquet(visited).select("id"), "id", "left_anti"), depth)
    release(adj)
    out = ids.join(reached.parquet(visited), "id", "left")
    if unreachable is not None:
        out = out.select("id", F.coalesce("distance", F.lit(unreachable).cast("bigint")).alias("distance"))
    return out.select("id", "distance")


def page_rank(
    vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, max_rounds: int = 200, stored_every: int = 5
) -> DataFrame:
    """``(id, rank)``: the PageRank of each vertex; ranks sum to 1. Every end of an edge must be a vertex.

    A vertex passes its rank on in equal parts over its outgoing edges, of which repeated ones and
    self-links count; what vertices without outgoing edges hold is dealt to all vertices equally. That
    share is the same for all vertices, as is the undamped part, so it only scales the solution: the rounds
    leave it out, and the settled ranks are scaled to sum to 1. Every ``stored_every`` rounds are one plan
    whose result is stored. The edges are stored in buckets by their start, so that a round neither shuffles nor
    sorts them. Rounds go on until no rank changes by more than the share ``tolerance``; ranks
    that have not settled after ``max_rounds`` raise an error. An empty graph gives no rows.
    """
    by_start = edges.repartition("src")
    links = by_start.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    leaving = by_start.groupBy("src").agg(F.count(F.lit(1)).alias("leaving"))
    share = F.lit(damping) * F.col("links") / F.col("leaving")
    shares = arrange(links.join(leaving, "src").select("src", "dst", share.alias("share")), "src", "shares")
    ids = materialize(vertices.select("id").distinct(), "vertices")
    ranks, rounds = ids.select("id", F.lit(1 / (1 - damping)).alias("rank")), 0  # their mean if every vertex has outgoing edges
    while rounds < max_rounds:
        steps = min(stored_every, max_rounds - rounds)
        new = ranks
        for _ in range(steps):
            before, new = new, _passed_ranks(new, shares, ids)
        change = F.abs(F.col("rank") - F.col("before")) / F.col("rank")
        new = new.join(before.select("id", F.col("rank").alias("before")), "id").select("id", "rank", change.alias("change"))
        previous, ranks = ranks, materialize(new, "ranks")
        release(previous)
        rounds += steps
        largest, total = ranks.agg(F.max("change"), F.sum("rank")).first()
        if largest is None or largest <= tolerance:
            return ranks.select("id", (F.col("rank") / F.lit(total or 1.0)).alias("rank"))
    raise NotConvergedError(f"page ranks did not settle in {max_rounds} rounds")


def _passed_ranks(ranks: DataFrame, shares: DataFrame, ids: DataFrame) -> DataFrame:
    """One round: each vertex gets 1 and what the edges to it pass on, in a single aggregate."""
    passed = shares.join(ranks.select(F.col("id").alias("src"), "rank").hint("shuffle_hash"), "src").select(F.col("dst").alias("id"), (F.col("rank") * F.col("share")).alias("part"))
    return passed.unionByName(ids.select("id", F.lit(1.0).alias("part"))).groupBy("id").agg(F.sum("part").alias("rank"))
