"""Link analysis over parsed adjacency rows ``(line_no, page_id, targets)``.

Duplicate links, self-links and repeated lines all count; nothing is deduplicated before counting.
In-degree is one aggregation over the union of ``(page, 0)`` for every line head and ``(target, 1)``
for every link, so pages with no incoming link get 0 and pages seen only as targets are included, in
one shuffle. Hub pages are combined inside each task by the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.plans import bounded_broadcast, materialize
from tessera.operators.words import top_n


def to_edges(pages: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per link; rows repeat for duplicate links and repeated lines."""
    return pages.select(F.col("page_id").alias("src"), F.explode("targets").alias("dst"))


def _mentions(pages: DataFrame) -> DataFrame:
    """``(page_id, hit)``: 0 for each line's head and 1 for each of its links, in one pass over the lines."""
    head = F.array(F.struct(F.col("page_id"), F.lit(0).alias("hit")))
    links = F.transform("targets", lambda t: F.struct(t.alias("page_id"), F.lit(1).alias("hit")))
    return pages.select(F.inline(F.concat(head, links)))


def all_pages(pages: DataFrame) -> DataFrame:
    """Every id that heads a line or is a link target, once."""
    return _mentions(pages).select("page_id").distinct()


def in_degree(pages: DataFrame) -> DataFrame:
    """``(page_id, in_links)`` for every page of ``all_pages``."""
    return _mentions(pages).groupBy("page_id").agg(F.sum("hit").cast("bigint").alias("in_links"))


def orphan_pages(pages: DataFrame) -> DataFrame:
    """Pages with their own line and no incoming link (a self-link counts as incoming).

    These are the pages with no link among their mentions: what is no target heads a line.
    """
    return in_degree(pages).where("in_links = 0").select("page_id")


def top_linked_pages(degrees: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` pages by incoming links, ties to the larger id: ``(position, page_id, in_links)``."""
    return top_n(degrees, [F.col("in_links").desc(), F.col("page_id").desc()], n)


def filter_members(df: DataFrame, members: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is a member; a member listed twice does not repeat rows."""
    m = bounded_broadcast(members.select(F.col(members.columns[0]).alias(on)).distinct())
    return df.join(m, on, "left_semi")


def members_in_graph(pages: DataFrame, members: DataFrame, col: str = "page_id") -> DataFrame:
    """Distinct member ids that are pages of the graph (members listed twice count once)."""
    m = bounded_broadcast(members.select(F.col(col).alias("page_id")).distinct())
    return all_pages(pages).join(m, "page_id", "left_semi")


def member_in_degree(pages: DataFrame, members: DataFrame, col: str = "page_id") -> DataFrame:
    """``(page_id, in_links)`` of the member pages only; links from any page count.

    One pass over the lines; the member filter comes before the aggregation, so only member rows are shuffled.
    """
    m = bounded_broadcast(members.select(F.col(col).alias("page_id")).distinct())
    return _mentions(pages).join(m, "page_id", "left_semi").groupBy("page_id").agg(F.sum("hit").cast("bigint").alias("in_links"))


def popularity_league(pages: DataFrame, members: DataFrame, col: str = "page_id") -> DataFrame:
    """``(page_id, in_links, rank)``: rank is the number of members with strictly fewer incoming links.

    Equal counts share a rank and gaps follow. Instead of one window over all members, members are
    counted per distinct in-link value (a short list: a graph has few distinct in-degrees), a running
    sum over that list gives the number of members below each value, and the members are joined to it.
    """
    deg = materialize(member_in_degree(pages, members, col), "member_links")  # read twice, so the lines are not
    per_value = deg.groupBy("in_links").agg(F.count(F.lit(1)).alias("_n"))
    below = per_value.select(
        "in_links",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("in_links").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        .cast("bigint")
        .alias("rank"),
    )
    return deg.join(below, "in_links").select("page_id", "in_links", "rank")


def count_histogram(df: DataFrame, key: str, out: str = "pages") -> DataFrame:
    """``(key, out)``: number of rows per distinct value of ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def degree_quantiles(degrees: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``in_links``: ``(p, in_links)``; rank error at most ``1/accuracy`` of N.

    One pass with Greenwald-Khanna summaries merged across tasks (``percentile_approx``).
    """
    probs = [float(p) for p in probabilities]
    q = degrees.agg(F.percentile_approx("in_links", probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "in_links")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("in_links").cast("bigint").alias("in_links"),
    )
