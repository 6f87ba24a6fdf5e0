"""Jobs over the link graph (table ``link_lines``) and the league side table (``league_pages``).

Every job parses the adjacency lines the same way (``tessera.sources.adjacency``); malformed lines
never contribute ids. The jobs that publish output also quarantine the malformed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.plans import materialize
from tessera.operators import links
from tessera.plans.common import output_dir, positioned
from tessera.session import fresh_dir, read_table
from tessera.sources.adjacency import link_line_rejects as rejects_of
from tessera.sources.adjacency import parse_link_lines as parse_lines
from tessera.sources.adjacency import quarantine_link_lines
from tessera.sources.text import write_key_values


def link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_lines")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed valid lines ``(line_no, page_id, targets)``."""
    return parse_lines(link_lines(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str, job: str) -> int:
    """Write the malformed adjacency lines of a job's run to the quarantine folder; return their count."""
    return quarantine_link_lines(link_lines(spark, data_dir), fresh_dir(spark, "quarantine", job))


def parse_link_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``(line_no, page_id, targets)`` of every valid line; malformed lines are quarantined and counted."""
    quarantine_link_lines(link_lines(spark, data_dir), quarantine_dir or fresh_dir(spark, "quarantine", "link_lines"))
    return pages(spark, data_dir)


def link_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, line)``: every non-blank line that is not a valid page line."""
    return rejects_of(link_lines(spark, data_dir))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)``: one row per link, duplicates and self-links kept."""
    return links.to_edges(pages(spark, data_dir))


def all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id)``: every page heading a valid line or named as a target."""
    return links.all_pages(pages(spark, data_dir))


def page_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, in_links)`` for every page, 0 for pages without incoming links."""
    return links.in_degree(pages(spark, data_dir))


def orphan_pages_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(page_id)``: pages with their own line and no incoming link, written one id per line."""
    quarantine(spark, data_dir, "orphan_pages_job")
    orphans = materialize(links.orphan_pages(pages(spark, data_dir)), "orphans")
    write_key_values(orphans, output_dir(spark, "orphan_pages_job", out_dir), "page_id")
    return orphans


def top_popular_links_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """``(position, page_id, in_links)``: the ``n`` most linked pages, ties to the larger id; one file."""
    quarantine(spark, data_dir, "top_popular_links_job")
    top = materialize(links.top_linked_pages(links.in_degree(pages(spark, data_dir)), n), "top")
    out = output_dir(spark, "top_popular_links_job", out_dir)
    write_key_values(positioned(top), out, "page_id", "in_links", single_file=True)
    return top


def league(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "league_pages", spread=False)


def popularity_league_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(page_id, rank)``: league members ranked by how many members have strictly fewer in-links.

    Written as ``page<TAB>rank`` lines ordered by in-links, then page id.
    """
    ranked = materialize(links.popularity_league(pages(spark, data_dir), league(spark, data_dir)), "ranked")
    ordered = ranked.orderBy("in_links", "page_id").coalesce(1)
    write_key_values(ordered, output_dir(spark, "popularity_league_job", out_dir), "page_id", "rank", single_file=True)
    return ranked.select("page_id", "rank")


def league_in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, in_links)`` of the league members that are pages of the graph."""
    return links.member_in_degree(pages(spark, data_dir), league(spark, data_dir))


def in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(in_links, pages)``: number of pages per in-link count."""
    return links.count_histogram(links.in_degree(pages(spark, data_dir)), "in_links")


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(p, in_links)``: approximate 50th, 90th, 99th and 99.9th percentiles of the in-link counts."""
    return links.degree_quantiles(links.in_degree(pages(spark, data_dir)))


