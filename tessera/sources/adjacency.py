"""Adjacency lines of a link graph: ``page: target target ...`` or ``page target target ...``.

A line is blank when nothing is left after removing spaces and tabs at both ends; blank lines are
skipped. Otherwise the trimmed line is split at runs of spaces. It is valid when the first token is a
page id, optionally followed by one ``:``, and every other token is a target id, an id being 1 to 18
ASCII digits (so it always fits a ``bigint``). Invalid non-blank lines are quarantined, never dropped
silently and never half-parsed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import trim_blanks

log = logging.getLogger(__name__)

# Shape of a valid trimmed line: digits, an optional colon, then (after a space) only digits and spaces.
# Together with "no run of 19 digits" this is "an id, optional colon, then ids separated by runs of
# spaces, each id 1 to 18 digits", checked without repeated groups, so very long lines cannot
# exhaust the regex engine's stack.
LINE_SHAPE = r"^[0-9]+:?( [ 0-9]*)?\z"
ID_TOO_LONG = "[0-9]{19}"


def classify_link_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` ('blank', 'valid', 'invalid'), ``page_id`` and ``targets`` to each line.

    ``page_id`` and ``targets`` are null unless the line is valid. Targets keep line order,
    duplicates and self-links.
    """
    t = trim_blanks(line_col)
    ok = t.rlike(LINE_SHAPE) & ~t.rlike(ID_TOO_LONG)
    status = F.when(t == "", F.lit("blank")).when(ok, F.lit("valid")).otherwise(F.lit("invalid"))
    classified = lines.select("*", t.alias("_t")).select("*", status.alias("status"))
    # Split at runs of spaces; the head keeps its optional colon. Array casts stay inside generated code.
    toks = F.split(F.col("_t"), " +")
    valid = F.col("status") == "valid"
    head = F.regexp_replace(toks.getItem(0), ":", "")
    rest = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    return classified.select(
        *lines.columns,
        "status",
        F.when(valid, head.cast("bigint")).alias("page_id"),
        F.when(valid, rest.cast("array<bigint>")).alias("targets"),
    )


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Valid adjacency lines as ``(line_no, page_id, targets)``; one row per valid line."""
    return classify_link_lines(lines).where(F.col("status") == "valid").select("line_no", "page_id", "targets")


def link_line_rejects(lines: DataFrame) -> DataFrame:
    """The quarantine: every non-blank line that is not valid, as ``(line_no, line)`` exactly as stored."""
    return classify_link_lines(lines).where(F.col("status") == "invalid").select("line_no", "line")


def quarantine_link_lines(lines: DataFrame, path: str) -> int:
    """Write the rejected lines as Parquet to ``path`` and report their number."""
    rejects = link_line_rejects(lines)
    rejects.write.mode("errorifexists").parquet(path)
    n = rejects.sparkSession.read.parquet(path).count()
    log.warning("adjacency lines quarantined: %d (in %s)", n, path)
    return n


def read_adjacency(spark, path: str) -> DataFrame:
    """Parse an adjacency text file or folder: ``(line_no, page_id, targets)`` of its valid lines.

    ``line_no`` is a unique id per line (increasing within each file split, not dense).
    """
    from tessera.sources.text import read_lines

    lines = read_lines(spark, path).select(F.monotonically_increasing_id().alias("line_no"), F.col("text").alias("line"))
    return parse_link_lines(lines)
