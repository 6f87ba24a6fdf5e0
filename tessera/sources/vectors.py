"""Headerless CSV vector lines: ``name,v1,...,vk`` and ``v1,...,vk,label``.

A line that is empty after removing blanks is skipped. Other lines are split at every comma (no CSV
quoting: a name keeps its double quotes). A line is valid when it has the expected number of fields
and every numeric field is a decimal number; invalid non-blank lines are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import trim_control

# A decimal number as the original parsers accepted it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _fields(line: str) -> Column:
    return F.split(F.col(line), ",", -1)


def _numbers_ok(fields: Column, start: int, count: int) -> Column:
    part = F.slice(fields, start, count)
    return F.forall(part, lambda x: F.trim(x).rlike(DECIMAL))


def _to_doubles(fields: Column, start: int, count: int) -> Column:
    return F.transform(F.slice(fields, start, count), lambda x: F.trim(x).cast("double"))


def classify_named_vectors(lines: DataFrame, width: int = 11, line: str = "line") -> DataFrame:
    """Add ``status``, ``name`` and ``features`` (``width`` doubles) to each name-plus-numbers line."""
    f = _fields(line)
    blank = trim_control(line) == ""
    ok = (F.size(f) == width + 1) & _numbers_ok(f, 2, width)
    status = F.when(blank, "blank").when(ok, "valid").otherwise("invalid")
    out = lines.withColumn("status", status)
    valid = F.col("status") == "valid"
    return out.withColumn("name", F.when(valid, f.getItem(0))).withColumn(
        "features", F.when(valid, _to_doubles(f, 2, width))
    )


def parse_named_vectors(lines: DataFrame, width: int = 11) -> DataFrame:
    """Valid lines as ``(line_no, name, features)``; names keep their quotes, repeats stay separate rows."""
    return (
        classify_named_vectors(lines, width).where(F.col("status") == "valid").select("line_no", "name", "features")
    )


def classify_labeled_vectors(lines: DataFrame, width: int = 8, line: str = "line") -> DataFrame:
    """Add ``status``, ``features`` (``width`` doubles) and ``label`` (the last number) to each line."""
    f = _fields(line)
    blank = trim_control(line) == ""
    ok = (F.size(f) == width + 1) & _numbers_ok(f, 1, width + 1)
    status = F.when(blank, "blank").when(ok, "valid").otherwise("invalid")
    out = lines.withColumn("status", status)
    valid = F.col("status") == "valid"
    return out.withColumn("features", F.when(valid, _to_doubles(f, 1, width))).withColumn(
        "label", F.when(valid, F.trim(f.getItem(width)).cast("double"))
    )


def parse_labeled_vectors(lines: DataFrame, width: int = 8, label_sets: tuple[str, ...] = ("train",)) -> DataFrame:
    """Valid lines as ``(line_no, set_name, features, label)``.

    The label is kept for the sets in ``label_sets`` and null for the others (test lines, whose last
    field is discarded).
    """
    parsed = classify_labeled_vectors(lines, width).where(F.col("status") == "valid")
    return parsed.select(
        "line_no",
        "set_name",
        "features",
        F.when(F.col("set_name").isin(*label_sets), F.col("label")).cast("double").alias("label"),
    )


def vector_line_rejects(spec_lines: DataFrame, labeled_lines: DataFrame) -> DataFrame:
    """Quarantine of both vector files: ``(source, line_no, line)`` for every non-blank invalid line."""
    spec, lab = named_vector_rejects(spec_lines), labeled_vector_rejects(labeled_lines)
    return spec.select(F.lit("spec_lines").alias("source"), "line_no", "line").unionByName(
        lab.select(F.lit("labeled_lines").alias("source"), "line_no", "line")
    )


def named_vector_rejects(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` of the non-blank lines that are no named vector."""
    return classify_named_vectors(lines).where(F.col("status") == "invalid").select("line_no", "line")


def labeled_vector_rejects(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` of the non-blank lines that are no labelled vector."""
    return classify_labeled_vectors(lines).where(F.col("status") == "invalid").select("line_no", "line")


def _numbered_lines(spark, path: str) -> DataFrame:
    from tessera.sources.text import read_lines

    return read_lines(spark, path).select(F.monotonically_increasing_id().alias("line_no"), F.col("text").alias("line"))


def read_named_vectors(spark, path: str, width: int = 11) -> DataFrame:
    """Parse a headerless ``name,v1,...`` CSV text file or folder into ``(line_no, name, features)``."""
    return parse_named_vectors(_numbered_lines(spark, path), width)


def read_labeled_vectors(spark, path: str, keep_label: bool = True, width: int = 8) -> DataFrame:
    """Parse a headerless ``v1,...,label`` CSV text file or folder into ``(line_no, features[, label])``.

    With ``keep_label=False`` the last field is read but discarded, as for test sets.
    """
    lines = _numbered_lines(spark, path).withColumn("set_name", F.lit("train" if keep_label else "test"))
    parsed = parse_labeled_vectors(lines, width)
    return parsed.select("line_no", "features", "label") if keep_label else parsed.select("line_no", "features")
