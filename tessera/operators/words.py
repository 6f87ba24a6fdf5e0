"""Word operators: tokenize, normalize, stop-word removal, counting, top-N and top-N statistics.

Every step is a built-in expression or aggregate. A word count is one ``Generate`` feeding a partial
``HashAggregate`` before the shuffle, so a word that makes up a third of all tokens is combined inside
each task and crosses the network once per task, not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.plans import bounded_broadcast, number_rows
from tessera.functions.text import (
    BATCH_DELIMITERS,
    STREAM_TOKEN_PATTERN,
    normalize,
    token_pattern,
    tokens,
    trim_control,
)


def tokenize(
    df: DataFrame,
    col: str = "text",
    delimiters: str | Iterable[str] = BATCH_DELIMITERS,
    keep: Iterable[str] = (),
    out: str = "token",
    position: str | None = None,
) -> DataFrame:
    """One row per maximal run of non-delimiter characters of ``col`` (a character set, not a regex).

    ``keep`` lists columns carried along; ``position`` names an optional 1-based token number.
    Lines without tokens give no row.
    """
    return _explode(df, tokens(col, token_pattern(delimiters)), keep, out, position)


def split_words(df: DataFrame, col: str = "text", keep: Iterable[str] = (), out: str = "word") -> DataFrame:
    """The stream tokenizer: cut at whitespace, digits and most punctuation (not ``-`` or ``|``);
    trim control characters, drop empty words, keep case."""
    exploded = _explode(df, tokens(col, STREAM_TOKEN_PATTERN), keep, "_raw", None)
    return drop_blank(exploded.withColumn(out, trim_control("_raw")).drop("_raw"), out)


def _explode(df: DataFrame, arr: Column, keep: Iterable[str], out: str, position: str | None) -> DataFrame:
    keep = list(keep)
    if position:
        return df.select(*keep, F.posexplode(arr).alias("_pos", out)).select(
            *keep, (F.col("_pos") + 1).cast("bigint").alias(position), out
        )
    return df.select(*keep, F.explode(arr).alias(out))


def normalize_words(df: DataFrame, col: str = "token", out: str = "word") -> DataFrame:
    """Trim characters U+0000 to U+0020 at both ends and lowercase; drop the words left empty."""
    res = df.withColumn(out, normalize(col))
    if col != out:
        res = res.drop(col)
    return drop_blank(res, out)


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is empty."""
    return df.where(F.length(col) > 0)


def remove_stop_words(df: DataFrame, stop_words: DataFrame | Iterable[str], col: str = "word") -> DataFrame:
    """Drop rows whose ``col`` equals an entry exactly (entries are compared as written).

    ``stop_words`` is a one-column DataFrame or a literal list. A table is joined with a left anti
    join, broadcast when its size is within the checked bound; a list becomes an ``INSET`` filter.
    """
    if isinstance(stop_words, DataFrame):
        entries = stop_words.select(F.col(stop_words.columns[0]).alias("_stop")).distinct()
        return df.join(bounded_broadcast(entries), F.col(col) == F.col("_stop"), "left_anti")
    words = list(dict.fromkeys(stop_words))
    return df.where(~F.col(col).isin(words)) if words else df


def count_words(words: DataFrame, col: str = "word") -> DataFrame:
    """``(word, cnt)``: occurrences per distinct word."""
    return words.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def word_count(df: DataFrame, col: str = "text", delimiters: str | Iterable[str] = BATCH_DELIMITERS) -> DataFrame:
    """Tokenize, trim and lowercase, then count every word; no stop words are removed."""
    return count_words(normalize_words(tokenize(df, col, delimiters)))


def content_word_count(
    df: DataFrame,
    stop_words: DataFrame | Iterable[str] | None = None,
    col: str = "text",
    delimiters: str | Iterable[str] = BATCH_DELIMITERS,
) -> DataFrame:
    """``word_count`` without stop words: the given list or table, else the built-in batch list."""
    if stop_words is None:
        from tessera.functions.text import batch_stop_words

        stop_words = batch_stop_words()
    words = normalize_words(tokenize(df, col, delimiters))
    return count_words(remove_stop_words(words, stop_words))


def title_count(
    df: DataFrame,
    col: str,
    delimiters: str | Iterable[str],
    stop_words: DataFrame | Iterable[str],
) -> DataFrame:
    """Content word count with the delimiter set and the stop list both supplied at run time."""
    return content_word_count(df, stop_words, col, delimiters)


def top_n(df: DataFrame, order: list[Column], n: int, position: str | None = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` (fewer if there are fewer); optional 1-based ``position``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``n`` and one task merges them,
    so only ``n`` rows per task cross the network.
    """
    top = df.orderBy(*order).limit(n)
    if position is None:
        return top
    # The window sees at most n rows.
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        position, *df.columns
    )


def top_words(counts: DataFrame, n: int = 10, ties: str = "desc") -> DataFrame:
    """Top ``n`` words by count; ties go to the larger word (``ties='desc'``) or the smaller (``'asc'``)."""
    word_order = F.col("word").desc() if ties == "desc" else F.col("word").asc()
    return top_n(counts, [F.col("cnt").desc(), word_order], n)


def sort_by_count(counts: DataFrame, count_first: bool = False, position: str = "position") -> DataFrame:
    """All words by descending count, then ascending word, with a global 1-based position; no limit."""
    cols = ["cnt", "word"] if count_first else ["word", "cnt"]
    numbered = number_rows(counts.select(*cols), F.col("cnt").desc(), F.col("word").asc(), name=position)
    return numbered


def top_n_statistics(values: DataFrame, col: str = "cnt") -> DataFrame:
    """Integer mean, sum, min, max and variance of ``col``, in exact integer arithmetic.

    ``mean = sum div n`` (truncated) and ``var = sum((x - mean)^2) div n`` using that truncated mean,
    which is not the floor of the population variance (3, 1, 1 gives 1, not 0). The squared deviations
    are expanded as ``sum(x^2) - 2 mean sum(x) + n mean^2``, so one aggregation pass suffices; the
    intermediate sums are 38-digit decimals and cannot overflow. Empty input gives one row of nulls.
    """
    x = F.col(col).cast("decimal(38,0)")
    agg = values.agg(
        F.sum(x).alias("s"), F.sum(x * x).alias("sq"), F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")
    )
    mean = F.expr("s div n")
    withmean = agg.withColumn("mean", F.when(F.col("n") > 0, mean))
    return withmean.select(
        F.col("mean").cast("bigint").alias("mean"),
        F.col("s").cast("bigint").alias("sum"),
        F.col("lo").cast("bigint").alias("min"),
        F.col("hi").cast("bigint").alias("max"),
        F.when(F.col("n") > 0, F.expr("cast(sq - 2 * mean * s + cast(n as decimal(19,0)) * mean * mean as decimal(38,0)) div n"))
        .cast("bigint")
        .alias("var"),
    )


def statistics_lines(stats: DataFrame) -> DataFrame:
    """The five ``label<TAB>value`` report lines, in the order Mean, Sum, Min, Max, Var."""
    labelled = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.lit(label).alias("label"), F.col(c).alias("v"))
                    for i, (label, c) in enumerate(
                        [("Mean", "mean"), ("Sum", "sum"), ("Min", "min"), ("Max", "max"), ("Var", "var")]
                    )
                ]
            )
        ).alias("s")
    )
    line = F.concat_ws("\t", "s.label", F.coalesce(F.col("s.v").cast("string"), F.lit("null")))
    return labelled.select(F.col("s.i").alias("i"), line.alias("line")).orderBy("i").select("line")
