"""Word pairs and word forms: phrases that occur more often than chance explains, and likely misspellings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.plans import materialize
from tessera.functions.text import BATCH_DELIMITERS, normalize, token_pattern, tokens
from tessera.operators.words import remove_stop_words


def word_pairs(df: DataFrame, stop_words: DataFrame | Iterable[str], col: str = "text", delimiters: str | Iterable[str] = BATCH_DELIMITERS) -> DataFrame:
    """``(first, second)``: every two neighbouring words of a line, neither of them a stop word."""
    found = F.filter(F.transform(tokens(col, token_pattern(delimiters)), normalize), lambda w: F.length(w) > 0)
    n = F.size("w")
    pair = F.arrays_zip(F.slice("w", F.lit(1), F.greatest(n - 1, F.lit(0))).alias("first"), F.slice("w", F.lit(2), F.greatest(n - 1, F.lit(0))).alias("second"))
    pairs = df.select(found.alias("w")).select(F.inline(pair)).toDF("first", "second")
    return remove_stop_words(remove_stop_words(pairs, stop_words, "first"), stop_words, "second")


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How little chance explains that two events coincide ``both`` times (Dunning's log-likelihood ratio).

    Twice the sum of O ln(O/E) over the four cells of a contingency table; over 10.83, chance is below 0.1%.
    """
    both, first, second, total = (c.cast("double") for c in (both, first, second, total))

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    rest = total - first - second + both
    others, not_second = total - first, total - second
    return 2 * (cell(both, first, second) + cell(first - both, first, not_second) + cell(second - both, others, second) + cell(rest, others, not_second))


def phrases(pairs: DataFrame, min_cnt: int = 2, min_score: float = 10.83) -> DataFrame:
    """``(first, second, cnt, score)``: pairs that are more frequent than their words' frequencies explain."""
    counts = materialize(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt")), "pairs")
    total = F.lit(counts.agg(F.sum("cnt")).first()[0] or 0)
    frequent = counts.where(F.col("cnt") >= min_cnt)
    for end in ("first", "second"):
        frequent = frequent.join(counts.groupBy(end).agg(F.sum("cnt").alias(f"_{end}")), end)
    exact = lambda c: c.cast("decimal(19,0)")
    linked = frequent.where(exact(F.col("cnt")) * exact(total) > exact(F.col("_first")) * exact(F.col("_second")))
    score = log_likelihood(F.col("cnt"), F.col("_first"), F.col("_second"), total)
    return linked.select("first", "second", "cnt", score.alias("score")).where(F.col("score") >= min_score)


def misspellings(counts: DataFrame, min_length: int = 5, ratio: int = 10) -> DataFrame:
    """``(word, cnt, meant, meant_cnt)``: words one slip from a word at least ``ratio`` times as frequent, with the best such word.

    A slip inserts, drops or replaces a character, or swaps two neighbours. No two words are compared. Each word is
    listed without each of its characters: what is left may itself be a word, and words with the same remainder and
    gap differ in one character. The most frequent of these is all that the others need to know, so ``ratio`` must be
    above 1. Swapped forms are looked up.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counts = materialize(counts.select("word", "cnt"), "word_counts")
    entry = F.struct("cnt", "word")
    long = counts.where(F.length("word") >= min_length).select("word", "cnt", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("gap"))
    before, after = F.expr("substring(word, 1, gap - 1)"), F.expr("substring(word, gap + 1)")
    short = materialize(long.select("word", "cnt", "gap", F.concat(before, after).alias("rest")), "shortened")
    # as many words as there are characters to fill the gap
    replaced = short.select("word", F.max(entry).over(Window.partitionBy("rest", "gap")).alias("meant"))
    known = counts.select(F.col("word").alias("rest"), F.col("cnt").alias("rest_cnt"))
    dropped = short.join(known, "rest").select("word", entry.alias("longer"), F.struct(F.col("rest_cnt").alias("cnt"), F.col("rest").alias("word")).alias("shorter"))
    either = F.array(F.struct("word", F.col("shorter").alias("meant")), F.struct(F.col("shorter.word").alias("word"), F.col("longer").alias("meant")))
    swapped = F.expr("concat(substring(word, 1, gap - 1), substring(word, gap + 1, 1), substring(word, gap, 1), substring(word, gap + 2))")
    swaps = long.where(F.col("gap") < F.length("word")).select("word", swapped.alias("rest")).join(known, "rest")
    swaps = swaps.select("word", F.struct(F.col("rest_cnt").alias("cnt"), F.col("rest").alias("word")).alias("meant"))
    found = replaced.unionByName(dropped.select(F.inline(either))).unionByName(swaps).where("meant.word <> word")
    best = found.groupBy("word").agg(F.max("meant").alias("meant"))
    likely = counts.where(F.length("word") >= min_length).join(best, "word").where(F.col("meant.cnt") >= F.col("cnt") * ratio)
    return likely.select("word", "cnt", F.col("meant.word").alias("meant"), F.col("meant.cnt").alias("meant_cnt"))
