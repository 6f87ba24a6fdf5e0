"""Seeded sampling with replacement: exactly ``n`` draws, repeatable for a seed string.

Draw ``i`` reads the first 15 hex digits of ``md5(seed + ':' + i)`` as an unsigned integer ``h`` and
takes the row whose 0-based rank in ascending index order is ``h mod N``. Nothing depends on how the
table is stored or split: draws are computed from ``spark.range(n)`` and matched to rows by rank.

Ranks come without a single-task global window. When the unique index is dense (``max - min + 1``
equals the row count) the rank is ``index - min``. Otherwise the index column alone is range-sorted and
numbered, and the drawn index values are joined back to their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.plans import number_rows

DEFAULT_SEED = "alpha-7"
DEFAULT_DRAWS = 10_000


def canonical_seed(seed: str) -> str:
    """Seeds that differ only in case or outer blanks select the same rows."""
    return seed.strip().lower()


def draws(spark: SparkSession, seed: str, n: int, population: int) -> DataFrame:
    """``(draw, rank)`` for draws ``0 .. n-1`` over a population of ``population`` rows."""
    s = canonical_seed(seed)
    h = F.conv(F.substring(F.md5(F.concat(F.lit(s + ":"), F.col("id").cast("string"))), 1, 15), 16, 10)
    return spark.range(n).select(
        F.col("id").alias("draw"), F.pmod(h.cast("decimal(20,0)"), F.lit(population)).cast("bigint").alias("rank")
    )


def row_ranks(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """``(rank, <index_col>)``: 0-based rank of each value of a unique column in ascending order; also their count.

    A gapless column gives its ranks by subtraction. Otherwise the column alone is sorted and numbered.
    """
    keys = df.select(index_col)
    n, low, high = keys.agg(F.count(F.lit(1)), F.min(index_col), F.max(index_col)).first()
    if n == 0 or high - low + 1 == n:
        return keys.select((F.col(index_col) - F.lit(low)).cast("bigint").alias("rank"), index_col), n
    return number_rows(keys, F.col(index_col)).select((F.col("position") - 1).alias("rank"), index_col), n


def seeded_sample(df: DataFrame, index_col: str, seed: str = DEFAULT_SEED, n: int = DEFAULT_DRAWS) -> DataFrame:
    """Exactly ``n`` uniform draws with replacement: ``(draw, <columns of df>)``; a row may repeat."""
    ranks, population = row_ranks(df, index_col)
    if population == 0:
        return df.limit(0).select(F.lit(None).cast("bigint").alias("draw"), *df.columns)
    picks = draws(df.sparkSession, seed, n, population).join(ranks, "rank").select("draw", index_col)
    return picks.join(df, index_col).select("draw", *df.columns)


def sampled_top_words(
    df: DataFrame,
    index_col: str,
    stop_words,
    seed: str = DEFAULT_SEED,
    draws: int = DEFAULT_DRAWS,
    n: int = 20,
    col: str = "text",
) -> DataFrame:
    """``(position, word, cnt)``: top ``n`` non-stop words of ``draws`` seeded draws of the rows of ``df``.

    A row drawn k times counts k times; ties go to the smaller word.
    """
    from tessera.operators.words import content_word_count, top_words

    drawn = seeded_sample(df, index_col, seed, draws)
    return top_words(content_word_count(drawn, stop_words, col), n, ties="asc")
