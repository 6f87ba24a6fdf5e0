"""Approximate aggregates with stated error bounds.

- ``approx_distinct``: HyperLogLog++ (``approx_count_distinct``); the relative standard error is a
  parameter, the registers are merged across tasks, and no word list is ever built. The default
  ``rsd=0.007`` gives 2^15 registers, a standard error of about 0.57%, so a 2% bound is 3.5 standard
  errors away.
- ``heavy_hitters``: a frequent-items sketch (``approx_top_k``) of bounded size in each task, merged in
  one aggregate. Every estimate is an overcount by at most 3.5 over the sketch's table size as a share
  of all words, so no exact count of every word is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str = "word", rsd: float = 0.007, out: str = "words") -> DataFrame:
    """One row: the estimated number of distinct values of ``col`` (as a double)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def heavy_hitters(words: DataFrame, support: float = 0.002, error: float = 0.0005, col: str = "word") -> DataFrame:
    """Words whose share of all words may reach ``support``, with overcounted estimates ``cnt``.

    With ``T`` words in all, every estimate lies within ``error * T`` above the true count. Reported are the
    words with an estimate of at least ``support * T``, so every word with a true count of that size is
    reported and no word under ``(support - error) * T``. Nulls are no words.
    """
    if not 0 < error < support:
        raise ValueError("error must be above 0 and below support")
    # A sketch table is filled to three quarters, and its error is 3.5 over its size.
    tracked = math.ceil(3.5 / error * 0.75)
    most = math.ceil(1 / (support - error))  # no more words can have estimates that large
    found = words.where(F.col(col).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(col), F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("total")
    )
    items = found.select("total", F.inline("top")).where(F.col("count") >= F.lit(support) * F.col("total"))
    return items.select(F.col("item").alias("word"), F.col("count").alias("cnt"))
