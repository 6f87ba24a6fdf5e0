"""Side files read by every task: stop-word lists, member lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lookup(spark: SparkSession, path: str, dtype: str = "string") -> DataFrame:
    """One row per distinct line of a side file, column ``value``; entries are not trimmed."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast(dtype).alias("value")).distinct()


def stop_word_lists(stop_words: DataFrame) -> DataFrame:
    """Distinct ``(list_name, word)`` entries, exactly as written: untrimmed, case kept, blanks included."""
    return stop_words.select("list_name", "word").distinct()


def stop_list(stop_words: DataFrame, list_name: str) -> DataFrame:
    """The entries of one named list as a one-column (``word``) DataFrame."""
    return stop_words.where(F.col("list_name") == F.lit(list_name)).select("word").distinct()
