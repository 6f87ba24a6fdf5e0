"""Ranked text search: an inverted index stored as Parquet, and queries answered from it alone (BM25 scores).

An index folder holds

- ``documents (doc, text)``: each distinct text, numbered in the order of the texts;
- ``postings (word, doc, f, m)``: how often each word occurs in a document, and the document's number of words,
  sorted by word so that a query reads few row groups;
- ``totals (documents, mean_words)``: one row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.plans import materialize, number_rows
from tessera.operators.words import normalize_words, remove_stop_words, tokenize

TEXT_WEIGHT, LENGTH_WEIGHT = 1.2, 0.75  # the usual k1 and b


def content_words(stop_words: DataFrame | Iterable[str]) -> Callable[[DataFrame, str], DataFrame]:
    """How to split texts: ``(texts, key) -> (key, word)`` without stop words."""
    return lambda texts, key: remove_stop_words(normalize_words(tokenize(texts, "text", keep=[key])), stop_words)


def write_index(texts: DataFrame, path: str, split: Callable[[DataFrame, str], DataFrame]) -> None:
    """Index the distinct values of ``text``; those without words are no documents."""
    documents = number_rows(texts.select("text").where("text IS NOT NULL").distinct(), F.col("text").asc(), name="doc")
    documents.write.parquet(f"{path}/documents")
    spark = texts.sparkSession
    found = split(spark.read.parquet(f"{path}/documents"), "doc").repartition("doc")
    length = F.sum("f").over(Window.partitionBy("doc"))
    postings = found.groupBy("doc", "word").agg(F.count(F.lit(1)).alias("f")).select("word", "doc", "f", length.alias("m"))
    stored = materialize(postings, "postings")
    stored.repartitionByRange("word", "doc").sortWithinPartitions("word", "doc").write.parquet(f"{path}/postings")
    totals = stored.agg(F.count_distinct("doc").alias("documents"), F.sum("f").alias("words"))
    totals.select("documents", (F.col("words") / F.col("documents")).alias("mean_words")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, queries: Iterable[str], split: Callable[[DataFrame, str], DataFrame], n: int = 10) -> DataFrame:
    """``(query, position, text, score)``: the ``n`` best documents for each query, equal scores in the order of the texts.

    A word counts more the fewer documents hold it, and the more often it occurs in a document of few words.
    Scores are rounded to 6 decimals. Queries without a match give no row.
    """
    asked = spark.createDataFrame([(q, q) for q in dict.fromkeys(queries)], "query string, text string")
    asked = split(asked, "query").distinct()
    wanted = [r.word for r in asked.select("word").distinct().collect()]  # as many as the caller's queries hold
    postings = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(wanted))
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total, mean = spark.read.parquet(f"{path}/totals").first()
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    k, b = TEXT_WEIGHT, LENGTH_WEIGHT
    weight = rarity * (k + 1) * F.col("f") / (F.col("f") + k * (1 - b) + F.col("m") * (k * b / (mean or math.inf)))
    scores = postings.join(F.broadcast(asked.join(holders, "word")), "word").groupBy("query", "doc").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc")
    top = scores.withColumn("position", F.row_number().over(best).cast("bigint")).where(F.col("position") <= n)
    return spark.read.parquet(f"{path}/documents").join(F.broadcast(top), "doc").select("query", "position", "text", "score")
