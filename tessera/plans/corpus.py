"""Batch word counts over the stream text corpus (table ``stream_lines``), every delivered row counted.

These are the batch counterparts of the streaming counters: the sorted full count with global
positions, the tuple-line output, and the top-N with ties to the larger word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.plans import materialize
from tessera.operators import words
from tessera.plans.common import output_dir, positioned, stop_words
from tessera.session import read_table
from tessera.sources.text import tuple_line, write_key_values, write_lines, write_tuples


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_lines")


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)``: batch tokens, trimmed and lowercased, no stop words removed."""
    return words.word_count(corpus(spark, data_dir), "text")


def spark_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every word and write one ``(word,count)`` line per word."""
    counts = materialize(corpus_counts(spark, data_dir), "counts")
    write_tuples(counts, output_dir(spark, "spark_word_count_job", out_dir), "word", "cnt")
    return counts


def spark_sorted_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(position, cnt, word)`` by descending count then word; written as ``(count,word)`` lines in order."""
    ranked = words.sort_by_count(corpus_counts(spark, data_dir), count_first=True)
    write_tuples(positioned(ranked), output_dir(spark, "spark_sorted_word_count_job", out_dir), "cnt", "word")
    return ranked


def scala_sorted_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(position, word, cnt)`` by descending count then word; written as ``(word,count)`` lines in order."""
    ranked = words.sort_by_count(corpus_counts(spark, data_dir))
    write_tuples(positioned(ranked), output_dir(spark, "scala_sorted_word_count_job", out_dir), "word", "cnt")
    return ranked


def content_counts(spark: SparkSession, data_dir: str, list_name: str = "batch") -> DataFrame:
    return words.content_word_count(corpus(spark, data_dir), stop_words(spark, data_dir, list_name), "text")


def content_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts without the batch stop words, written as ``word<TAB>count`` lines."""
    counts = materialize(content_counts(spark, data_dir), "counts")
    write_key_values(counts, output_dir(spark, "content_word_count_job", out_dir), "word", "cnt")
    return counts


def top_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """``(position, word, cnt)``: top ``n`` non-stop words, ties to the larger word; one ordered file."""
    top = materialize(words.top_words(content_counts(spark, data_dir), n, ties="desc"), "top")
    write_key_values(positioned(top), output_dir(spark, "top_count_job", out_dir), "word", "cnt", single_file=True)
    return top


def tuple_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(line)``: ``(word,count)`` text of every word count, also written as text files."""
    lines = materialize(corpus_counts(spark, data_dir).select(tuple_line("word", "cnt").alias("line")), "lines")
    write_lines(lines, "line", output_dir(spark, "tuple_text_export", out_dir))
    return lines


def split_stream_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, word)``: the stream tokenizer over every delivered row, case kept."""
    return words.split_words(corpus(spark, data_dir), "text", keep=["line_id"]).select("line_id", "word")


