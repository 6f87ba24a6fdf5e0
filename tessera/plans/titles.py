"""Jobs over the title corpus (table ``titles``: ``line_no``, ``text``) and the stop-word side table.

Words are maximal runs outside the batch delimiter set, trimmed of control characters and
lowercased; stop words are the ``batch`` list of ``stop_words``, compared exactly as written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.plans import materialize
from tessera.functions.text import BATCH_DELIMITERS, trim_control
from tessera.operators import phrases, sample, search, sketch, words
from tessera.plans.common import output_dir, positioned, stop_words
from tessera.session import read_table
from tessera.sources.lookup import stop_word_lists
from tessera.sources.text import write_key_values, write_lines

# Delimiters of the custom title count: blank, tab and underscore only.
BLANK_UNDERSCORE_DELIMITERS = " \t_"

# Queries of the title search: common and rare words, other scripts, capitals, punctuation, and stop words alone.
SEARCH_QUERIES = ("first way", "Grüt sélvar", "the PORTAL home", "café-bar", "夜河", "of the")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def tokenize_titles(spark: SparkSession, data_dir: str, delimiters: str = BATCH_DELIMITERS) -> DataFrame:
    """``(line_no, token_no, token)``: raw tokens of each title line, numbered from 1 within the line."""
    return words.tokenize(titles(spark, data_dir), "text", delimiters, keep=["line_no"], position="token_no")


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, token_no, word)``: tokens trimmed and lowercased, the empty ones dropped."""
    return words.normalize_words(tokenize_titles(spark, data_dir)).select("line_no", "token_no", "word")


def remove_stop_words(spark: SparkSession, data_dir: str, list_name: str = "batch") -> DataFrame:
    """``(line_no, token_no, word)`` without the stop words."""
    return words.remove_stop_words(normalize_words(spark, data_dir), stop_words(spark, data_dir, list_name))


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, text)``: lines trimmed of U+0000 to U+0020 at both ends, empty ones dropped."""
    t = titles(spark, data_dir).select("line_no", trim_control("text").alias("text"))
    return words.drop_blank(t, "text")


def title_counts(
    spark: SparkSession, data_dir: str, delimiters: str = BATCH_DELIMITERS, list_name: str = "batch"
) -> DataFrame:
    """``(word, cnt)`` over every title line, stop words removed."""
    return words.content_word_count(
        titles(spark, data_dir), stop_words(spark, data_dir, list_name), "text", delimiters
    )


def title_count_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delimiters: str = BATCH_DELIMITERS,
    list_name: str = "batch",
) -> DataFrame:
    """Count every non-stop title word and write ``word<TAB>count`` lines.

    The stop list and the delimiter set are run-time parameters. The counts are stored once, so
    writing them and returning them do not count twice.
    """
    counts = materialize(title_counts(spark, data_dir, delimiters, list_name), "counts")
    write_key_values(counts, output_dir(spark, "title_count_job", out_dir), "word", "cnt")
    return counts


def title_count_custom_delimiters(
    spark: SparkSession, data_dir: str, delimiters: str = BLANK_UNDERSCORE_DELIMITERS
) -> DataFrame:
    """Title word counts with a caller-chosen delimiter set (default: blank, tab, underscore)."""
    return title_counts(spark, data_dir, delimiters)


def top_titles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """``(position, word, cnt)``: the ``n`` most frequent non-stop words, ties to the larger word,
    written as one ordered ``word<TAB>count`` file."""
    top = materialize(words.top_words(title_counts(spark, data_dir), n, ties="desc"), "top")
    write_key_values(positioned(top), output_dir(spark, "top_titles_job", out_dir), "word", "cnt", single_file=True)
    return top


def top_title_statistics_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """``(mean, sum, min, max, var)`` of the top ``n`` title counts, written as five labelled lines."""
    top = words.top_words(title_counts(spark, data_dir), n, ties="desc")
    stats = materialize(words.top_n_statistics(top), "stats")
    write_lines(words.statistics_lines(stats), "line", output_dir(spark, "top_title_statistics_job", out_dir), True)
    return stats


def approx_distinct_title_words(spark: SparkSession, data_dir: str, rsd: float = 0.007) -> DataFrame:
    """``(words)``: HyperLogLog estimate of the number of distinct non-stop title words."""
    ws = words.remove_stop_words(
        words.normalize_words(words.tokenize(titles(spark, data_dir), "text")), stop_words(spark, data_dir, "batch")
    )
    return sketch.approx_distinct(ws, "word", rsd)


def approx_heavy_title_words(
    spark: SparkSession, data_dir: str, support: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """``(word, cnt)``: frequent non-stop title words with Misra-Gries estimates."""
    ws = words.remove_stop_words(
        words.normalize_words(words.tokenize(titles(spark, data_dir), "text")), stop_words(spark, data_dir, "batch")
    )
    return sketch.heavy_hitters(ws, support, error)


def seeded_line_sample(
    spark: SparkSession, data_dir: str, seed: str = sample.DEFAULT_SEED, n: int = sample.DEFAULT_DRAWS
) -> DataFrame:
    """``(draw, line_no, text)``: exactly ``n`` seeded draws with replacement of title lines."""
    return sample.seeded_sample(titles(spark, data_dir), "line_no", seed, n).select("draw", "line_no", "text")


def sampled_top_words_job(
    spark: SparkSession,
    data_dir: str,
    seed: str = sample.DEFAULT_SEED,
    draws: int = sample.DEFAULT_DRAWS,
    n: int = 20,
) -> DataFrame:
    """``(position, word, cnt)``: top ``n`` non-stop words of the seeded sample, ties to the smaller word.

    A line drawn k times counts k times.
    """
    drawn = sample.seeded_sample(titles(spark, data_dir), "line_no", seed, draws)
    counts = words.content_word_count(drawn, stop_words(spark, data_dir, "batch"), "text")
    return words.top_words(counts, n, ties="asc")


def read_stop_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(list_name, word)``: the distinct entries of every stop list, untrimmed."""
    return stop_word_lists(read_table(spark, data_dir, "stop_words", spread=False))


def title_search_job(
    spark: SparkSession, data_dir: str, queries: Iterable[str] = SEARCH_QUERIES, n: int = 10, index_dir: str | None = None
) -> DataFrame:
    """``(query, position, text, score)``: the ``n`` best titles for every query.

    The titles are indexed in ``index_dir``, from which later queries can be answered with ``search.search``.
    """
    split = search.content_words(stop_words(spark, data_dir, "batch"))
    index = output_dir(spark, "title_search_job", index_dir)
    search.write_index(titles(spark, data_dir), index, split)
    return search.search(spark, index, queries, split, n)


def title_spelling_job(spark: SparkSession, data_dir: str, min_length: int = 5, ratio: int = 10) -> DataFrame:
    """``(word, cnt, meant, meant_cnt)``: likely misspellings among the title words and the word probably meant."""
    return phrases.misspellings(title_counts(spark, data_dir), min_length, ratio)


def title_phrases_job(spark: SparkSession, data_dir: str, min_cnt: int = 2, min_score: float = 10.83) -> DataFrame:
    """``(first, second, cnt, score)``: two-word phrases of the titles, more frequent than chance explains."""
    return phrases.phrases(phrases.word_pairs(titles(spark, data_dir), stop_words(spark, data_dir, "batch")), min_cnt, min_score)
