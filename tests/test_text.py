"""Small exact cases of the tokenizers, word counts, top-N orders and integer statistics."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.text import batch_stop_words, token_pattern
from tessera.operators import words

# Made-up title lines for the tests.
TEXT = ["Red_Fox (river)", "the red-river; RED", "Blue_river: a fox", "blue/green"]


def lines(spark, rows=TEXT):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "line_no bigint, text string")


def as_dict(df, k="word", v="cnt"):
    return {r[k]: r[v] for r in df.collect()}


def test_word_count_and_stop_words(spark):
    counts = words.word_count(lines(spark))
    assert as_dict(counts) == {"red": 3, "river": 3, "blue": 2, "fox": 2, "a": 1, "green": 1, "the": 1}
    content = words.content_word_count(lines(spark), batch_stop_words())
    assert as_dict(content) == {"red": 3, "river": 3, "blue": 2, "fox": 2, "green": 1}


def test_top_n_tie_orders(spark):
    content = words.content_word_count(lines(spark), batch_stop_words())
    top3 = words.top_words(content, 3, ties="desc").orderBy("position").collect()
    assert [(r.word, r.cnt) for r in top3] == [("river", 3), ("red", 3), ("fox", 2)]
    asc = words.top_words(words.word_count(lines(spark)), 3, ties="asc").orderBy("position").collect()
    assert [(r.word, r.cnt) for r in asc] == [("red", 3), ("river", 3), ("blue", 2)]
    assert words.top_words(content, 10).count() == 5


def stats(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "cnt bigint")
    return words.top_n_statistics(df).first().asDict()


def test_integer_statistics(spark):
    assert stats(spark, [3, 3, 2, 2, 1]) == {"mean": 2, "sum": 11, "min": 1, "max": 3, "var": 0}
    # The variance uses the truncated mean: not the floor of the population variance (0.89).
    assert stats(spark, [3, 1, 1]) == {"mean": 1, "sum": 5, "min": 1, "max": 3, "var": 1}
    assert stats(spark, []) == {"mean": None, "sum": None, "min": None, "max": None, "var": None}


def test_statistics_lines_order(spark):
    df = spark.createDataFrame([(3,), (1,), (1,)], "cnt bigint")
    out = [r.line for r in words.statistics_lines(words.top_n_statistics(df)).collect()]
    assert out == ["Mean\t1", "Sum\t5", "Min\t1", "Max\t3", "Var\t1"]


def test_two_tokenizers(spark):
    df = lines(spark, ["Well-known U2 fan's \"Top_10\" (a|b)"])
    batch = [r.word for r in words.normalize_words(words.tokenize(df, "text")).collect()]
    assert batch == ["well", "known", "u2", "fan's", '"top', '10"', "a|b"]
    stream = [r.word for r in words.split_words(df, "text").collect()]
    assert stream == ["Well-known", "U", "fan", "s", "Top", "a|b"]


def test_control_characters_trimmed_and_empty_dropped(spark):
    # Made-up lines with control characters, for the test.
    df = lines(spark, ["a \x0c b", "\x01\x02", "  x\x1f  "])
    got = [r.word for r in words.normalize_words(words.tokenize(df, "text")).collect()]
    assert got == ["a", "b", "x"]


def test_custom_delimiters_are_characters_not_patterns(spark):
    df = lines(spark, ["a.b_c d(e)"])
    got = [r.token for r in words.tokenize(df, "text", delimiters=" _.").collect()]
    assert got == ["a", "b", "c", "d(e)"]
    assert token_pattern("]^-") == r"[^\x0A\x0D\-\]\^]+"


def test_token_numbers_are_per_line(spark):
    df = lines(spark, ["x y", "", "z"])
    got = [(r.line_no, r.token_no, r.token) for r in words.tokenize(df, "text", keep=["line_no"], position="token_no").collect()]
    assert sorted(got) == [(0, 1, "x"), (0, 2, "y"), (2, 1, "z")]


def test_stop_words_compare_exactly(spark):
    df = spark.createDataFrame([("the",), ("and",), ("x",)], "word string")
    table = spark.createDataFrame([("the ",), ("And",), ("x",), ("x",)], "word string")
    assert sorted(r.word for r in words.remove_stop_words(df, table).collect()) == ["and", "the"]


def test_sort_by_count_positions_are_global(spark):
    rows = [(f"w{i:04d}", i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, cnt bigint").repartition(5)
    ranked = words.sort_by_count(df).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.word, r.cnt) for r in ranked] == expected
    assert [r.position for r in ranked] == list(range(1, 501))


def test_counts_sum_to_tokens(spark, sf0001):
    from tessera.session import read_table

    titles = read_table(spark, sf0001, "titles")
    toks = words.normalize_words(words.tokenize(titles, "text"))
    assert words.count_words(toks).agg(F.sum("cnt")).first()[0] == toks.count()


def test_presets_and_members(spark):
    from tessera.operators.links import filter_members
    from tessera.operators.sample import sampled_top_words

    df = lines(spark)
    assert as_dict(words.content_word_count(df)) == as_dict(words.content_word_count(df, batch_stop_words()))
    assert as_dict(words.title_count(df, "text", " _", [])) != {}
    top = sampled_top_words(df, "line_no", [], "s", draws=50, n=3).collect()
    assert [r.position for r in top] == [1, 2, 3]
    m = spark.createDataFrame([(0,), (0,), (3,)], "id bigint")
    assert sorted(r.line_no for r in filter_members(df, m, "line_no").collect()) == [0, 3]
