"""Misspellings against a comparison of all words, phrases of odd lines, and searches in a stored index. All texts are made up."""

from __future__ import annotations

import random

import pytest

from tessera.operators import phrases, search


def slips(word: str, letters: str) -> set[str]:
    """Every form one slip away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return (out | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


@pytest.mark.parametrize("min_length,ratio", [(5, 10), (3, 2)])
def test_misspellings_equal_plain_ones(spark, min_length, ratio):
    draw, letters = random.Random(4), "abé𝄞"
    counts = {"".join(draw.choice(letters) for _ in range(draw.randrange(1, 8))): draw.choice([1, 1, 2, 10, 20, 20, 100]) for _ in range(600)}
    want = set()
    for word, cnt in counts.items():
        near = [(counts[w], w) for w in slips(word, letters) if w in counts]
        if near and len(word) >= min_length and max(near)[0] >= ratio * cnt:
            want.add((word, cnt, max(near)[1], max(near)[0]))
    got = phrases.misspellings(spark.createDataFrame(list(counts.items()), "word string, cnt long"), min_length, ratio)
    assert len(want) > 30 and sorted(map(tuple, got.collect())) == sorted(want)


def test_word_pairs_of_odd_lines(spark):
    lines = [("New_York the \x01 City",), ("new york - city",), (None,), ("",), ("one",), ("a b",)]
    pairs = phrases.word_pairs(spark.createDataFrame(lines, "text string"), ["the", "b"])
    assert sorted(map(tuple, pairs.collect())) == [("new", "york"), ("new", "york"), ("york", "city")]
    assert phrases.phrases(pairs.limit(0)).count() == 0


def test_later_queries_read_the_index_alone(spark, scratch_dir):
    split = search.content_words(["the"])
    texts = [("red fox",), ("red fox",), ("fox",), ("the",), ("red red hen and fox",), (None,), ("b fox",), ("a fox",)]
    search.write_index(spark.createDataFrame(texts, "text string"), scratch_dir, split)
    found = search.search(spark, scratch_dir, ["FOX", "hen", "the", "cat", "fox"], split, n=3)
    ranked = {}
    for r in sorted(found.collect(), key=lambda r: r.position):
        ranked.setdefault(r.query, []).append(r.text)
    assert ranked == {"FOX": ["fox", "a fox", "b fox"], "fox": ["fox", "a fox", "b fox"], "hen": ["red red hen and fox"]}
    empty = f"{scratch_dir}-empty"
    search.write_index(spark.createDataFrame([], "text string"), empty, split)
    assert search.search(spark, empty, ["fox"], split).count() == 0
