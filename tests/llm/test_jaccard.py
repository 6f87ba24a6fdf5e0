"""Groups of similar texts against all pairs, on made-up rows with copies, chains and shared passages."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tessera.llm import jaccard
from tessera.llm.jaccard import keep_one_of_each, similar_groups


def made_up_rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n ", "one two", "One  TWO", "one two three", "É a b c d", "é a b c d"]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(4, 150))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):  # a chain of edits: ends may differ while neighbours are similar
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = word()
            texts.append("\t".join(base) if rng.random() < 0.5 else " ".join(base).upper())
        texts.append(passage + " " + " ".join(word() for _ in range(rng.randint(5, 80))))
    rng.shuffle(texts)
    return [(3 * i, t, "clash") for i, t in enumerate(texts)]


def all_pairs(rows, n, percent):
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sorted((r[0], len(s), rows[g][0]) for r, s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize(("n", "percent", "tile_rows"), [(4, 85, 2000), (4, 85, 3), (5, 80, 2000)])
def test_groups_match_all_pairs(spark, n, percent, tile_rows):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string")
    got = similar_groups(df, n, percent, tile_rows=tile_rows)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, n, percent)


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(2, text, 1), (1, text + " 50", 2), (3, "other words here", 3), (None, text, 4), (3, "other words here", 5), (4, None, 6), (5, None, 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.component_id for r in kept.collect()) == [3, 4, 5, 6, 7]
    assert similar_groups(df.limit(0)).count() == 0


def test_a_row_without_id_keeps_the_ids_of_its_group(spark):
    text = " ".join(map(str, range(40)))
    rows = [(None, text), (6, text + " x"), (5, text), (None, "alone with four words")]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (6, 5)]


@pytest.mark.parametrize("most_bins", [1, 5000, 1 << 20])
def test_histograms_connect_the_sets_that_may_be_similar(monkeypatch, most_bins):
    monkeypatch.setattr(jaccard, "MOST_BINS", most_bins)
    draw = np.random.default_rng(3)
    counts = np.repeat(draw.poisson(0.6, (12, jaccard.BINS)), 4, axis=0) + draw.poisson(0.04, (48, jaccard.BINS))
    counts[5:9, 7] = 255, 300, 400, 9  # a full bin says nothing about an overlap
    sizes, bins = counts.sum(axis=1), np.minimum(counts, 255).astype(np.uint8)
    group = list(range(48))
    for i in range(48):
        for j in range(i):
            most = min(sizes[i], sizes[j]) if 255 in bins[i] and 255 in bins[j] else np.minimum(counts[i], counts[j]).sum()
            if 100 * most >= 85 * (sizes[i] + sizes[j] - most):
                group = [group[i] if g == group[j] else g for g in group]
    links = jaccard._near(sizes, bins, 85)
    assert len(links) == 48 - len(set(group)) and all(group[i] == group[j] for i, j in links)


def test_gram_sets_are_sorted_and_distinct_in_each_text():
    texts = [b"", b"a b a b a b a b", b"one two", b" \n ", b"One  TWO", " ".join(map(str, range(300))).encode()]
    bounds = np.cumsum([0, *map(len, texts)])
    grams, ends = jaccard.gram_sets(np.frombuffer(b"".join(texts), np.uint8), bounds, 4)
    sets = [grams[a:b].tolist() for a, b in zip(ends, ends[1:])]
    assert [len(s) for s in sets] == [0, 2, 1, 0, 1, 297]
    assert all(s == sorted(set(s)) for s in sets) and sets[2] == sets[4]
