"""Copies of benchmark items, whole and edited, against plain alignment; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from tessera.llm import decontaminate
from tessera.llm.decontaminate import align, drop_contaminated, find_contamination, item_block


def plain_score(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_scores():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(1, 15))] for _ in range(2))
        score, start, end = align(np.array(a), np.array(b))
        assert score == plain_score(a, b), (a, b)
        assert plain_score(a, b[start:end]) == score


def test_copies_are_found_and_others_left(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnopéñüжя") for _ in range(rng.randint(2, 7)))
    common = "as we all know from the daily news "
    items = [(i, common + " ".join(word() for _ in range(40))) for i in range(20)] + [(50, None), (51, "too short"), (52, "")]
    filler = lambda: " ".join(word() for _ in range(rng.randint(5, 300)))
    docs, want = [(900, None), (901, ""), (902, common * 3)], set()
    for i in range(20):
        words = items[i][1].split()
        docs.append((i, f"{filler()} {items[i][1].upper()}! {filler()}"))
        for k in range(7, len(words), 8):  # an edited copy: one word in eight replaced, one dropped
            words[k] = word()
        del words[20]
        docs += [(100 + i, f"{filler()}\n{' '.join(words)}"), (200 + i, common + filler())]
        want |= {(i, i), (100 + i, i)}
    docs.append((0, docs[3][1]))
    df = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, score string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(df, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) + 1
    kept = drop_contaminated(df, bench)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([900, 901, 902, *range(200, 220)])
    assert find_contamination(df.limit(0), bench).count() == 0 == find_contamination(df, bench.limit(0)).count()


def test_edited_copies_of_a_frequent_passage_are_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    item = [word() for _ in range(30)]
    edited = [*item[:14], word(), *item[15:]]
    phrase = item[:6]  # frequent too, but no copy
    text = lambda words: " ".join([*(word() for _ in range(20)), *words, *(word() for _ in range(20))])
    docs = [(i, text(edited)) for i in range(150)] + [(1000 + i, text(phrase)) for i in range(150)] + [(2000, text(item))]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.start_word, r.end_word) for r in found.collect()) == [(i, 7, 20, 50) for i in [*range(150), 2000]]


def test_frequent_seeds_find_what_rare_ones_find(monkeypatch):
    rng = random.Random(6)
    monkeypatch.setattr(decontaminate, "PAIRS", 50)
    for _ in range(40):
        word = lambda: f"w{rng.randint(0, 60)}"
        items = [[word() for _ in range(rng.randint(4, 30))] for _ in range(8)]
        block = item_block([(i, " ".join(words)) for i, words in enumerate(items)])
        texts = []
        for _ in range(10):
            copy = [word() if rng.random() < 0.1 else w for w in rng.choice(items)]
            texts.append(" ".join([*(word() for _ in range(rng.randint(0, 40))), *copy, *rng.choice(items)[:5]]) + " ")
        raw = np.frombuffer("".join(texts).encode(), np.uint8)
        symbols, bounds = decontaminate._plain_words(raw, np.cumsum([0, *map(len, texts)]))
        found = [sorted(decontaminate._matches(symbols, bounds, block, np.full(len(block.seeds), rare), 0.5)) for rare in (True, False)]
        assert found[0] == found[1] and found[0]
