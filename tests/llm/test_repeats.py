"""Duplicate removal in bytes and words against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tessera.llm.substring_dedup import remove_repeated_passages
from tessera.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, key string, anchor int"


def made_up_rows(seed: int, alphabet: str, joiner: str, piece: int) -> list[tuple]:
    """Random texts with shared pieces, shifted copies, periodic text, repeated rows, null and empty texts."""
    rng = random.Random(seed)
    word = lambda n: joiner.join(rng.choice(alphabet) * rng.randint(1, 3) for _ in range(n))
    shared = [word(rng.randint(piece // 2, piece * 3)) for _ in range(6)]
    texts: list[str | None] = [None, "", "  \t ", word(3), "ab" * 300, "é" * 250, joiner.join("x" * 400)]
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.6 else word(rng.randint(1, piece * 2)) for _ in range(rng.randint(1, 5))]
        texts.append(joiner.join(parts))
    texts += [texts[10], texts[10], texts[11], texts[12][5:], texts[13] + "!"]
    rng.shuffle(texts)
    return [(i, t, "clash", 0) for i, t in enumerate(texts)]


def without_repeated_bytes(rows, size):
    bodies = [(r[1] or "").encode() for r in rows]
    seen: dict[bytes, int] = {}
    for b in bodies:
        for i in range(len(b) - size + 1):
            seen[b[i : i + size]] = seen.get(b[i : i + size], 0) + 1
    out = []
    for r, b in zip(rows, bodies, strict=True):
        gone = bytearray(len(b))
        for i in range(len(b) - size + 1):
            if seen[b[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((r[0], len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def without_repeated_words(rows, size):
    split = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    first: dict[tuple, int] = {}
    for i, words in enumerate(split):
        for a in range(len(words) - size + 1):
            first.setdefault(tuple(words[a : a + size]), i)
    out = []
    for i, (r, words) in enumerate(zip(rows, split, strict=True)):
        gone = [False] * len(words)
        for a in range(len(words) - size + 1):
            if first[tuple(words[a : a + size])] < i:
                gone[a : a + size] = [True] * size
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out.append((r[0], len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("limit", [50_000, 2])
def test_bytes_match_brute_force(spark, limit):
    rows = made_up_rows(1, "abcdeé", "", 150)
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), group_limit=limit)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(tuple, got.collect())) == without_repeated_bytes(rows, 200)


@pytest.mark.parametrize("limit", [200, 2])
def test_words_match_brute_force(spark, limit):
    rows = made_up_rows(2, "abcdefgé", " ", 40)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), group_limit=limit)
    assert sorted(map(tuple, got.collect())) == without_repeated_words(rows, 50)


def test_repeated_and_null_ids(spark):
    text = " ".join(str(i) for i in range(120))
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (3, None), (4, "short")], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed) for r in remove_repeated_passages(df).collect()}
    assert got == {(None, 0), (3, 120), (3, 0), (4, 0)}
    got = sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_bytes(df).collect())
    assert got == [(-1, len(text)), (3, 0), (3, len(text)), (3, len(text)), (4, 0)]


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
