"""Seeded sampling: exact size, repeatability, seed canonicalisation and independence of storage."""

from __future__ import annotations

import hashlib

from tessera.operators.sample import seeded_sample


def expected_ranks(seed: str, n: int, population: int) -> list[int]:
    s = seed.strip().lower()
    return [int(hashlib.md5(f"{s}:{i}".encode()).hexdigest()[:15], 16) % population for i in range(n)]


def test_draws_match_the_rule_on_a_sparse_index(spark):
    # Sparse, unsorted index: ranks must come from the order of the index, not its values.
    idx = [i * 7 + 3 for i in range(300)]
    df = spark.createDataFrame([(v, f"t{v}") for v in reversed(idx)], "line_no bigint, text string").repartition(4)
    got = {r.draw: r.line_no for r in seeded_sample(df, "line_no", "Alpha-7 ", 500).collect()}
    want = [idx[r] for r in expected_ranks("alpha-7", 500, 300)]
    assert [got[i] for i in range(500)] == want


def test_dense_index_and_storage_independence(spark):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(1000)], "line_no bigint, text string")
    a = sorted(tuple(r) for r in seeded_sample(df.repartition(7), "line_no", "seed", 2000).collect())
    b = sorted(tuple(r) for r in seeded_sample(df.coalesce(1), "line_no", " SEED", 2000).collect())
    assert a == b and len(a) == 2000
    assert [r[1] for r in a] == expected_ranks("seed", 2000, 1000)
