"""Recall and exact order against brute force, with ties, repeated and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.multi_index import MultiIndex, nearest_vectors, visited_scores


def test_walk_is_ordered():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)), 1.0)
    q = rng.normal(size=6)
    sums = (index.left @ q[:3])[:, None] + (index.right @ q[3:])[None, :]
    order = list(index.walk(q))
    assert sorted(order) == list(range(35))
    assert np.all(np.diff(sums.ravel()[order]) <= 1e-12)


@pytest.mark.parametrize("group_rows", [8192, 300])
def test_recall_and_order(spark, monkeypatch, group_rows):
    monkeypatch.setattr("tessera.llm.multi_index.GROUP_ROWS", group_rows)
    monkeypatch.setattr("tessera.llm.multi_index.QUERY_ROWS", 40)
    rng = np.random.default_rng(1)
    v = rng.normal(size=(2000, 16))
    v[100:500] = v[100]  # a very common vector
    rows = [(i, x.tolist(), "clash") for i, x in enumerate(v)]
    odd = [(5000, None, ""), (5020, [0.0] * 16, ""), (5040, [float("nan")] * 16, ""), (5060, [None, *[1.0] * 15], ""), (5080, [1.0], ""), (None, [1.0] * 16, "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got: dict = {}
    for r in nearest_vectors(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 2000, 20))
    hits = 0
    for q, found in got.items():
        scores = (v * v[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(2000), -scores)) if i != q][:20]
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert [i for _, i, _ in found] == sorted((i for _, i, _ in found), key=lambda i: (-scores[i], i))
        assert np.allclose([s for _, _, s in found], [scores[i] for _, i, _ in found], rtol=1e-12)
        hits += len(set(best) & {i for _, i, _ in found})
    assert hits >= 0.9 * 20 * len(got)


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (20, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest_vectors(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 4.0), (0, 2, 20, 3.0), (20, 1, 0, 3.0), (20, 2, 1, 3.0)]
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_a_repeated_query_row_is_one_query(spark):
    rows = [(i, [float(i), 1.0]) for i in range(50)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = df.where("vec_id = 20").unionByName(df.where("vec_id = 20"))
    got = nearest_vectors(df, queries, nearest=20).collect()
    assert len(got) == 20 and len({r.vec_id for r in got}) == 20


def test_only_visited_cells_are_scored():
    rng = np.random.default_rng(7)
    vectors, queries, cells = rng.normal(size=(60, 6)), rng.normal(size=(9, 6)), np.sort(rng.integers(3, 20, 60))
    chosen = rng.random((9, 17)) < 0.3
    masks = [np.int32(3).tobytes() + np.packbits(row).tobytes() for row in chosen]
    scores = visited_scores(queries, masks, vectors, cells)
    visited = chosen[:, cells - 3]
    assert np.array_equal(np.isfinite(scores), visited) and 0 < visited.sum() < visited.size / 2
    assert np.allclose(scores[visited], (queries @ vectors.T)[visited])
