"""Strong components, cores, triangles and reach against plain versions, on random graphs and the link table."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tessera.operators import distinct
from tessera.operators.graph import NotConvergedError


def made_up(seed: int) -> tuple[list[int], list[tuple[int, int]]]:
    draw = random.Random(seed)
    ids = list(range(60))
    edges = [(draw.randrange(50), draw.randrange(50)) for _ in range(draw.choice([40, 70, 120]))]
    edges += [(50 + i, 50 + (i + 1) % 7) for i in range(7)]  # a ring
    edges += [(i, i + 1) for i in range(0, 20, 2)] + [(0, i) for i in range(30)]  # a hub
    return ids, edges + edges[:5] + [(3, 3)]


def successors(ids, edges):
    out = {i: set() for i in ids}
    for a, b in edges:
        if a != b:
            out[a].add(b)
    return out


def within(out, start, hops=10**9):
    seen, frontier = {start}, {start}
    while frontier and hops:
        frontier = {b for a in frontier for b in out[a]} - seen
        seen |= frontier
        hops -= 1
    return seen


def plain_components(ids, edges):
    out = successors(ids, edges)
    reached = {i: within(out, i) for i in ids}
    return {i: min(j for j in reached[i] if i in reached[j]) for i in ids}


def plain_cores(ids, edges):
    out = successors(ids, edges + [(b, a) for a, b in edges])
    cores, k = dict.fromkeys(ids, 0), 0
    left = set(ids)
    while left:
        low = [i for i in left if len(out[i] & left) <= k]
        if not low:
            k += 1
        for i in low:
            cores[i] = k
        left -= set(low)
    return cores


def plain_triangles(ids, edges):
    out = successors(ids, edges + [(b, a) for a, b in edges])
    found = {i: sum(b in out[a] for a, b in combinations(out[i], 2)) for i in ids}
    return {i: (len(out[i]), t, t / (len(out[i]) * (len(out[i]) - 1) / 2) if len(out[i]) > 1 else None) for i, t in found.items()}


@pytest.fixture(params=[1, 2])
def graph(request, spark):
    ids, edges = made_up(request.param)
    return ids, edges, spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long")


def pairs(df):
    return {r[0]: r[1] if len(r) == 2 else tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("n", [1, 192, 193, 1000, 30_000, 1_000_000])
def test_a_sketch_is_small_and_merges_to_the_same_size(n):
    ids = distinct.hashes(np.arange(n) * 64 - 5)
    few, many = distinct.union(ids, [], 11)
    assert distinct.size(few, many) == (n if n <= 192 else pytest.approx(n, rel=0.08))
    assert len(few.tobytes() if many is None else distinct.deflate(many)) <= 1000
    if many is not None:
        assert (distinct.inflate(distinct.deflate(many)) == many).all()
        halves = [distinct.union(part, [], 11)[1] for part in (ids[: n // 2 + 100], ids[n // 3 :]) if len(part) > 192]
        assert distinct.size(*distinct.union(ids, halves, 11)) == distinct.size(None, many)
