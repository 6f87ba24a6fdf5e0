"""Mined hard negatives against a plain version that scores every pair in Python's whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tessera.llm import hard_negatives as module
from tessera.llm.residues import inner_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, anchors) -> set[tuple]:
    def usable(table):
        kept = {}
        for i, v, label in table:
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
                kept.setdefault(i, []).append((str(label), [math.floor(256 * x) for x in v]))
        return {i: min(found) for i, found in kept.items()}

    table, out = usable(rows), set()
    for a, (label, v) in usable(anchors).items():
        scores = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in table.items() if len(w) == len(v) and i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if table[i][0] == label][:5]:
            good = [i for i in order if table[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(good[:3], 1)}
    return out


@pytest.mark.parametrize("slot", [1 << 21, 40])
def test_negatives_equal_plain_ones(spark, monkeypatch, slot):
    monkeypatch.setattr(module, "SLOT_COMPONENTS", slot)
    draw = random.Random(3)
    rows = [(i, [float(np.float32(draw.randrange(-6, 9) / 16)) for _ in range(4)], draw.randrange(3)) for i in range(300)]
    rows += [rows[5], (6, [9.0] * 4, 1), (300, [0.5] * 3, 0), (301, [0.5] * 3, 1), (302, [0.4] * 3, 0), (303, [], 0), (304, [], 0)]
    rows += [(305, None, 1), (306, [1.0, None, 1.0, 1.0], 1), (307, [float("nan")] * 4, 1), (308, [math.inf] * 4, 1), (309, [1.0] * 4, None), (None, [1.0] * 4, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", score string")
    got = module.hard_negatives(table, table.where("vec_id % 10 = 0 OR vec_id IS NULL OR vec_id = 5"))
    asked = [r for r in rows if r[0] is None or r[0] % 10 == 0 or r[0] == 5]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows, asked)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert module.hard_negatives(empty, empty).count() == 0


@pytest.mark.parametrize("length,largest", [(1, 2**30), (3, 200), (64, 160), (64, 2**26), (9000, 1000)])
def test_scores_are_exact(length, largest):
    draw = np.random.default_rng(length)
    a, b = draw.integers(-largest, largest + 1, (5, length)), draw.integers(-largest, largest + 1, (7, length))
    a[0], b[0] = largest, largest
    want = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in b] for v in a]
    assert inner_products(a.astype(float), b.astype(float)).tolist() == want
