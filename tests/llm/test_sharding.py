"""Shards are equal, gapless and have the mixture of the corpus, whatever the slices."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from tessera.llm.sharding import shard_rows

SCHEMA = "doc_id long, text string, source string, shard string, size int"


def made_up_rows():
    rows = [(i, f"text {i % 50}" * (i % 7), "big" if i % 3 else f"s{i % 5}", "clash", 0) for i in range(1003)]
    return [*rows, (None, None, None, None, None), (5, "é", "big", None, None), (5, "é", "big", None, None)]


@pytest.mark.parametrize("slice_rows", [100_000, 13])
def test_equal_gapless_and_mixed(spark, slice_rows):
    rows = made_up_rows()
    got = shard_rows(spark.createDataFrame(rows, SCHEMA), shards=8, slice_rows=slice_rows).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows
    )
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    sizes = [len(v) for v in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    source = {r[0]: r[2] for r in rows}
    for name, n in Counter(source.values()).items():
        held = Counter(r.shard for r in got if source[r.doc_id] == name)
        assert all(abs(held[s] - n / 8) <= 2.5 for s in range(8))


def test_slices_do_not_change_the_result(spark):
    df = spark.createDataFrame(made_up_rows(), SCHEMA)
    a, b = (sorted(map(str, shard_rows(df, 5, slice_rows=n).collect())) for n in (100_000, 10))
    assert a == b


def test_few_and_no_rows(spark):
    assert shard_rows(spark.createDataFrame([], SCHEMA)).count() == 0
    got = shard_rows(spark.createDataFrame(made_up_rows()[:3], SCHEMA)).collect()
    assert len({r.shard for r in got}) == 3 and {r.slot for r in got} == {0}
