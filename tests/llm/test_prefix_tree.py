"""The tree of conversation beginnings against a plain one in dictionaries. All conversations are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from tessera.llm import prefix_tree as module
from tessera.llm.radix_tree import Node, insert

SCHEMA = "conv_id long, turns array<struct<role string, text string>>"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations) -> list[tuple]:
    members, ends = {}, {}
    for conv, turns in conversations:
        if conv is None:
            continue
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        ))
    return rows


def made_up(n: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = ["", "a", "bb", "ccc", "漢字𝄞", None]
    rows = [(i, [(draw.choice(["user", "assistant", None]), draw.choice(texts)) for _ in range(draw.randrange(5))]) for i in range(n)]
    same = [("user", "the same"), ("assistant", "again")]
    rows += [(n + i, same) for i in range(n // 2)]  # a conversation that a third of all share
    return rows + [(2 * n, None), (2 * n + 1, []), (None, [("user", "no id")]), (2 * n + 2, [("user", "x" * 10)] * 60), (7, [("user", "an id twice")])]


@pytest.mark.parametrize("block_rows", [1, 2, 7, 50_000])
def test_tree_equals_plain_one(spark, block_rows):
    rows = made_up(60, block_rows)
    got = module.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), block_rows)
    assert got.columns == COLUMNS
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain_tree(rows)))


def test_empty_table_has_no_nodes(spark):
    assert module.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_tree_finds_keys_in_every_layout():
    draw = random.Random(5)
    keys = {bytes([i]) + draw.randbytes(draw.randrange(4)) for i in range(256) for _ in range(3)} | {b"", b"\x01" * 300, b"\x01" * 299 + b"\x02"}
    root = Node(b"")
    for i, key in enumerate(sorted(keys, key=lambda k: hashlib.md5(k).digest())):
        insert(root, key).values = key
    assert all(insert(root, key).values == key for key in keys)
    found, stack = [], [(root, b"")]
    while stack:
        node, before = stack.pop()
        if node.values is not None:
            assert node.values == before + node.prefix
            found.append(node.values)
        stack += [(child, before + node.prefix) for child in reversed(list(node))]
    assert found == sorted(keys)
