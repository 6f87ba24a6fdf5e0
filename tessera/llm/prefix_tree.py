"""The tree of conversation beginnings: which first turns conversations share, and what storing them once saves.

Each turn has a fixed-width id, the first 16 bytes of a SHA-256 over role and text, so a conversation is a byte
string. Conversations are sorted by these strings over all tasks, equal ones by id, and cut into blocks. Each task
builds an adaptive radix tree of one block at a time and reads off the nodes at whole turns.

A node whose conversations lie in several blocks is on the path of the first or last string of each of them. These
few nodes are added up afterwards; what neighbouring blocks both counted is taken off once. So neither a first turn
nor a whole conversation that a third of all conversations share comes together in one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.functions.plans import bounded_broadcast, materialize
from tessera.llm.radix_tree import Node, common, insert

WIDTH = 16  # bytes of a turn's id
BLOCK_BYTES = 8 << 20  # keys that one radix tree holds

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
BATCH = pa.schema(
    [(name, pa.binary()) for name in ("node", "parent", "first_key", "last_key")]
    + [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", *COUNTS, "first_end")]
    + [(name, pa.string()) for name in ("ends", "ends_sha256")]
    + [("first_chars", pa.list_(pa.int32()))]
)
OUT_ROWS = 20_000
NO_ENDS = hashlib.sha256(b"").hexdigest()


def prefix_tree(conversations: DataFrame, block_rows: int = 50_000) -> DataFrame:
    """One row per distinct sequence of first turns of ``(conv_id, turns)``, the empty one included.

    ``turns`` holds structs ``(role, text)``. Columns: ``conv_id``, the smallest conversation that begins so;
    ``depth``, the number of turns; ``parent_conv_id``, that of the sequence without its last turn (null for none);
    ``n_convs``, how many conversations begin so; ``n_children``, by how many different turns they go on;
    ``n_leaves``, sequences from here on that no conversation continues; ``saved_tokens``, the characters saved from
    here on when each text is stored once; ``ends_sha256``, digest of the ids of the conversations that end here.

    A null role or text is empty. Conversations without turns belong to the empty sequence, as do null ``turns``. Rows
    without an id are left out; of an id on several rows each row counts. An empty table gives no rows.
    One radix tree holds up to ``block_rows`` conversations.
    """
    nodes = materialize(block_nodes(conversations, block_rows), "tree_nodes")
    shared = materialize(shared_nodes(nodes), "shared_nodes")
    parents = bounded_broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent")))
    columns = ["parent", "conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    rows = nodes.where("node IS NULL AND depth IS NOT NULL").select(*columns).unionByName(shared.select(*columns))
    found = rows.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
    return found.select("conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256")


def block_nodes(conversations: DataFrame, block_rows: int) -> DataFrame:
    """The nodes of every block's tree, and a row with the first and the last key of each block."""
    part = lambda c: F.coalesce(c, F.lit(""))
    # the length of the role keeps ("a", "bc") and ("ab", "c") apart
    turn_id = lambda t: F.substring(F.sha2(F.concat(F.length(part(t.role)), F.lit(":"), part(t.role), part(t.text)).cast("binary"), 256), 1, 2 * WIDTH)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    keys = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("key"),
        F.transform(turns, lambda t: F.length(part(t.text))).alias("chars"),
    )
    # stored, since a range partitioning reads its input twice
    keys = materialize(keys, "turn_keys")
    return keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(partial(_trees, block_rows=block_rows), from_arrow_schema(BATCH))


def shared_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes that may lie in several blocks, added up.

    Two neighbouring blocks both count the nodes on the common path of the one's last and the other's first key.
    """
    blocks = nodes.where("first_key IS NOT NULL").select("first_key", "last_key", "first_chars", F.col("conv_id").alias("first_id"))
    # one row per block; ties between equal keys are in the order of the ids
    before = blocks.withColumn("last_before", F.lag("last_key").over(Window.orderBy("first_key", "first_id")))
    twice = before.where("last_before IS NOT NULL").select("last_before", "first_key", "first_chars").mapInArrow(_counted_twice, "node binary, n_children long, n_leaves long, saved_tokens long")
    own = nodes.where("node IS NOT NULL").select("node", "parent", "conv_id", "depth", *COUNTS, "first_end", "ends")
    ends = F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("ends").isNotNull(), F.struct("first_end", "ends")))), lambda e: e.ends), ",")
    return (
        own.unionByName(twice, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in COUNTS], ends.alias("ends"))
        .select("*", F.lit(None).cast("bigint").alias("parent_conv_id"), F.sha2(F.col("ends").cast("binary"), 256).alias("ends_sha256"))
    )


def _path_ids(key: bytes, turns: int) -> list[bytes]:
    """Ids of the sequences of the first 0 to ``turns`` turns of a key."""
    digest = hashlib.sha256()
    ids = [digest.digest()[:WIDTH]]
    for d in range(turns):
        digest.update(key[d * WIDTH : (d + 1) * WIDTH])
        ids.append(digest.copy().digest()[:WIDTH])
    return ids


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            last, first = row["last_before"], row["first_key"]
            both = common(last, first) // WIDTH
            saved, sums = 0, []
            for d in range(both, 0, -1):
                saved += row["first_chars"][d - 1]
                sums.append(saved)
            ended = len(last) == both * WIDTH  # the first block took the last common node for a leaf
            yield pa.RecordBatch.from_pydict(
                {
                    "node": pa.array(_path_ids(first, both), pa.binary()),
                    "n_children": pa.array([-1] * both + [0], pa.int64()),
                    "n_leaves": pa.array([-int(ended)] * (both + 1), pa.int64()),
                    # the root has no text of its own
                    "saved_tokens": pa.array([saved, *reversed(sums)], pa.int64()),
                }
            )


def _trees(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Build a tree for each block of sorted rows ``(conv_id, key, chars)``."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("key", "conv_id", "chars"))):
            rows.append(row)
            size += len(row[0])
            if size >= BLOCK_BYTES or len(rows) >= block_rows:
                yield from _block(rows)
                rows, size = [], 0
    if rows:
        yield from _block(rows)


def _block(rows: list[tuple[bytes, int, list[int]]]) -> Iterator[pa.RecordBatch]:
    """The nodes of the tree of some sorted rows, and the row that describes the block."""
    root = Node(b"")
    for key, conv, chars in rows:
        node = insert(root, key)
        if node.values is None:
            node.values = ([], chars)
        node.values[0].append(conv)
    first, last = rows[0][0], rows[-1][0]
    shared = {}  # the nodes on the paths of the outer keys, with the ids of the sequences on the path
    for key in (first, last):
        node, at, ids = root, 0, _path_ids(key, len(key) // WIDTH)
        while node is not None:
            shared[id(node)] = ids
            at += len(node.prefix)
            node = node.child(key[at]) if at < len(key) else None
    out = {name: [] for name in BATCH.names}
    for node, above in _settled(root):
        _add_rows(node, above, shared, out)
        if len(out["depth"]) >= OUT_ROWS:
            yield pa.RecordBatch.from_pydict(out, BATCH)
            out = {name: [] for name in BATCH.names}
    edge = {"first_key": first, "last_key": last, "first_chars": rows[0][2], "conv_id": rows[0][1]}
    for name in BATCH.names:
        out[name].append(edge.get(name))
    yield pa.RecordBatch.from_pydict(out, BATCH)


class Facts(NamedTuple):
    """What lies at and below a node of the radix tree."""

    end: int  # bytes from the root to the node's end
    smallest: int  # smallest conversation
    convs: int
    turns: int  # whole turns that come next
    leaves: int
    saved: int  # characters saved below the node's end
    chars: list[int]  # lengths of the texts of one conversation


def _settled(root: Node) -> list[tuple[Node, Node | None]]:
    """All nodes, parents first and with their facts, each with the closest one above at which a whole turn ends."""
    order, stack = [], [(root, 0, None)]
    while stack:
        node, start, above = stack.pop()
        node.facts = end = start + len(node.prefix)
        order.append((node, above))
        holder = node if node is root or end // WIDTH > start // WIDTH else above
        stack.extend((child, end, holder) for child in node)
    for node, _ in reversed(order):
        end, (convs, chars) = node.facts, node.values or ([], None)
        smallest, n, turns, leaves, saved = min(convs, default=math.inf), len(convs), 0, 0, 0
        for child in node:
            below = child.facts
            top, bottom = end // WIDTH, below.end // WIDTH
            smallest, n, leaves, chars = min(smallest, below.smallest), n + below.convs, leaves + below.leaves, below.chars
            turns += 1 if bottom > top else below.turns
            saved += below.saved + (below.convs - 1) * sum(below.chars[top:bottom])
        node.facts = Facts(end, smallest, n, turns, leaves or 1, saved, chars)
    return order


def _add_rows(node: Node, above: Node | None, shared: dict[int, list[bytes]], out: dict[str, list]) -> None:
    """Add a row for each whole turn that ends within the prefix of a node; the root stands for no turns."""
    f, bottom = node.facts, node.facts.end // WIDTH
    top = (f.end - len(node.prefix)) // WIDTH + 1 if above else 0
    k = bottom - top + 1
    if not k:
        return
    ids, above_ids = shared.get(id(node)), shared.get(id(above))
    saved, sums = f.saved, []
    for d in range(bottom, top - 1, -1):
        saved += (f.convs - 1) * f.chars[d - 1] if d else 0
        sums.append(saved)
    ends = ",".join(map(str, sorted(node.values[0]))) if node.values else None
    rows = {
        "node": ids[top : bottom + 1] if ids else [None] * k,
        "parent": [above_ids[top - 1] if above_ids else None] + (ids[top:bottom] if ids else [None] * (k - 1)),
        "conv_id": [f.smallest] * k,
        "depth": range(top, bottom + 1),
        "parent_conv_id": [above.facts.smallest if above else None] + [f.smallest] * (k - 1),
        "n_convs": [f.convs] * k,
        "n_children": [1] * (k - 1) + [f.turns],
        "n_leaves": [f.leaves] * k,
        "saved_tokens": reversed(sums),
        "first_end": [None] * (k - 1) + [min(node.values[0]) if node.values else None],
        "ends": [None] * (k - 1) + [ends if ids else None],
        "ends_sha256": [NO_ENDS] * (k - 1) + [hashlib.sha256(ends.encode()).hexdigest() if ends else NO_ENDS],
    }
    for name in BATCH.names:
        out[name].extend(rows.get(name, [None] * k))
