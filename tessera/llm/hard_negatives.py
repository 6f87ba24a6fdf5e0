"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Scores are exact inner products of whole numbers, computed by matrix products over small primes (``residues``).

The rows are dealt into slots of equal size by a hash of their ids, and each anchor goes to every slot. A task sorts
rows before anchors, holds the rows of one slot, and scores the anchors as they stream by. It passes on only each
anchor's best candidates of the slot, and windows over those pick the final ones. The first pass finds the
positives, the second the negatives within each positive's range of scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.plans import materialize
from tessera.llm.residues import LARGEST_SCORE, inner_products

SLOT_COMPONENTS, LEAST_SLOT = 1 << 21, 1 << 16  # numbers in the vectors of a slot; fewer only to give every core one
ANCHORS_AT_ONCE = 64
NONE = np.iinfo(np.int64).min
RANGES = "array<struct<id: bigint, score: bigint, low: bigint, high: bigint>>"
FOUND = "anchor long, positive long, positive_score long, candidate long, score long"


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows of ``anchors``.

    Both tables have ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns are ignored. A
    component x counts as ``floor(scale * x)``. Of the other rows with an anchor's label the ``positives`` with the
    highest scores are its positives. For each of them, the ``negatives`` highest scores among the rows with another
    label and ``low`` to ``high`` percent of its score are returned, ranked from 1. Equal scores go by ``vec_id``.

    Rows without id or label, and vectors that are null or hold a null or non-finite component, take no part; nor do
    vectors with components so large that a score might not fit in a long (over 2**27 for 64 components). Vectors of
    different lengths are not compared. An id on several rows stands for the smallest of them by label and vector.
    Anchors need no row in ``vectors``.
    """
    rows, asked = materialize(_usable(vectors, scale), "vectors"), materialize(_usable(anchors, scale), "anchors")
    size = rows.agg(F.sum(F.size("v"))).first()[0] or 0
    cores = rows.sparkSession.sparkContext.defaultParallelism
    slots = max(1, -(-size // SLOT_COMPONENTS), min(cores, size // LEAST_SLOT))
    first = _scored(rows, asked.withColumn("ranges", F.lit(None).cast(RANGES)), slots, _positives(positives))
    best = Window.partitionBy("anchor").orderBy(F.col("score").desc(), "candidate")
    found = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    # whole bounds on a negative's score; decimals cannot overflow
    score = F.col("score").cast("decimal(19,0)")
    pair = F.struct(
        F.col("candidate").alias("id"), "score", F.ceil(score * low / 100).cast("bigint").alias("low"), F.floor(score * high / 100).cast("bigint").alias("high")
    )
    ranges = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(pair).alias("ranges"))
    second = _scored(rows, asked.join(ranges, "id"), slots, _negatives(negatives))
    best = Window.partitionBy("anchor", "positive").orderBy(F.col("score").desc(), "candidate")
    return (
        second.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select(
            F.col("anchor").alias("anchor_id"),
            F.col("positive").alias("positive_id"),
            "rank",
            F.col("candidate").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``(id, label, v)``: the rows that take part, one per id; components are whole numbers."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    limit = F.sqrt(F.lit(float(LARGEST_SCORE)) / F.greatest(F.size("embedding"), F.lit(1))) - 1
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < limit))  # NaN is above every number
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits)
    rows = rows.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("string").alias("label"), scaled.alias("v"))
    if rows.groupBy("id").count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v")


def _scored(rows: DataFrame, anchors: DataFrame, slots: int, choose: Callable) -> DataFrame:
    """What ``choose`` picks for each anchor among the rows of each slot."""
    held = rows.withColumn("ranges", F.lit(None).cast(RANGES)).withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int"))
    asked = anchors.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    both = held.withColumn("anchor", F.lit(False)).unionByName(asked.withColumn("anchor", F.lit(True)))
    dealt = both.repartition(slots, "slot").sortWithinPartitions("slot", "anchor", "id")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, parts, tables = None, [], {}
        for batch in batches:
            kinds = np.asarray(batch.column("slot")) * 2 + np.asarray(batch.column("anchor").cast(pa.int8()))
            edges = [0, *(np.flatnonzero(np.diff(kinds)) + 1), len(kinds)]
            for start, end in zip(edges, edges[1:]):
                if end == start:
                    continue
                if kinds[start] // 2 != slot:
                    slot, parts, tables = kinds[start] // 2, [], {}
                piece = pa.Table.from_batches([batch.slice(start, end - start)])
                if kinds[start] % 2 == 0:
                    parts.append(piece)
                    continue
                if parts:
                    tables, parts = by_length(pa.concat_tables(parts)), []
                for length, (ids, labels, v, ranges) in by_length(piece).items():
                    if length in tables:
                        for at in range(0, len(ids), ANCHORS_AT_ONCE):
                            some = slice(at, at + ANCHORS_AT_ONCE)
                            yield pick(tables[length], ids[some], labels[some], v[some], ranges[some])

    def pick(held, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, ranges: list) -> pa.RecordBatch:
        held_ids, held_labels, held_v, _ = held
        scores = inner_products(v, held_v)
        names, codes = np.unique(held_labels, return_inverse=True)
        place = np.minimum(np.searchsorted(names, labels), len(names) - 1)
        same = codes[None, :] == np.where(names[place] == labels, place, -1)[:, None]
        found = choose(scores, same, held_ids[None, :] == ids[:, None], ranges)
        row, column, positive, positive_score = (np.concatenate(x) for x in zip(*found))
        columns = [ids[row], positive, positive_score, held_ids[column], scores[row, column]]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[f.split()[0] for f in FOUND.split(", ")])

    return dealt.mapInArrow(score, FOUND)


def by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Ids, labels, vectors and ranges of the rows, for each length of vectors."""
    table, out = table.combine_chunks(), {}
    column = table.column("v").combine_chunks()
    lengths = np.diff(np.asarray(column.offsets))
    for length in np.unique(lengths):
        chosen = pa.array(np.flatnonzero(lengths == length))
        v = np.asarray(column.take(chosen).flatten(), np.float64).reshape(len(chosen), length)
        rows = table.take(chosen)
        out[int(length)] = (rows.column("id").to_numpy(), np.asarray(rows.column("label").to_pylist(), str), v, rows.column("ranges").to_pylist())
    return out


def _top(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the ``n`` largest scores of each row, the first of equal ones; overwrites ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        column = scores.argmax(axis=1)
        real = scores[rows, column] > NONE
        yield rows[real], column[real]
        scores[rows, column] = NONE


def _positives(n: int) -> Callable:
    """Choose the ``n`` best other rows of an anchor's label."""

    def choose(scores: np.ndarray, same: np.ndarray, own: np.ndarray, ranges: list) -> Iterator[tuple]:
        for row, column in _top(np.where(same & ~own, scores, NONE), n):
            yield row, column, np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)

    return choose


def _negatives(n: int) -> Callable:
    """Choose the ``n`` best rows of other labels in the range of each positive of an anchor."""

    def choose(scores: np.ndarray, same: np.ndarray, own: np.ndarray, ranges: list) -> Iterator[tuple]:
        others = np.where(same | own, NONE, scores)
        for k in range(max(map(len, ranges))):
            pairs = np.array([list(r[k].values()) if k < len(r) else (0, 0, 0, NONE) for r in ranges], np.int64)
            positive, positive_score, low, high = pairs.T
            for row, column in _top(np.where(others <= high[:, None], others, NONE), n):
                inside = scores[row, column] >= low[row]
                row, column = row[inside], column[inside]
                yield row, column, positive[row], positive_score[row]

    return choose
