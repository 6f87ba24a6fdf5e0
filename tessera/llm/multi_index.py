"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised to its nearest centroid: a pair of centroids is a
cell. A query ranks the centroids of either half by inner product and walks the cells in order of their
summed products with a heap, until the cells hold enough vectors. What they hold is ranked by the exact
inner product of the original vectors.

Centroids are learned from a bounded sample, which also tells how large a share of the vectors a query has
to visit for the wanted recall. Every vector is indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.plans import materialize
from tessera.llm.tables import bounded_sample

GROUP_ROWS = 8192
QUERY_ROWS = 4096
# Queries whose cells one task chooses, and that are scored at once; bounds the table of their scores.
TOGETHER = 256


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` of the rows with an id and a vector of finite numbers that are not all zero, as doubles."""
    v = F.col("v")
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0))


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and the share of all vectors that a query visits."""

    left: np.ndarray
    right: np.ndarray
    visit: float

    @property
    def cells(self) -> int:
        return len(self.left) * len(self.right)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        half = self.left.shape[1]
        near = [((c**2).sum(1) - 2 * part @ c.T).argmin(1) for c, part in ((self.left, vectors[:, :half]), (self.right, vectors[:, half:]))]
        return near[0] * len(self.right) + near[1]

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Cells by falling summed inner product of their centroids with the query."""
        half = self.left.shape[1]
        a, b = self.left @ query[:half], self.right @ query[half:]
        first, second = np.argsort(-a).tolist(), np.argsort(-b).tolist()
        a, b = (-a[first]).tolist(), (-b[second]).tolist()
        width, heap = len(second), [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first[i] * width + second[j]
            if j + 1 < width:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


def _centroids(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    points = np.unique(points, axis=0)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(steps):
        near = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        count = np.bincount(near, minlength=len(centres))
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def fit_index(sample: np.ndarray, total: int, nearest: int = 20, recall: float = 0.96, seed: int = 5) -> MultiIndex:
    """Learn centroids from a sample of an index of ``total`` vectors, and the share to visit for a recall."""
    rng = np.random.default_rng(seed)
    k = int(np.clip(np.sqrt(total) / 4, 1, 128))
    half = sample.shape[1] // 2
    index = MultiIndex(_centroids(sample[:, :half], k, rng), _centroids(sample[:, half:], k, rng), 1.0)
    cells = index.cells_of(sample)
    count = np.bincount(cells, minlength=index.cells)
    need = []
    for i in rng.choice(len(sample), min(200, len(sample)), replace=False):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        best = np.argpartition(-scores, min(nearest, len(scores) - 1))[:nearest]
        order = np.fromiter(index.walk(sample[i]), np.int64, index.cells)
        seen = np.empty(index.cells)
        seen[order] = np.cumsum(count[order]) / len(sample)
        need.append(seen[cells[best]])
    return MultiIndex(index.left, index.right, min(1.0, float(np.quantile(np.concatenate(need), recall)) + 0.01))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    nearest: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 10_000,
    recall: float = 0.96,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``nearest`` vectors found for each query, its own id excluded.

    ``score`` is the inner product in double precision, ties go to the smaller id, ranks start at 1. Rows
    without an id, and vectors that are null, zero or not finite, take no part; neither do vectors of another
    length than most of the sample. Of rows with equal ids each counts as a candidate, and the smallest vector as the query. Other columns are
    ignored. The driver gets at most ``sample_rows`` vectors and one count per cell.
    """
    kind = "query_id bigint, rank int, vec_id bigint, score double"
    rows = materialize(usable_vectors(vectors, id_col, vector_col), "vectors")
    asked = usable_vectors(queries, id_col, vector_col).groupBy("id").agg(F.min("v").alias("v"))
    sample = [r.v for r in sorted(bounded_sample(rows, "id", sample_rows).collect())]
    if not sample:
        return rows.sparkSession.createDataFrame([], kind)
    lengths = np.bincount([len(v) for v in sample])
    size = int(lengths.argmax())
    rows, asked = rows.where(F.size("v") == size), asked.where(F.size("v") == size)
    total = rows.count()
    index = fit_index(np.array([v for v in sample if len(v) == size]), total, nearest, recall)
    placed = materialize(rows.mapInArrow(_placed(index), "id long, v array<double>, cell int"), "cells")
    count = np.zeros(index.cells, np.int64)
    for r in placed.groupBy("cell").count().collect():
        count[r.cell] = r["count"]
    ends = np.cumsum(count)

    # A cell takes the places up to its end; a group is a stretch of places, so large cells span several.
    edges = rows.sparkSession.createDataFrame([(i, int(e - n), int(n)) for i, (e, n) in enumerate(zip(ends, count, strict=True)) if n], "cell int, start long, rows long")
    share = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    grouped = placed.join(F.broadcast(edges), "cell").withColumn("part", F.floor((F.col("start") + F.floor(share * F.col("rows"))) / GROUP_ROWS).cast("int"))
    parts = int(-(-total // GROUP_ROWS))
    questions = asked.count()
    blocks = max(1, -(-questions // QUERY_ROWS))
    visits = asked.repartition(max(1, -(-questions // TOGETHER)), "id").mapInArrow(_visits(index, count, GROUP_ROWS), "id long, v array<double>, part int, cells binary")
    visits = visits.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    held = grouped.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("part", "block", "id", "v", "cell")
    tops = (
        visits.repartition(max(1, parts * blocks), "part", "block")
        .groupBy("part", "block")
        .cogroup(held.repartition(max(1, parts * blocks), "part", "block").groupBy("part", "block"))
        .applyInArrow(_ranked(nearest), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _placed(index: MultiIndex):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = pa.array(index.cells_of(_matrix(batch.column("v"))).astype(np.int32))
                yield pa.record_batch([batch.column("id"), batch.column("v"), cells], names=["id", "v", "cell"])

    return place


def _visits(index: MultiIndex, count: np.ndarray, rows: int):
    """For each query and each group with cells to visit, these cells as a bit mask over all cells of the group."""
    ends = np.cumsum(count)
    first, last = (ends - count) // rows, (np.maximum(ends, 1) - 1) // rows
    enough = index.visit * ends[-1] if len(ends) else 0

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for i, query in enumerate(_matrix(batch.column("v"))):
                chosen, seen = np.zeros(len(count), bool), 0
                for cell in index.walk(query):
                    if count[cell]:
                        chosen[cell] = True
                        seen += count[cell]
                        if seen >= enough:
                            break
                out = []
                for part in range(int(last.max(initial=0)) + 1):
                    inside = np.flatnonzero((first <= part) & (part <= last) & (count > 0))
                    if len(inside) and chosen[inside].any():
                        out.append((part, np.int32(inside[0]).tobytes() + np.packbits(chosen[inside[0] : inside[-1] + 1]).tobytes()))
                ids = batch.column("id").take(pa.array([i] * len(out), pa.int32()))
                same = batch.column("v").take(pa.array([i] * len(out), pa.int32()))
                yield pa.record_batch([ids, same, pa.array([p for p, _ in out], pa.int32()), pa.array([m for _, m in out], pa.binary())], names=["id", "v", "part", "cells"])

    return visit


def visited_scores(queries: np.ndarray, masks: list[bytes], vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Inner products of queries with the vectors of the cells that each visits, and minus infinity elsewhere.

    ``cells`` is ascending; only visited cells are multiplied, each with the queries that visit it.
    """
    scores = np.full((len(queries), len(vectors)), -np.inf)
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    ends, names = np.append(starts[1:], len(cells)), cells[starts]
    visits = np.zeros((len(queries), len(names)), bool)
    for i, mask in enumerate(masks):
        base, bits = np.frombuffer(mask[:4], np.int32)[0], np.unpackbits(np.frombuffer(mask[4:], np.uint8))
        held = (names >= base) & (names < base + len(bits))
        visits[i, held] = bits[names[held] - base] > 0
    for j, (a, b) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        asking = np.flatnonzero(visits[:, j])
        if len(asking):
            scores[asking, a:b] = queries[asking] @ vectors[a:b].T
    return scores


def _ranked(nearest: int):
    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asked.num_rows and held.num_rows:
            order = np.lexsort((held.column("id").to_numpy(), held.column("cell").to_numpy()))
            ids, vectors, cells = held.column("id").to_numpy()[order], _matrix(held.column("v"))[order], held.column("cell").to_numpy()[order]
            names, queries, masks = asked.column("id").to_numpy(), _matrix(asked.column("v")), asked.column("cells").to_pylist()
            for a in range(0, len(names), TOGETHER):
                part = slice(a, a + TOGETHER)
                for i, row in enumerate(visited_scores(queries[part], masks[part], vectors, cells), a):
                    row[ids == names[i]] = -np.inf
                    least = np.partition(row, len(row) - nearest)[-nearest] if len(row) > nearest else -np.inf
                    # equal vectors may differ in the last bit here: score what is near the limit again, one way for all
                    near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else True) & (row > -np.inf))
                    exact = (vectors[near] * queries[i]).sum(axis=1)
                    top = np.lexsort((ids[near], -exact))[:nearest]
                    found.append((np.full(len(top), names[i]), ids[near][top], exact[top]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return rank
