"""Similarity join of documents by the word n-grams that they share.

The documents are the rows of a sparse matrix with one column for each n-gram. Overlaps of all pairs are the
product of that matrix with its transpose, computed in blocks:

1. Documents with equal n-gram sets are one row from here on.
2. Similar sets share an n-gram among the first few of a common order (rare ones first), as many as the
   required overlap leaves over. Documents meet in a block for each first document of such an n-gram.
3. Crowded blocks are cut into tiles of bounded size, so no task holds an unbounded group.
4. Within a tile, coarse histograms of the sets bound every overlap from above; pairs whose bound is too
   small for their sizes are discarded. What the other pairs connect forms the blocks of the product, so the
   n-grams of a document go to one block only (or to the tiles of a crowded one).
5. Tiles return links that connect what is similar, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.plans import materialize
from tessera.llm.repeats import whole_groups
from tessera.llm.rolling import PrefixHash, mix, word_symbols
from tessera.llm.tables import keyed, row_chunks, text_buffer
from tessera.operators.graph import connected_components

BUCKETS = 1 << 16
# Bins of a set's histogram. Unlike sets of up to some ten thousand n-grams stay apart with this many.
BINS = 512
TILE_ROWS = 2000
# N-grams of all sets of a tile. A task holds one tile of sets at a time, at some 60 bytes for each n-gram.
TILE_GRAMS = 3_000_000
# Terms of the product that are summed at once.
MOST_TERMS = 500_000
# Bins that the histograms of a tile compare at once.
MOST_BINS = 1 << 20


def gram_sets(text: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word ``n``-grams, and their offsets per text.

    Words are lower-cased in ASCII; a text of fewer than ``n`` words has its whole word sequence as one.
    """
    raw = text[bounds[0] : bounds[-1]]
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    words, offsets, _, _ = word_symbols(raw, bounds - bounds[0])
    lengths = np.diff(offsets)
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    row = np.repeat(np.arange(len(lengths)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[row]
    size = np.minimum(lengths, n)[row]
    grams = mix(PrefixHash(words).ranges(at, size) + size.astype(np.uint64)) if len(row) else np.zeros(0, np.uint64)
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        grams[start:end].sort()  # short runs by themselves sort faster than all of them by row and hash
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(lengths) + 1))


def common_grams(rows: DataFrame, n: int) -> np.ndarray:
    """How far above the usual each of a fixed number of hash buckets is filled, on a logarithmic scale.

    Counted over all texts. N-grams in high buckets are frequent and come last in the common order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            text, offsets = text_buffer(batch.column("text"))
            for a, b in row_chunks(offsets):
                grams, _ = gram_sets(text, offsets[a : b + 1], n)
                total += np.bincount((grams % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    filled = np.zeros(BUCKETS, np.int64)
    for r in rows.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        filled[r.bucket] = r.n
    usual = np.median(filled)
    excess = (filled - usual) / np.sqrt(usual + 1)
    return np.where(excess < 4, 0, np.log2(np.maximum(excess, 1)).astype(np.int64)).astype(np.uint8)


def _signatures(levels: np.ndarray, n: int, percent: int):
    """Per text: set size, set hash, histogram, and the first n-grams in the common order."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = text_buffer(batch.column("text"))
            for a, b in row_chunks(offsets):
                grams, bounds = gram_sets(text, offsets[a : b + 1], n)
                sizes = np.diff(bounds)
                row = np.repeat(np.arange(len(sizes)), sizes)
                whole = PrefixHash(grams).ranges(bounds[:-1], sizes)
                bins = np.bincount(row * BINS + (grams >> np.uint64(55)).astype(np.int64), minlength=len(sizes) * BINS)
                level = levels[(grams % np.uint64(BUCKETS)).astype(np.int64)]
                order = np.lexsort((level, row))  # stable, and the n-grams of a row are in order
                first = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
                keep = np.arange(len(row)) - bounds[row] < first[row]
                ends = np.concatenate(([0], np.cumsum(first))).astype(np.int32)
                histogram = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BINS), len(sizes), [None, pa.py_buffer(np.minimum(bins, 255).astype(np.uint8))])
                yield pa.record_batch(
                    [
                        batch.column("_id").slice(a, b - a),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(mix(whole + sizes.astype(np.uint64)).view(np.int64)),
                        histogram.cast(pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[order][keep].view(np.int64))),
                    ],
                    names=["_id", "n", "content", "bins", "first"],
                )

    return sign


def _connect(group: np.ndarray, i: int, others: np.ndarray, links: list[tuple[int, int]]) -> None:
    """Note a link from ``i`` to each group among ``others`` that is not its own yet, and join these groups."""
    for j in others[group[others] != group[i]].tolist():
        if group[j] != group[i]:
            links.append((i, j))
            group[group == group[j]] = group[i]


def _near(sizes: np.ndarray, bins: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of a tile whose sizes and histograms allow the similarity."""
    group, links = np.arange(len(sizes)), []
    full = (bins == 255).any(axis=1)
    step = max(1, MOST_BINS // bins.size)
    for a in range(0, len(sizes), step):
        some, rest = slice(a, a + step), slice(a, None)  # earlier sets have met these already
        most = np.minimum(bins[some, None], bins[None, rest]).sum(axis=2, dtype=np.int32)
        most = np.where(full[None, rest], np.minimum(sizes[some, None], sizes[None, rest]), most)
        close = 100 * most >= percent * (sizes[some, None] + sizes[None, rest] - most)
        for i, row in enumerate(close, a):
            _connect(group, i, a + np.flatnonzero(row), links)
    return links


def linked_sets(grams: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets of a tile: row by row of the incidence product.

    Each set's overlaps with all others are sums over the columns of its n-grams. Sets that earlier links
    already connect need no further link.
    """
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column = np.unique(grams, return_inverse=True)
    order = np.argsort(column, kind="stable")
    members, starts = row[order].astype(np.int32), np.concatenate(([0], np.cumsum(np.bincount(column))))
    group, links = np.arange(len(sizes)), []
    for i in range(len(sizes)):
        overlap = np.zeros(len(sizes), np.int64)
        step = max(1, MOST_TERMS // len(sizes))  # a column has at most one entry for each set
        for a in range(bounds[i], bounds[i + 1], step):
            mine = column[a : min(a + step, bounds[i + 1])]
            count = starts[mine + 1] - starts[mine]
            at = np.repeat(starts[mine] - np.cumsum(count) + count, count) + np.arange(count.sum())
            overlap += np.bincount(members[at], minlength=len(sizes))
        _connect(group, i, np.flatnonzero(100 * overlap >= percent * (sizes + sizes[i] - overlap)), links)
    return links


def similar_groups(
    docs: DataFrame, n: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text", tile_rows: int = TILE_ROWS, nulls_first: bool = False
) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)``: one row per input row.

    Two texts are linked when they share ``percent`` or more in a hundred of all their distinct word
    ``n``-grams; ``component_id`` is the smallest id that links lead to, the row's own included. Texts
    without words, and nulls, have no n-grams and no links. Rows with equal ids stay separate rows and count
    in order of their texts. A row without an id takes part; its links lead to null only where no row has one,
    or with ``nulls_first``. Other columns are ignored.
    """
    rows = keyed(docs, id_col, text_col, nulls_first)
    levels = common_grams(rows, n)
    signed = materialize(
        rows.select("_id", "text").mapInArrow(_signatures(levels, n, percent), "_id long, n long, content long, bins binary, first array<long>"), "signatures"
    )
    classes = materialize(signed.where("n > 0").groupBy("content", "n").agg(F.min("_id").alias("rep")), "equal_sets")
    reps = signed.join(classes.select(F.col("rep").alias("_id")), "_id", "left_semi")
    first = reps.select("_id", F.explode("first").alias("gram"))
    heads = materialize(first.groupBy("gram").agg(F.min("_id").alias("block"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows"), "shared_grams")
    blocks = materialize(first.join(heads, "gram").select("block", "_id").distinct(), "blocks")
    tiles = _tiles(blocks.withColumn("load", F.lit(1)), tile_rows)
    light = tiles.join(reps.select("_id", "n", "bins"), "_id")
    close = materialize(light.repartition("tile").sortWithinPartitions("tile").mapInArrow(_close(percent), "src long, dst long"), "close_sets")
    ends = close.select(F.explode(F.array("src", "dst")).alias("id"))
    product = connected_components(ends, close).select(F.col("component").alias("block"), F.col("id").alias("_id"))
    load = F.greatest("n", F.lit(TILE_GRAMS // tile_rows)).alias("load")
    product = materialize(product.join(signed.select("_id", "n"), "_id").select("block", "_id", load), "product_blocks")
    wanted = _tiles(product, TILE_GRAMS).groupBy("_id").agg(F.collect_set("tile").alias("tiles"))
    sets = rows.select("_id", "text").join(wanted, "_id").mapInArrow(_sets(n), "tile long, _id long, grams binary")
    links = sets.repartition("tile").sortWithinPartitions("tile").mapInArrow(_links(percent), "src long, dst long")
    joined = connected_components(classes.select(F.col("rep").alias("id")), links)
    named = classes.join(joined.select(F.col("id").alias("rep"), "component"), "rep")
    out = signed.select("_id", "n", "content").join(named.select("content", "n", "component"), ["content", "n"], "left")
    names = rows.select("_id", "key")
    out = names.join(out.select("_id", "n", F.coalesce("component", "_id").alias("component")), "_id")
    owner = names.select(F.col("_id").alias("component"), F.col("key").alias("component_id"))
    return out.join(owner, "component").select(F.col("key").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def _tiles(blocks: DataFrame, most: int) -> DataFrame:
    """``(tile, _id)``: each block as one tile, or as all pairs of its parts if its rows' ``load`` is over ``most``.

    Two parts together have about that load; a block has no more parts than rows.
    """
    filled = blocks.groupBy("block").agg(F.sum("load").alias("load"), F.count(F.lit(1)).alias("rows")).where((F.col("load") > most) & (F.col("rows") > 2))
    crowded = materialize(filled.select("block", F.least("rows", F.ceil(F.col("load") * 2 / most)).cast("int").alias("parts")), "crowded_blocks")
    dealt = blocks.join(crowded, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("_id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.select("block", "_id", "parts", "part", other.alias("other")).where("parts < 3 OR part != other")
    return dealt.select(F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other"), "parts").alias("tile"), "_id").distinct()


def _close(percent: int):
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile", 5000):
            tile, ids, sizes = (table.column(c).to_numpy() for c in ("tile", "_id", "n"))
            bins = np.frombuffer(b"".join(table.column("bins").to_pylist()), np.uint8).reshape(-1, BINS)
            starts = np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1])))
            ends = np.concatenate((starts[1:], [len(tile)]))
            pairs = ends - starts == 2
            a, b = starts[pairs], starts[pairs] + 1
            most = np.minimum(bins[a], bins[b]).sum(axis=1, dtype=np.int64)
            most = np.where((bins[a] == 255).any(axis=1), np.minimum(sizes[a], sizes[b]), most)
            both = 100 * most >= percent * (sizes[a] + sizes[b] - most)
            src, dst = ids[a[both]].tolist(), ids[b[both]].tolist()
            for a, b in zip(starts[~pairs].tolist(), ends[~pairs].tolist(), strict=True):
                for i, j in _near(sizes[a:b], bins[a:b], percent):
                    src.append(ids[a + i])
                    dst.append(ids[a + j])
            yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return close


def _sets(n: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = text_buffer(batch.column("text"))
            for a, b in row_chunks(offsets):
                grams, bounds = gram_sets(text, offsets[a : b + 1], n)
                tiles = batch.column("tiles").slice(a, b - a)
                row = np.repeat(np.arange(b - a), np.asarray(tiles.value_lengths()))
                ids, flat = np.asarray(batch.column("_id"))[a + row], tiles.flatten()
                # long sets go out a few at a time
                for low, high in row_chunks(np.concatenate(([0], np.cumsum(8 * np.diff(bounds)[row]))), 2 << 20):
                    sets = pa.array([grams[bounds[r] : bounds[r + 1]].tobytes() for r in row[low:high]], pa.binary())
                    yield pa.record_batch([flat.slice(low, high - low), pa.array(ids[low:high]), sets], names=["tile", "_id", "grams"])

    return cut


def _links(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile", 1):
            tile, ids = table.column("tile").to_numpy(), table.column("_id").to_numpy()
            raw, offsets = text_buffer(table.column("grams"))
            bounds = (offsets - offsets[0]) // 8
            starts = np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1])))
            src, dst = [], []
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(tile)], strict=True):
                for i, j in linked_sets(np.frombuffer(raw[offsets[a] : offsets[b]].tobytes(), np.uint64), bounds[a : b + 1] - bounds[a], percent):
                    src.append(ids[a + i])
                    dst.append(ids[a + j])
            yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return link


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of similar texts, the one with the smallest id; all columns stay.

    Rows without an id stay too, as nothing tells them apart; of rows with equal ids all stay if their id does.
    """
    groups = similar_groups(docs, n, percent, id_col, text_col, nulls_first=True)  # a row that always stays leads its group
    gone = groups.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(docs.columns)
