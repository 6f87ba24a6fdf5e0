"""Finding text that occurs more than once, without comparing all places with each other.

Both duplicate removers need to know which windows of a fixed number of symbols (bytes or words) stand
elsewhere too. They share this plan:

1. Every window gets a content-defined anchor, about one per hundred symbols (``window_anchors``).
   Equal windows have equal anchors, so anchors that occur once are settled by one aggregate.
2. Places whose anchor *and* whole surroundings are equal are repeats in full. They are counted with
   partial sums, so thousands of copies never meet in one task, and one of them stands for all.
3. Only representatives with equal anchors but different surroundings remain. Their surroundings, a
   few hundred bytes, are brought together by anchor and compared by the operator's own method.
   Anchors with more than ``group_limit`` different surroundings are compared by the hashes of their
   single windows in a distributed aggregate instead, so that no task holds an unbounded group.

Texts are shuffled once, to cut out the surroundings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.plans import materialize, release
from tessera.llm.rolling import PrefixHash, mix, window_anchors, word_symbols
from tessera.llm.tables import row_chunks, text_buffer

ANCHORS = "_id long, pos int, first int, last int, anchor long, span long"
PLACES = "_id long, anchor long, pos int, first int, last int, firsts array<int>, context binary"
SPANS = "_id long, start int, end int"


@dataclass(frozen=True)
class Windows:
    """Which windows count: ``size`` symbols, anchored at ``seed`` symbols; bytes or words.

    ``earlier_only``: a window is a repeat only if it also stands in a row with a smaller id;
    otherwise any other place counts, the same row included.
    """

    size: int
    seed: int
    words: bool
    earlier_only: bool


#: Compares the places of whole groups; returns arrays (index of the place, start, end) of repeated spans.
Compare = Callable[[dict, Windows], tuple[np.ndarray, np.ndarray, np.ndarray]]


def symbols_of(text: np.ndarray, bounds: np.ndarray, words: bool):
    """Symbols and their offsets per text, with each symbol's byte start and end (None for bytes)."""
    if words:
        return word_symbols(text, bounds)
    return text[bounds[0] : bounds[-1]], bounds - bounds[0], None, None


def find_repeats(rows: DataFrame, windows: Windows, compare: Compare, group_limit: int) -> tuple[DataFrame, DataFrame]:
    """Repeated spans of ``rows(_id, text)``, and the texts that have them.

    Returns ``(texts, spans)``: ``texts(_id, text)`` holds each row with a repeated anchor, ``spans(_id,
    start, end)`` the repeated windows, merged where they came together; spans may overlap.
    """
    rows = rows.select("_id", "text")
    anchors = materialize(rows.mapInArrow(_anchor_rows(windows), ANCHORS), "anchors")
    shared = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.count(F.lit(1)).alias("places"),
            (F.min("span") != F.max("span")).alias("mixed"),
            F.min("_id").alias("earliest"),
            F.max("_id").alias("latest"),
        )
        .where(F.col("earliest") < F.col("latest") if windows.earlier_only else F.col("places") > 1)
        .select("anchor", "mixed", "earliest"),
        "shared_anchors",
    )
    live = materialize(anchors.join(shared, "anchor"), "live_anchors")
    release(anchors)
    alike = live.where("NOT mixed")
    if windows.earlier_only:
        alike = alike.where(F.col("_id") > F.col("earliest"))
    mixed = live.where("mixed")
    if windows.earlier_only:
        # What holds for one place of the earliest row holds for its other places too: keep all of them.
        mixed = mixed.groupBy("anchor", "span", "_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("pos").alias("pos"), F.min("last").alias("last"), F.sort_array(F.collect_list("first")).alias("firsts")
        )
    else:
        mixed = mixed.withColumns({"n": F.lit(1), "firsts": F.array("first")})
    classes = materialize(
        mixed.groupBy("anchor", "span").agg(
            F.sum("n").alias("places"), F.min(F.struct("_id", "pos", F.col("firsts")[0].alias("first"), "last", "firsts")).alias("rep")
        ),
        "surroundings",
    )
    copies = live.where("mixed").join(
        classes.where("places > 1").select("anchor", "span", F.col("rep._id").alias("rep_id")), ["anchor", "span"]
    )
    if windows.earlier_only:
        copies = copies.where(F.col("_id") > F.col("rep_id"))
    whole = [d.select("_id", F.col("first").alias("start"), (F.col("last") + windows.size).alias("end")) for d in (alike, copies)]

    crowded = materialize(classes.groupBy("anchor").count().where(F.col("count") > group_limit).select("anchor", F.lit(True).alias("crowded")), "crowded_anchors")
    reps = classes.select("anchor", "rep.*").join(crowded, "anchor", "left")
    places = reps.groupBy("_id").agg(F.collect_list(F.struct("anchor", "pos", "first", "last", "firsts", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("places"))
    affected = live.select("_id").distinct().join(places, "_id", "left")
    texts = materialize(rows.join(affected, "_id"), "repeating_texts")

    contexts = texts.where("places IS NOT NULL").mapInArrow(_contexts(windows, crowded=False), PLACES)
    near = contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared(windows, compare), SPANS)
    parts = [*whole, near]
    if not crowded.isEmpty():
        parts.append(_window_repeats(texts, windows))
    spans = parts[0]
    for part in parts[1:]:
        spans = spans.unionByName(part)
    return texts.select("_id", "text"), spans


def _anchor_rows(windows: Windows):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = text_buffer(batch.column("text"))
            ids = batch.column("_id").to_numpy(zero_copy_only=False)
            for a, b in row_chunks(offsets):
                symbols, bounds, _, _ = symbols_of(text, offsets[a : b + 1], windows.words)
                found = window_anchors(symbols, bounds, windows.size, windows.seed)
                yield pa.record_batch(
                    [
                        pa.array(ids[a + found["row"]], pa.int64()),
                        *(pa.array(found[name].astype(np.int32)) for name in ("pos", "first", "last")),
                        pa.array(found["anchor"]),
                        pa.array(found["span"]),
                    ],
                    names=["_id", "pos", "first", "last", "anchor", "span"],
                )

    return anchors


def _contexts(windows: Windows, crowded: bool):
    """Cuts out what the windows of each listed place cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = text_buffer(batch.column("text"))
            for a, b in row_chunks(offsets):
                lists = batch.column("places").slice(a, b - a)
                flat = lists.flatten()
                if not len(flat):
                    continue
                row = np.repeat(np.arange(b - a), np.asarray(lists.value_lengths().fill_null(0)))
                fields = {name: np.asarray(flat.field(name)) for name in ("anchor", "pos", "first", "last")}
                keep = np.flatnonzero(np.asarray(flat.field("crowded").to_numpy(zero_copy_only=False), bool) == crowded)
                _, bounds, starts, ends = symbols_of(text, offsets[a : b + 1], windows.words)
                row, fields = row[keep], {k: v[keep] for k, v in fields.items()}
                firsts = flat.field("firsts").take(pa.array(keep))
                if crowded:  # each place counts for itself
                    again = np.repeat(np.arange(len(row)), np.asarray(firsts.value_lengths()))
                    shift = np.asarray(firsts.flatten()) - fields["first"][again]
                    row, fields = row[again], {k: v[again] + shift * (k != "anchor") for k, v in fields.items()}
                    firsts = firsts.take(pa.array(again))
                low, high = bounds[row] + fields["first"], bounds[row] + fields["last"] + windows.size
                if windows.words:
                    low, high = starts[low], ends[high - 1]
                raw = text[offsets[a] : offsets[b]].tobytes()
                yield pa.record_batch(
                    [
                        pa.array(np.asarray(batch.column("_id"))[a + row]),
                        *(pa.array(fields[name]) for name in ("anchor", "pos", "first", "last")),
                        firsts,
                        pa.array([raw[x:y] for x, y in zip(low.tolist(), high.tolist(), strict=True)], pa.binary()),
                    ],
                    names=["_id", "anchor", "pos", "first", "last", "firsts", "context"],
                )

    return cut


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Join sorted batches into tables of at least ``rows`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _compared(windows: Windows, compare: Compare):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            text, offsets = text_buffer(table.column("context"))
            symbols, bounds, _, _ = symbols_of(text, offsets, windows.words)
            places = {name: table.column(name).to_numpy() for name in ("_id", "anchor", "pos", "first", "last")}
            place, start, end = compare(places | {"symbols": symbols, "bounds": bounds}, windows)
            firsts = table.column("firsts").combine_chunks().take(pa.array(place))
            again = np.repeat(np.arange(len(place)), np.asarray(firsts.value_lengths()))
            place = place[again]
            shift = np.asarray(firsts.flatten()) - places["first"][place]
            start, end = start[again] + shift, end[again] + shift
            yield pa.record_batch(
                [pa.array(places["_id"][place]), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                names=["_id", "start", "end"],
            )

    return resolve


def _window_repeats(texts: DataFrame, windows: Windows) -> DataFrame:
    """Repeated windows of the crowded anchors, found by counting window hashes in partial sums."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _contexts(windows, crowded=True)(batches):
            text, offsets = text_buffer(batch.column("context"))
            symbols, bounds, _, _ = symbols_of(text, offsets, windows.words)
            counts = np.maximum(np.diff(bounds) - windows.size + 1, 0)
            place = np.repeat(np.arange(len(counts)), counts)
            offset = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
            found = mix(PrefixHash(symbols).ranges(bounds[place] + offset, np.int64(windows.size)))
            yield pa.record_batch(
                [
                    pa.array(np.asarray(batch.column("_id"))[place]),
                    pa.array((np.asarray(batch.column("first"))[place] + offset).astype(np.int32)),
                    pa.array(found.view(np.int64)),
                ],
                names=["_id", "start", "window"],
            )

    single = materialize(texts.where("places IS NOT NULL").mapInArrow(hashed, "_id long, start int, window long"), "windows")
    counted = single.groupBy("window").agg(F.count(F.lit(1)).alias("places"), F.min("_id").alias("earliest"))
    if windows.earlier_only:
        hits = single.join(counted.where("places > 1"), "window").where(F.col("_id") > F.col("earliest"))
    else:
        hits = single.join(counted.where("places > 1"), "window")
    return hits.select("_id", "start", (F.col("start") + windows.size).alias("end"))


def cut_spans(texts: DataFrame, spans: DataFrame | None, words: bool) -> DataFrame:
    """Remove spans of symbols from texts: ``(_id, symbols, removed, runs, kept)``.

    ``symbols`` and ``removed`` count bytes or words, ``runs`` the maximal removed runs; ``kept`` holds
    the remaining bytes, or the remaining words joined by one space. Without ``spans`` nothing goes.
    """
    if spans is None:
        joined = texts.select("_id", "text", F.lit(None).cast("array<struct<start:int,end:int>>").alias("spans"))
    else:
        joined = texts.join(spans.groupBy("_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = text_buffer(batch.column("text"))
            for a, b in row_chunks(offsets):
                lists = batch.column("spans").slice(a, b - a)
                _, bounds, starts, ends = symbols_of(text, offsets[a : b + 1], words)
                gone = np.zeros(bounds[-1] + 1, np.int32)
                flat = lists.flatten()
                if len(flat):
                    base = np.repeat(bounds[:-1], np.asarray(lists.value_lengths().fill_null(0)))
                    np.add.at(gone, base + np.asarray(flat.field("start")), 1)
                    np.add.at(gone, base + np.asarray(flat.field("end")), -1)
                gone = np.cumsum(gone[:-1]) > 0
                total = np.concatenate(([0], np.cumsum(gone)))
                opens = gone & ~np.concatenate(([False], gone[:-1]))
                inside = bounds[:-1][np.diff(bounds) > 0]
                opens[inside] = gone[inside]
                runs = np.concatenate(([0], np.cumsum(opens)))
                raw = text[offsets[a] : offsets[b]]
                if words:
                    kept, sizes = _kept_words(raw, bounds, starts, ends, ~gone)
                else:
                    kept, sizes = raw[~gone], np.diff(bounds) - np.diff(total[bounds])
                where = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column("_id").slice(a, b - a),
                        pa.array(np.diff(bounds)),
                        pa.array(np.diff(total[bounds])),
                        pa.array(np.diff(runs[bounds])),
                        pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(where), pa.py_buffer(np.ascontiguousarray(kept))]),
                    ],
                    names=["_id", "symbols", "removed", "runs", "kept"],
                )

    return joined.mapInArrow(cut, "_id long, symbols long, removed long, runs long, kept binary")


def _kept_words(raw: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray):
    """Bytes of the kept words with one space between those of a text, and the sizes per text."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[keep]
    starts, ends = starts[keep], ends[keep]
    later = np.concatenate(([False], row[1:] == row[:-1])) if len(row) else np.zeros(0, bool)
    # the byte before a word that is not the first of its text is a separator: it becomes the space
    out = raw.copy()
    out[starts[later] - 1] = 32
    delta = np.zeros(len(raw) + 1, np.int32)
    np.add.at(delta, starts - later, 1)
    np.add.at(delta, ends, -1)
    sizes = np.bincount(row, weights=ends - starts + later, minlength=len(bounds) - 1).astype(np.int64)
    return out[np.cumsum(delta[:-1]) > 0], sizes
