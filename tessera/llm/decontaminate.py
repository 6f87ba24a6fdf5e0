"""Finding benchmark items in training texts, edited and paraphrased copies included.

Word n-grams of the items serve as seeds. A text that holds seeds of an item is aligned with it by
Smith-Waterman over words around the seeds, so inserted, dropped and replaced words cost a little instead of
hiding the copy. Around seeds that are rare in the corpus this is done at once; around frequent ones, which may
be mere phrases, only if enough of the item's words are near for the alignment to score enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rolling import PrefixHash, word_symbols
from tessera.llm.tables import row_chunks, text_buffer

# Benchmark text that is sent to every task at once; a larger benchmark is matched in several passes.
BLOCK_BYTES = 4 << 20
# Pairs of a text position and an index entry, or of a place and an item's word, that are looked at together.
PAIRS = 1 << 20
MATCH, MISMATCH, GAP = 2, -1, -1


def _plain_words(text: np.ndarray, bounds: np.ndarray):
    """Word hashes of lower-case texts without ASCII punctuation, with the word offsets of the texts."""
    raw = text[bounds[0] : bounds[-1]]
    keep = (raw >= 97) & (raw <= 122) | (raw >= 48) & (raw <= 57) | (raw >= 128)
    words, offsets, _, _ = word_symbols(np.where(keep, raw, 32).astype(np.uint8), bounds - bounds[0])
    return words, offsets


@dataclass(frozen=True)
class ItemBlock:
    """Some benchmark items as word hashes, and their seeds: n-gram hash, item and position, sorted by hash."""

    ids: tuple
    words: tuple[np.ndarray, ...]
    n: int
    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray


def item_block(rows: list[tuple[int, str | None]], n: int = 4) -> ItemBlock:
    """Index the n-grams of some ``(item_id, lower-case text)`` rows; items of fewer than ``n`` words are left out."""
    ids, words, seeds, items, places = [], [], [], [], []
    for item_id, text in rows:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        found, _ = _plain_words(raw, np.array([0, len(raw)]))
        if len(found) < n:
            continue
        grams = PrefixHash(found).grams(n)
        seeds.append(grams)
        items.append(np.full(len(grams), len(ids)))
        places.append(np.arange(len(grams)))
        ids.append(item_id)
        words.append(found)
    flat = [np.concatenate(x) if x else np.zeros(0, k) for x, k in ((seeds, np.uint64), (items, np.int64), (places, np.int64))]
    order = np.argsort(flat[0], kind="stable")
    return ItemBlock(tuple(ids), tuple(words), n, *(x[order] for x in flat))


def _hits(symbols: np.ndarray, bounds: np.ndarray, block: ItemBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text positions that hold a seed, and the first index entry of that seed; never across texts."""
    grams = PrefixHash(symbols).grams(block.n)
    if not len(grams) or not len(block.seeds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # a small table tells most n-grams apart from all seeds at once
    table = np.zeros(1 << 20, bool)
    table[(block.seeds & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
    maybe = np.flatnonzero(table[(grams & np.uint64((1 << 20) - 1)).astype(np.int64)])
    first = np.minimum(np.searchsorted(block.seeds, grams[maybe]), len(block.seeds) - 1)
    ends = bounds[np.searchsorted(bounds, maybe, "right")]
    real = (block.seeds[first] == grams[maybe]) & (maybe + block.n <= ends)
    return maybe[real], first[real]


def seed_frequencies(texts: DataFrame, block: ItemBlock) -> dict[int, int]:
    """In how many places of the corpus each seed of a block occurs, by index entry; summed over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.seeds), np.int64)
        for batch in batches:
            text, offsets = text_buffer(batch.column("text"))
            for a, b in row_chunks(offsets):
                _, first = _hits(*_plain_words(text, offsets[a : b + 1]), block)
                total += np.bincount(first, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["seed", "n"])

    counted = texts.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    return {r.seed: r.n for r in counted.collect()}  # at most one number for each seed of the block


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best Smith-Waterman score of two word sequences, and where in the passage that alignment starts and ends."""
    width = len(item) + 1
    score, start = np.zeros(width, np.int64), np.zeros(width, np.int64)
    best = (0, 0, 0)
    steps = np.arange(width)
    for row, word in enumerate(passage):
        diagonal = np.concatenate(([0], score[:-1] + np.where(item == word, MATCH, MISMATCH)))
        above = score + GAP
        new = np.maximum(np.maximum(diagonal, above), 0)
        origin = np.where(new == 0, row + 1, np.where(diagonal >= above, np.concatenate(([row], np.where(score[:-1] > 0, start[:-1], row))), start))
        # a gap in the item runs along the row: the best earlier cell less its distance
        reach = np.maximum.accumulate(new - GAP * steps)
        source = np.maximum.accumulate(np.where(new - GAP * steps == reach, steps, 0))
        along = reach + GAP * steps
        start, score = np.where(along > new, origin[source], origin), np.maximum(new, along)
        top = int(score.argmax())
        if score[top] > best[0]:
            best = (int(score[top]), int(start[top]), row + 1)
    return best


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, in one array."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive entries whose sizes add up to about ``PAIRS``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS)) + 1
    return (slice(a, b) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True))


def _places(at: np.ndarray, first: np.ndarray, bounds: np.ndarray, block: ItemBlock, rare: np.ndarray):
    """``(row, item, a, b, rare)`` arrays: the passages around seeds, and whether one of their seeds is rare.

    Seeds of an item that point to about the same place of the text share a passage.
    """
    copies = np.searchsorted(block.seeds, block.seeds[first], "right") - first
    at, entry = np.repeat(at, copies), _ranges(first, copies)
    row, item = np.searchsorted(bounds, at, "right") - 1, block.items[entry]
    begin = at - block.places[entry]
    order = np.lexsort((begin, item, row))
    row, item, begin, known = row[order], item[order], begin[order], rare[entry[order]]
    size = np.array([len(w) for w in block.words])[item]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(row) > 0) | (np.diff(item) != 0) | (np.diff(begin) > size[1:] // 4))))
    low, high = begin[new], begin[np.append(new[1:], len(begin)) - 1]
    row, item, size = row[new], item[new], size[new]
    margin = size // 2 + 4
    return row, item, np.maximum(bounds[row], low - margin), np.minimum(bounds[row + 1], high + size + margin), np.logical_or.reduceat(known, new)


def _shares(item: np.ndarray, a: np.ndarray, b: np.ndarray, symbols: np.ndarray, block: ItemBlock) -> np.ndarray:
    """Share of an item's words that occur between two text positions; no alignment there scores more."""
    sizes = np.array([len(w) for w in block.words])
    vocabulary, codes = np.unique(np.concatenate(block.words), return_inverse=True)
    code = np.minimum(np.searchsorted(vocabulary, symbols), len(vocabulary) - 1)
    where = np.flatnonzero(vocabulary[code] == symbols)
    step = len(symbols) + 1
    index = np.append(np.sort(code[where] * step + where), len(vocabulary) * step)  # by word, then position
    out = np.zeros(len(item))
    for part in _slices(sizes[item]):
        size = sizes[item[part]]
        word = codes[_ranges((np.cumsum(sizes) - sizes)[item[part]], size)] * step
        near = index[np.searchsorted(index, word + np.repeat(a[part], size))] < word + np.repeat(b[part], size)
        out[part] = np.add.reduceat(near, np.cumsum(size) - size, dtype=np.int64) / size
    return out


def _matches(symbols: np.ndarray, bounds: np.ndarray, block: ItemBlock, rare: np.ndarray, least: float):
    """``(row, item, score, start, end)`` of each aligned pair of text and item that scores enough."""
    at, first = _hits(symbols, bounds, block)
    if not len(at):
        return
    best: dict[tuple[int, int], tuple] = {}
    for part in _slices(np.searchsorted(block.seeds, block.seeds[first], "right") - first):
        row, item, a, b, chosen = _places(at[part], first[part], bounds, block, rare)
        unsure = np.flatnonzero(~chosen)
        if len(unsure):
            chosen[unsure] = _shares(item[unsure], a[unsure], b[unsure], symbols, block) >= least
        for i in np.flatnonzero(chosen).tolist():
            words = block.words[item[i]]
            score, start, end = align(words, symbols[a[i] : b[i]])
            share = score / (MATCH * len(words))
            key = int(row[i]), int(item[i])
            if share >= least and share > best.get(key, (0,))[0]:
                best[key] = share, int(a[i] + start - bounds[row[i]]), int(a[i] + end - bounds[row[i]])
    for (r, k), found in best.items():
        yield r, block.ids[k], *found


def _blocks(items: DataFrame, item_col: str, text_col: str, n: int) -> Iterator[ItemBlock]:
    """The benchmark in blocks of bounded size; only one of them is held at a time."""
    held, size = [], 0
    for r in items.select(F.col(item_col).alias("id"), F.lower(text_col).alias("text")).orderBy("id", "text").toLocalIterator():
        if held and size + len(r.text or "") * 4 > BLOCK_BYTES:
            yield item_block(held, n)
            held, size = [], 0
        held.append((r.id, r.text))
        size += len(r.text or "") * 4
    yield item_block(held, n)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    n: int = 4,
    most_common: float = 0.001,
    least: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """``(<id_col>, <item_col>, score, start_word, end_word)``: each text with each item that it contains.

    ``score`` is the alignment's score over that of a perfect copy; pairs below ``least`` are left out. An
    n-gram is a rare seed if it occurs at most 100 times, or in a share ``most_common`` of the texts; that decides
    how places are looked at, not what is found. Case does not matter, in any script. Positions count words
    of letters and digits. Items with fewer than ``n`` words and null texts match nothing; repeated rows are
    reported each. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("key"), F.lower(F.col(text_col).cast("string")).alias("text"))
    total = texts.count()
    kind, item_kind = texts.schema["key"].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    out = None
    for block in _blocks(items, item_col, text_col, n):
        counts = seed_frequencies(texts, block)
        most = max(100, total * most_common)
        first = np.searchsorted(block.seeds, block.seeds)
        rare = np.array([counts.get(i, 0) <= most for i in first.tolist()], bool)
        found = texts.mapInArrow(_search(block, rare, least), f"key {kind}, item {item_kind}, score double, start_word long, end_word long")
        out = found if out is None else out.unionByName(found)
    return out.withColumnsRenamed({"key": id_col, "item": item_col})


def _search(block: ItemBlock, rare: np.ndarray, least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = text_buffer(batch.column("text"))
            for a, b in row_chunks(offsets):
                found = list(_matches(*_plain_words(text, offsets[a : b + 1]), block, rare, least))
                if found:
                    row, item, score, start, end = zip(*found, strict=True)
                    keys = batch.column("key").take(pa.array([a + r for r in row]))
                    yield pa.record_batch([keys, pa.array(item), *map(pa.array, (score, start, end))], names=["key", "item", "score", "start_word", "end_word"])

    return search


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id has no contaminated text; rows without an id stay."""
    bad = find_contamination(docs, items, id_col=id_col, text_col=text_col, **options).select(F.col(id_col)).distinct()
    return docs.join(bad, id_col, "left_anti").select(docs.columns)
