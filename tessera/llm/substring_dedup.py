"""Removal of word sequences that already stand in an earlier document, with fixed-block anchors.

Every place serves as a reference: its words are indexed in non-overlapping blocks at fixed positions,
half as long as the shortest repeat that counts, so that each such repeat holds a whole block. Every
rolling window of a block's length probes the index, and each hit is extended word by word to the maximal
exact repeat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.repeats import Windows, cut_spans, find_repeats
from tessera.llm.rolling import PrefixHash, mix
from tessera.llm.tables import keyed

GROUP_LIMIT = 200


def compare_blocks(places: dict, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeats of at least ``windows.size`` words between places with equal anchors and different rows.

    Only the later of two rows gets the span. Groups are small here (see ``find_repeats``), so all hits
    of a block can be extended.
    """
    words, bounds = places["symbols"], places["bounds"]
    none = np.zeros(0, np.int64)
    block = windows.size // 2
    hashes = PrefixHash(words)
    _, group = np.unique(places["anchor"], return_inverse=True)
    counts = np.maximum(np.diff(bounds) - block + 1, 0)
    place = np.repeat(np.arange(len(counts)), counts)
    if not len(place):
        return none, none, none
    at = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[place]
    key = mix(hashes.ranges(at, np.int64(block))) + group[place].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    fixed = np.flatnonzero((at - bounds[place] + places["first"][place]) % block == 0)
    fixed = fixed[np.argsort(key[fixed], kind="stable")]
    low, high = np.searchsorted(key[fixed], key, "left"), np.searchsorted(key[fixed], key, "right")
    out = []
    step = 200_000
    for a in range(0, len(place), step):
        hits = (high - low)[a : a + step]
        probe = np.repeat(np.arange(a, a + len(hits)), hits)
        offset = np.arange(len(probe)) - np.repeat(np.cumsum(hits) - hits, hits)
        ref = fixed[low[probe] + offset]
        keep = places["_id"][place[ref]] < places["_id"][place[probe]]
        out.append(_extended(hashes, bounds, place, at, probe[keep], ref[keep], block, windows.size))
    mine, start, end = (np.concatenate(x) for x in zip(*out, strict=True))
    return mine, start + places["first"][mine], end + places["first"][mine]


def _extended(hashes: PrefixHash, bounds, place, at, probe, ref, block: int, size: int):
    """Maximal exact repeats around hits: the probing place, and the repeat's start and end in it."""
    a, b, mine, other = at[probe], at[ref], place[probe], place[ref]
    right = hashes.common(a, b, np.minimum(bounds[mine + 1] - a, bounds[other + 1] - b))
    left = _common_left(hashes, a, b, np.minimum(a - bounds[mine], b - bounds[other]))
    long_enough = (left + right >= size) & (right >= block)
    start, end = (a - left - bounds[mine])[long_enough], (a + right - bounds[mine])[long_enough]
    found = np.unique(np.stack((mine[long_enough], start, end)), axis=1)
    return found[0], found[1], found[2]


def _common_left(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    low, high = np.zeros(len(a), np.int64), most.copy()
    for _ in range(int(high.max(initial=0)).bit_length()):
        mid = (low + high + 1) >> 1
        same = hashes.ranges(a - mid, mid) == hashes.ranges(b - mid, mid)
        low = np.where(same, mid, low)
        high = np.where(same, high, mid - 1)
    return low


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Remove every word covered by ``size`` consecutive words that also start in a row with a smaller id.

    Returns ``(<id_col>, n_words, n_removed, kept_sha256)``, one row per input row; the digest is that of
    the remaining words joined by one space. Words are runs of characters other than space, tab and line
    breaks. Null texts have no words. Of rows with equal or null ids, the one with the smaller text counts
    as earlier (nulls first). Other columns are ignored. ``cut_repeated_passages`` returns the texts.
    """
    rows = keyed(docs, id_col, text_col)
    whole = cut_spans(rows, None, words=True).select("_id", F.col("symbols").alias("n_words"), F.sha2("kept", 256).alias("whole"))
    cut = cut_repeated_passages(rows, size, group_limit).select("_id", "removed", F.sha2("kept", 256).alias("part"))
    out = rows.select("_id", "key").join(whole, "_id").join(cut, "_id", "left")
    return out.select(
        F.col("key").alias(id_col),
        "n_words",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("part", "whole").alias("kept_sha256"),
    )


def cut_repeated_passages(rows: DataFrame, size: int = 50, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(_id, symbols, removed, runs, kept)`` of the ``rows(_id, text)`` that hold repeated anchors."""
    texts, spans = find_repeats(rows, Windows(size, min(16, size), words=True, earlier_only=True), compare_blocks, group_limit)
    return cut_spans(texts, spans, words=True)
