"""Removal of repeated byte strings with a hash-compared suffix sort.

Two suffixes are compared in logarithmic time: prefix polynomial hashes tell whether ranges are equal,
a binary search over them gives the common extension, and the next byte decides the order. A mergesort
over such comparisons sorts the suffixes, and neighbours in the order have the longest common
extensions. The bytes of all common extensions are compared afterwards; if a hash collision has led the
sort astray, it is done again with another base.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.repeats import Windows, cut_spans, find_repeats
from tessera.llm.rolling import BASES, PrefixHash
from tessera.llm.tables import keyed, spans_of

GROUP_LIMIT = 50_000


def sort_suffixes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings ``text[start:end]`` within each run of equal ``groups``, by mergesort.

    Returns the order, and the common extension of each string with the one before it in the order
    (0 for the first of a group).
    """
    for base in BASES:
        hashes = PrefixHash(text, base)
        order = _merge_sort(text, hashes, starts, ends, groups)
        before, after = order[:-1], order[1:]
        most = np.minimum((ends - starts)[before], (ends - starts)[after])
        most = np.where(groups[before] == groups[after], most, 0)
        common = hashes.common(starts[before], starts[after], most)
        if _same_bytes(text, starts[before], starts[after], common):
            return order, np.concatenate(([0], common)) if len(order) else common
    raise ValueError("no base told these strings apart")


def _same_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> bool:
    offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return bool(np.array_equal(text[np.repeat(a, lengths) + offset], text[np.repeat(b, lengths) + offset]))


def _merge_sort(text: np.ndarray, hashes: PrefixHash, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Bottom-up: in each pass, runs of ``width`` strings merge in pairs, all pairs at once."""
    n = len(starts)
    order = np.arange(n)
    if not n:
        return order
    first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    size = np.diff(np.concatenate((first, [n])))
    begin, stop = np.repeat(first, size), np.repeat(first + size, size)
    slot = np.arange(n)
    width = 1
    while width < size.max():
        run = (slot - begin) // width
        left = run % 2 == 0
        mine = begin + run * width
        sibling = np.where(left, mine + width, mine - width)
        sibling_end = np.minimum(sibling + width, stop)
        busy = np.flatnonzero(sibling < stop)
        ahead = _rank(text, hashes, starts, ends, order, busy, sibling[busy], sibling_end[busy], left[busy])
        merged = order.copy()
        merged[np.minimum(mine, sibling)[busy] + (busy - mine[busy]) + ahead] = order[busy]
        order = merged
        width *= 2
    return order


def _rank(text, hashes, starts, ends, order, slots, low, high, strict) -> np.ndarray:
    """How many strings of the sorted run ``[low, high)`` go before the string in each slot."""
    base = low.copy()
    low, high = low.copy(), high.copy()
    mine = order[slots]
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low - base
        mid = (low[open_] + high[open_]) >> 1
        a, b = order[mid], mine[open_]
        len_a, len_b = (ends - starts)[a], (ends - starts)[b]
        most = np.minimum(len_a, len_b)
        common = hashes.common(starts[a], starts[b], most)
        within = common < most
        at = np.where(within, common, 0)
        safe = len(text) - 1
        byte_a, byte_b = text[np.minimum(starts[a] + at, safe)].astype(np.int16), text[np.minimum(starts[b] + at, safe)].astype(np.int16)
        sign = np.where(within, byte_a - byte_b, np.sign(len_a - len_b))
        before = np.where(strict[open_], sign < 0, sign <= 0)
        low[open_] = np.where(before, mid + 1, low[open_])
        high[open_] = np.where(before, high[open_], mid)


def compare_suffixes(places: dict, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated spans among places with equal anchors.

    The strings that run right from the anchors are suffix-sorted, and so are the mirrored strings that
    run left. A window that reaches ``d`` bytes left of its anchor stands elsewhere exactly if another
    place is in the same run of common extensions of ``d`` to the left and of the rest to the right.
    """
    text, bounds = places["symbols"], places["bounds"]
    n = len(bounds) - 1
    anchor = bounds[:-1] + places["pos"] - places["first"]
    groups = places["anchor"]
    right, right_common = sort_suffixes(text, anchor, bounds[1:], groups)
    mirrored = text[::-1]
    left, left_common = sort_suffixes(mirrored, len(text) - anchor, len(text) - bounds[:-1], groups)
    fresh = np.concatenate(([True], groups[1:] != groups[:-1]))
    nearest, farthest = places["pos"] - places["last"], places["pos"] - places["first"]
    reach = windows.size - windows.seed
    repeated = np.zeros((n, reach + 3), bool)
    right_class, left_class = np.empty(n, np.int64), np.empty(n, np.int64)
    for d in range(reach + 1):
        own = np.flatnonzero((nearest <= d) & (d <= farthest))
        if len(own) < 2:
            continue
        # the sorts keep groups in place, so position i of an order belongs to the group at i
        right_class[right] = np.cumsum(fresh | (right_common < windows.size - d))
        left_class[left] = np.cumsum(fresh | (left_common < d))
        both = right_class[own] * (n + 1) + left_class[own]
        sorted_ = np.argsort(both, kind="stable")
        same = both[sorted_][1:] == both[sorted_][:-1]
        twice = np.zeros(len(own), bool)
        twice[sorted_[1:][same]] = True
        twice[sorted_[:-1][same]] = True
        repeated[own[twice], d + 1] = True
    low, high = spans_of(repeated.ravel())
    place = low // repeated.shape[1]
    near, far = low % repeated.shape[1] - 1, high % repeated.shape[1] - 2
    return place, places["pos"][place] - far, places["pos"][place] - near + windows.size


def find_repeated_bytes(rows: DataFrame, size: int = 200, seed: int = 64, group_limit: int = GROUP_LIMIT):
    """Texts with repeated byte strings of ``size`` bytes, and the spans these cover (see ``find_repeats``)."""
    return find_repeats(rows, Windows(size, seed, words=False, earlier_only=False), compare_suffixes, group_limit)


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also starts anywhere else.

    Returns ``(<id_col>, n_bytes, n_removed, n_spans, kept_sha256)``, one row per input row. Null texts
    are empty; repeated rows count as separate documents, so each loses what it shares with the others;
    texts shorter than ``size`` bytes stay whole. Columns other than the two named ones are ignored.
    ``cut_repeated_bytes`` returns the remaining texts themselves.
    """
    rows = keyed(docs, id_col, text_col)
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    whole = rows.select("_id", "key", F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("whole"))
    cut = cut_repeated_bytes(rows, size, group_limit).select("_id", "removed", "runs", F.sha2("kept", 256).alias("part"))
    return whole.join(cut, "_id", "left").select(
        F.col("key").alias(id_col),
        "n_bytes",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("part", "whole").alias("kept_sha256"),
    )


def cut_repeated_bytes(rows: DataFrame, size: int = 200, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(_id, symbols, removed, runs, kept)`` of the ``rows(_id, text)`` that hold repeated anchors."""
    texts, spans = find_repeated_bytes(rows, size, min(64, size), group_limit)
    return cut_spans(texts, spans, words=False)
