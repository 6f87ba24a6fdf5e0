"""Prefix polynomial hashes over symbol sequences, and what follows from them.

A sequence is any array of integers: the bytes of a text or the hashes of its words. Hashes are taken
modulo 2**64, so that numpy's wrapping arithmetic does the work; callers that need certainty compare
the symbols themselves afterwards.
"""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd base and of its inverse modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p))
        have = _POWERS[base] = (both[0], both[1])
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class PrefixHash:
    """Hashes of any range of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = BASES[0]):
        n = len(symbols)
        self.powers, self.inverse = _powers(base, n + 1)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * self.powers[:n], out=self.prefix[1:])

    def ranges(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Hash of ``[start, start + length)`` for each pair."""
        return (self.prefix[starts + lengths] - self.prefix[starts]) * self.inverse[starts]

    def grams(self, k: int) -> np.ndarray:
        """Mixed hash of every run of ``k`` symbols."""
        n = len(self.prefix) - k
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.prefix[k:] - self.prefix[:n]) * self.inverse[:n])

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common extension of each pair of positions, at most ``most``, by binary search."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64).copy()
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high + 1) >> 1
            same = self.ranges(a, mid) == self.ranges(b, mid)
            low = np.where(same, mid, low)
            high = np.where(same, high, mid - 1)
        return low


def window_anchors(symbols: np.ndarray, bounds: np.ndarray, window: int, k: int) -> dict[str, np.ndarray]:
    """Content-defined anchors of all windows of ``window`` symbols in several sequences.

    ``bounds`` holds the ``n + 1`` offsets of the sequences in ``symbols``. A window's anchor is the
    run of ``k`` symbols in it with the smallest hash (the first of equal ones), so equal windows have
    equal anchors at equal places, wherever they stand. Consecutive windows mostly share their anchor:
    one entry is returned per anchor, with the windows it stands for.

    ``row``: index of the sequence; ``pos``: where the anchor starts; ``first``, ``last``: starts of its
    first and last window (all relative to the sequence); ``anchor``: hash of the anchor; ``span``: hash
    of the symbols that its windows cover.
    """
    parts = []
    step = 1 << 21
    if len(symbols) and int(bounds[-1] - bounds[0]) > 2 * step and len(bounds) == 2:
        for at in range(0, len(symbols) - window + 1, step):
            part = _anchors(symbols[at : at + step + window - 1], None, window, k)
            for name in ("pos", "first", "last"):
                part[name] += at
            parts.append(part)
    else:
        parts.append(_anchors(symbols, bounds, window, k))
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else _anchors(symbols[:0], None, window, k)


def _anchors(symbols: np.ndarray, bounds: np.ndarray | None, window: int, k: int) -> dict[str, np.ndarray]:
    bounds = np.array([0, len(symbols)]) if bounds is None else bounds
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - window + 1, 0)
    if not counts.sum():
        none = np.zeros(0, np.int64)
        return {"row": none, "pos": none, "first": none, "last": none, "anchor": np.zeros(0, np.int64), "span": np.zeros(0, np.int64)}
    hashes = PrefixHash(symbols)
    grams = hashes.grams(k)
    bits = np.uint64(int(len(grams)).bit_length())
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    least = _sliding_min(ranked, window - k + 1)
    rows = np.flatnonzero(counts)
    # starts of all windows that lie within one sequence
    ends = np.cumsum(counts[rows])
    starts = np.arange(ends[-1]) + np.repeat(bounds[rows] - np.concatenate(([0], ends[:-1])), counts[rows])
    pos = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], pos[1:] != pos[:-1])))
    last = starts[np.concatenate((new[1:], [len(pos)])) - 1]
    first, at = starts[new], pos[new]
    row = np.searchsorted(bounds, first, "right") - 1
    span = mix(hashes.ranges(first, last - first + window) + (last - first).astype(np.uint64) * np.uint64(BASES[1]))
    base = bounds[row]
    return {"row": row, "pos": at - base, "first": first - base, "last": last - base, "anchor": grams[at].view(np.int64), "span": span.view(np.int64)}


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima within blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def word_symbols(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, the word offsets of the texts, and each word's byte start and end.

    Words are runs of bytes other than space and the controls 9 to 13. Byte positions are relative to
    ``bounds[0]``.
    """
    text = text[bounds[0] : bounds[-1]]
    inner = (text != 32) & ((text < 9) | (text > 13))
    edge = np.zeros(len(text) + 1, bool)
    edge[bounds - bounds[0]] = True
    before = np.concatenate(([False], inner[:-1]))
    after = np.concatenate((inner[1:], [False]))
    starts = np.flatnonzero(inner & (~before | edge[:-1]))
    ends = np.flatnonzero(inner & (~after | edge[1:])) + 1
    hashes = np.concatenate(
        [np.zeros(0, np.uint64)]
        + [
            _word_hashes(text, starts[a : a + (1 << 18)], ends[a : a + (1 << 18)])
            for a in range(0, len(starts), 1 << 18)
        ]
    )
    return hashes, np.searchsorted(starts, bounds - bounds[0]), starts, ends


def _word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    base = starts[0]
    hashes = PrefixHash(text[base : ends[-1]])
    return mix(hashes.ranges(starts - base, ends - starts) + (ends - starts).astype(np.uint64))
