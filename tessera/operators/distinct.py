"""Sketches of sets of ids, small enough to be sent along every link of a graph.

A set of at most ``FEW`` ids is kept as 4-byte hashes and counted exactly. A larger one becomes a HyperLogLog sketch
of 2**precision registers, deflated to about a third of a byte each, with a standard error of 1.04 / sqrt(2**precision).
Registers are read by Ertl's estimator (arXiv:1702.01284), which needs no correction at either end of its range.
"""

from __future__ import annotations

import math
import zlib

import numpy as np

FEW = 192
HASH_BITS = 32


def hashes(ids: np.ndarray) -> np.ndarray:
    """A well-mixed 32-bit hash of every 64-bit id."""
    x = ids.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(32)).astype(np.uint32)


def union(few: np.ndarray, many: list[np.ndarray], precision: int) -> tuple[np.ndarray | None, np.ndarray | None]:
    """``(hashes, registers)`` of the ids with the hashes ``few`` and of sets with the registers ``many``; one is None."""
    if not many:
        few = np.unique(few)
        if len(few) <= FEW:
            return few, None
    registers = np.zeros(2**precision, np.uint8)
    rest = few >> np.uint32(precision)
    first_one = HASH_BITS - precision + 1 - np.frexp(rest.astype(np.float64))[1]
    np.maximum.at(registers, few & np.uint32(2**precision - 1), first_one.astype(np.uint8))
    for other in many:
        np.maximum(registers, other, out=registers)
    return None, registers


def deflate(registers: np.ndarray) -> bytes:
    return zlib.compress(registers.tobytes(), 1)


def inflate(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def size(few: np.ndarray | None, registers: np.ndarray | None) -> int:
    """About how many ids a set holds that ``union`` has returned."""
    if registers is None:
        return len(few)
    m, most = len(registers), HASH_BITS - (len(registers).bit_length() - 1) + 1
    counts = np.bincount(registers, minlength=most + 1).tolist()
    z = m * _full(1 - counts[most] / m)
    for n in reversed(counts[1:most]):
        z = (z + n) / 2
    return round(m * m / (2 * math.log(2) * (z + m * _empty(counts[0] / m))))


def _empty(x: float) -> float:
    """Ertl's sigma, for the share of registers that are still 0."""
    y, z, before = 1.0, x, None
    while z != before:
        x, before = x * x, z
        z, y = z + x * y, 2 * y
    return z


def _full(x: float) -> float:
    """Ertl's tau, for the share of registers below their largest value."""
    if x in (0.0, 1.0):
        return 0.0
    y, z, before = 1.0, 1 - x, None
    while z != before:
        x, before, y = math.sqrt(x), z, y / 2
        z -= (1 - x) ** 2 * y
    return z / 3
