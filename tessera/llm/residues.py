"""Exact inner products of whole numbers from single-precision matrix products (a residue number system).

Single precision is exact for whole numbers up to 2**24. Components are reduced modulo a few primes, small enough
that a product sum stays within that, and the Chinese remainder theorem joins the remainders to the signed score.
"""

from __future__ import annotations

import math

import numpy as np

EXACT = 1 << 24
STEP = 4096  # components multiplied at once, so that the primes of long vectors stay numerous
LARGEST_SCORE = 1 << 60


def primes_for(length: int, bound: int) -> list[int]:
    """Primes whose product exceeds four times ``bound``, each fit for exact sums over ``length`` components."""
    half = math.isqrt(EXACT // max(1, min(length, STEP)))  # remainders lie in -half to half
    primes, product, p = [], 1, min(2 * half - 1, 2047) | 1
    while product <= 4 * bound:
        if all(p % q for q in range(3, math.isqrt(p) + 1, 2)):
            primes.append(p)
            product *= p
        p -= 2
    return primes


def remainder(x: np.ndarray, p: int) -> np.ndarray:
    """The remainders of whole numbers that lie closest to zero."""
    return x - p * np.rint(x / x.dtype.type(p))


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two arrays of whole numbers, as 64-bit integers."""
    length = left.shape[1]
    bound = length * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    digits, primes = [], primes_for(length, bound)
    for p in primes:
        a, b = remainder(left, p).astype(np.float32), remainder(right, p).astype(np.float32)
        digit = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, length, STEP):
            digit = remainder(digit + remainder(a[:, at : at + STEP] @ b[:, at : at + STEP].T, p), p)
        # mixed radix: take off what the earlier digits stand for, and divide by their primes
        for q, earlier in zip(primes, digits):
            inverse = pow(q, -1, p)
            digit = remainder((digit - earlier) * np.float32(inverse - p if 2 * inverse > p else inverse), p)
        digits.append(digit)
    scores = np.zeros((len(left), len(right)), np.int64)
    for p, digit in zip(reversed(primes), reversed(digits)):
        scores *= p
        scores += digit.astype(np.int64)
    return scores
