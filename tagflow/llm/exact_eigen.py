"""Largest eigenvalues and eigenvectors of an integer covariance matrix, without rounding first.

The characteristic polynomial is computed exactly: modulo many primes by reduction to
Hessenberg form, then joined by the Chinese remainder theorem.  All its roots are real, so the
sign changes of its shifted coefficients count the roots above any number exactly (Descartes'
rule), which isolates each root to any precision, repeated roots included.  Eigenvectors follow by
inverse iteration in long decimals.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np

# Products of two residues below this fit a signed 64-bit integer.
PRIME_LIMIT = 1 << 31
# Binary digits to which a root is found, relative to itself; closer roots count as one.
ROOT_BITS = 128
# Decimal digits of the inverse iteration.
DIGITS = 100
STEPS = 4


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3.4e9."""
    odd = (n - 1) & (1 - n)
    d, turns = (n - 1) // odd, odd.bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, d, n)
        if x in (1, n - 1):
            continue
        if not any((x := x * x % n) == n - 1 for _ in range(turns - 1)):
            return False
    return True


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Enough primes to tell the polynomial's coefficients apart.

    For a matrix without negative eigenvalues the coefficients sum to at most
    ``(1 + trace / d) ** d``.
    """
    d = len(matrix)
    mean = sum(matrix[i][i] for i in range(d)) // d + 2
    bits, found, n = d * mean.bit_length() + 2, [], PRIME_LIMIT - 1
    while 30 * len(found) < bits:
        if _is_prime(n):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients of ``det(xI - matrix)`` modulo the prime ``p``, the constant first."""
    d = len(matrix)
    h = np.array([[x % p for x in row] for row in matrix], dtype=np.int64)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(axis=1)) % p

    # Polynomials of the leading blocks, each from those before it.
    leading = np.zeros((d + 1, d + 1), dtype=np.int64)
    leading[0, 0] = 1
    for k in range(1, d + 1):
        row = np.roll(leading[k - 1], 1) - h[k - 1, k - 1] * leading[k - 1] % p
        weights, product = np.zeros(k - 1, dtype=np.int64), 1
        for i in range(k - 2, -1, -1):
            product = product * int(h[i + 1, i]) % p
            weights[i] = product * int(h[i, k - 1]) % p
        leading[k] = (row - (weights[:, None] * leading[: k - 1] % p).sum(axis=0)) % p
    return leading[d].tolist()


def join_residues(residues: dict[int, list[int]]) -> list[int]:
    """The integer coefficients that have these residues modulo each prime."""
    whole = math.prod(residues)
    total = [0] * len(next(iter(residues.values())))
    for p, values in residues.items():
        rest = whole // p
        unit = rest * pow(rest, -1, p)
        total = [t + v * unit for t, v in zip(total, values, strict=True)]
    return [t - whole if t > whole // 2 else t for t in (t % whole for t in total)]


def _value(coefficients: list[int], x: int) -> int:
    total = 0
    for c in reversed(coefficients):
        total = total * x + c
    return total


def _roots_above(coefficients: list[int], x: int) -> int:
    """How many roots are larger than ``x``: sign changes of the polynomial moved by it."""
    moved = coefficients[:]
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += x * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


class Root(NamedTuple):
    """A root ``units / 2**scale`` with the number of larger roots and of equal ones."""

    units: int
    scale: int
    larger: int
    equal: int


def find_root(coefficients: list[int], k: int) -> Root | None:
    """The ``k``-th largest root, counted from 1; nothing if it is zero.

    The polynomial must have no negative root.
    """
    zeros = next(i for i, c in enumerate(coefficients) if c)
    own = coefficients[zeros:]
    d = len(own) - 1
    if k > d:
        return None
    # The k-th root is at least this ratio of neighbouring coefficients, by Newton's sums.
    upper, lower = abs(own[d - k + 1]) * math.comb(d, k), abs(own[d - k])
    scale = ROOT_BITS + max(0, upper.bit_length() - lower.bit_length() + 1)
    own = [c << (scale * (d - i)) for i, c in enumerate(own)]
    low, high = 0, abs(own[d - 1]) + 1
    larger_low, larger_high = d, 0
    while high - low > 1 and larger_low - larger_high > 1:
        middle = (low + high) // 2
        found = _roots_above(own, middle)
        if found >= k:
            low, larger_low = middle, found
        else:
            high, larger_high = middle, found
    if larger_low - larger_high == 1:
        # One root is left between the bounds; above it the sign follows from the larger roots.
        positive = larger_high % 2 == 0
        while high - low > 1:
            middle = (low + high) // 2
            value = _value(own, middle)
            if value == 0 or (value > 0) == positive:
                high = middle
            else:
                low = middle
    return Root(high, scale, larger_high, larger_low - larger_high)


def eigenvectors(matrix: list[list[int]], root: Root) -> list[list[float]]:
    """Orthonormal vectors that the matrix multiplies by the root, one for each equal root."""
    d = len(matrix)
    with localcontext(prec=DIGITS):
        value = Decimal(root.units) / Decimal(2**root.scale)
        shifted = np.array([[Decimal(x) for x in row] for row in matrix], dtype=object)
        shifted[np.arange(d), np.arange(d)] -= value
        draws = np.random.default_rng(7).integers(1, 1000, (d, root.equal))
        found = np.array([[Decimal(int(x)) for x in row] for row in draws], dtype=object)
        order, factors, upper = _eliminate(shifted, value)
        for _ in range(STEPS):
            found = _orthonormal(_solve(order, factors, upper, found))
        return [[float(x) for x in column] for column in found.T]


def _eliminate(a: np.ndarray, scale: Decimal) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row order, factors and upper triangle of a nearly singular matrix."""
    d = len(a)
    upper, order = a.copy(), np.arange(d)
    factors = np.full((d, d), Decimal(0), dtype=object)
    least = scale.scaleb(2 - DIGITS)
    for k in range(d):
        best = k + int(np.argmax(np.abs(upper[k:, k])))
        for rows in (upper, factors, order):
            rows[[k, best]] = rows[[best, k]]
        if abs(upper[k, k]) < least:
            upper[k, k] = least
        factors[k + 1 :, k] = upper[k + 1 :, k] / upper[k, k]
        upper[k + 1 :, k:] = upper[k + 1 :, k:] - np.outer(factors[k + 1 :, k], upper[k, k:])
    return order, factors, upper


def _solve(order: np.ndarray, factors: np.ndarray, upper: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = right[order]
    for k in range(len(x)):
        x[k + 1 :] = x[k + 1 :] - np.outer(factors[k + 1 :, k], x[k])
    for k in range(len(x) - 1, -1, -1):
        x[k] = x[k] / upper[k, k]
        x[:k] = x[:k] - np.outer(upper[:k, k], x[k])
    return x


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    done = []
    for column in columns.T:
        for other in done * 2:
            column = column - other * (other * column).sum()
        done.append(column / (column * column).sum().sqrt())
    return np.array(done, dtype=object).T
