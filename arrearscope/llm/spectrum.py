"""Largest eigenvalues and eigenvectors of an exact integer matrix.

The characteristic polynomial is computed modulo many primes, each by reducing
the matrix to Hessenberg form, and put together by the Chinese remainder
theorem. Its coefficients are exact, so the number of eigenvalues above any
bound is known for certain, repeated ones included, and each can be narrowed
down to any precision. Inverse iteration at an eigenvalue then gives its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Significant bits of an eigenvalue, and digits carried for its vector.
BITS, DIGITS = 96, 60


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every number below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return n % 2 == 1 and all(
        (x := pow(base, odd, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))
        for base in (2, 3, 5, 7))


def _primes() -> Iterator[int]:
    """Primes below 2^31, so that products of two remainders fit 64 bits, largest first."""
    return (n for n in range(2 ** 31 - 1, 2 ** 30, -2) if _is_prime(n))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo `prime`, constant first."""
    h = matrix.copy()
    size = len(h)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1:, k])
        if not len(pivots):
            continue
        row = k + 1 + pivots[0]
        h[[k + 1, row]] = h[[row, k + 1]]
        h[:, [k + 1, row]] = h[:, [row, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % prime).sum(1)) % prime
    # One row per leading block of the Hessenberg matrix, built from the smaller ones.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(1, size + 1):
        weights, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * below % prime
            if i:
                below = below * int(h[i, i - 1]) % prime
        found[k, 1:] = found[k - 1, :-1]
        found[k] = (found[k] - (weights[:, None] * found[:k] % prime).sum(0)) % prime
    return found[size]


def symmetric_sums(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The elementary symmetric sums e0 = 1, e1, ... of the matrix's eigenvalues.

    They are the coefficients of its characteristic polynomial without signs.
    `matrix` is symmetric without negative eigenvalues, so none is negative,
    and the k-th is at most C(size, k) * (trace / size)^k. Primes are dealt over tasks.
    """
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes, product = [], 1
    for prime in _primes():
        primes.append(prime)
        product *= prime
        if product > bound:
            break

    def reduce(batches):
        for batch in batches:
            chosen = batch.column(0).to_pylist()
            rows = [polynomial_modulo(np.array([[c % p for c in row] for row in matrix], np.int64), p).tolist()
                    for p in chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(chosen, pa.int64()), pa.array(rows, pa.list_(pa.int64()))], ["prime", "found"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInArrow(
        reduce, "prime long, found array<long>").collect()
    sums = [0] * (size + 1)
    for row in rests:
        others = product // row["prime"]
        unit = others * pow(others, -1, row["prime"])
        for k in range(size + 1):
            sums[k] += unit * (row["found"][size - k] * (-1) ** k % row["prime"])
    return [s % product for s in sums]


def _above(sums: list[int], bound: int, scale: int) -> int:
    """How many eigenvalues exceed bound / 2^scale.

    A polynomial whose roots are all real has as many positive ones as its
    coefficients change sign; shifting it by `bound` makes these the roots above.
    """
    shifted = [(-1) ** k * (s << scale * k) for k, s in enumerate(sums)]
    for end in range(len(sums), 1, -1):
        for k in range(1, end):
            shifted[k] += bound * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_eigenvalues(sums: list[int], count: int) -> list[Fraction]:
    """The `count` largest eigenvalues above 0, repeated ones repeated, each
    from below and less than one part in 2^BITS off."""
    rank = max(k for k, s in enumerate(sums) if s)
    found = []
    for number in range(min(count, rank)):
        low, high, scale = 0, sums[1] + 1, 0
        while low.bit_length() <= BITS:
            if high - low == 1:
                low, high, scale = 2 * low, 2 * high, scale + 1
            middle = (low + high) // 2
            if _above(sums, middle, scale) > number:
                low = middle
            else:
                high = middle
        found.append(Fraction(low, 2 ** scale))
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchanges, in decimal arithmetic."""
    a = np.column_stack([matrix, right])
    size = len(a)
    for k in range(size):
        row = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, row]] = a[[row, k]]
        a[k + 1:, k:] -= np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
    x = a[:, -1].copy()
    for k in range(size - 1, -1, -1):
        x[k] = (x[k] - (a[k, k + 1:size] * x[k + 1:]).sum()) / a[k, k]
    return x


def eigenvectors(matrix: list[list[int]], values: list[Fraction]) -> np.ndarray:
    """One unit vector per value, as rows; those of a repeated value at right angles."""
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        whole = np.array([[Decimal(c) for c in row] for row in matrix], object)
        for number, value in enumerate(values):
            # A little beside the value, so that the matrix can still be inverted.
            near = Decimal(value.numerator) / Decimal(value.denominator) * (1 - Decimal(2) ** -BITS / 3)
            shifted = whole - near * np.array([[Decimal(int(i == j)) for j in range(len(whole))]
                                               for i in range(len(whole))], object)
            # Another start for each, so that repeated values get vectors of their own.
            vector = np.array([Decimal(pow(i + 2, number + 1, 1009)) for i in range(len(whole))], object)
            for _ in range(2):
                vector = _solve(shifted, vector)
                for other in found:
                    vector = vector - (vector * other).sum() * other
                vector = vector / (vector * vector).sum().sqrt()
            found.append(vector)
        return np.array([[float(c) for c in vector] for vector in found])
