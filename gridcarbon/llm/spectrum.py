"""Leading eigenvalues and eigenvectors of an integer matrix, found exactly.

The matrix is symmetric with no negative eigenvalue, such as a scatter matrix.
Its characteristic polynomial is worked out modulo many primes (reduction to
Hessenberg form, then a recursion) and put together by Chinese remainders, so
no rounding enters it. All its roots are real, hence the sign changes of the
shifted polynomial count the roots above any number exactly, repeated ones
included, and halving intervals pins each root down to any precision.
Eigenvectors follow by inverse iteration in long decimals.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from math import comb

import numpy as np

EXTRA_BITS = 96  # of each eigenvalue, behind the binary point


def is_prime(n: int) -> bool:
    """Exact for odd numbers below 3 215 031 751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(matrix: np.ndarray) -> list[int]:
    """Primes below 2**31 whose product exceeds every coefficient: by
    Maclaurin's inequality the k-th is at most that of equal eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo ``p``, lowest power first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):
        filled = np.flatnonzero(h[k + 1:, k])
        if not len(filled):
            continue
        pivot = k + 1 + int(filled[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(1, size + 1):
        weight = np.zeros(k, np.int64)
        below = 1
        for row in range(k - 1, -1, -1):
            weight[row] = h[row, k - 1] * below % p
            below = below * int(h[row, row - 1]) % p if row else 0
        polynomials[k, 1:] = polynomials[k - 1, :-1]
        polynomials[k] = (polynomials[k] - (weight[:, None] * polynomials[:k] % p).sum(axis=0)) % p
    return polynomials[size].tolist()


def combine(remainders: dict[int, list[int]]) -> list[int]:
    """The polynomial's integer coefficients from those modulo each prime.
    Their signs alternate, as no root is negative."""
    product = 1
    for p in remainders:
        product *= p
    size = len(next(iter(remainders.values()))) - 1
    total = [0] * (size + 1)
    for p, coefficients in remainders.items():
        rest = product // p
        unit = rest * pow(rest, -1, p)
        for k, c in enumerate(coefficients):
            total[k] += unit * (c if (size - k) % 2 == 0 else -c % p)
    return [c % product * (-1) ** (size - k) for k, c in enumerate(total)]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x`` > 0: the sign changes after moving ``x`` to zero."""
    power, scaled = 1, []
    for c in polynomial:
        scaled.append(c * power)
        power *= x
    left, signs = np.array(scaled[::-1], object), []
    while len(left):
        left = np.cumsum(left)
        signs.append(left[-1] > 0 if left[-1] else None)
        left = left[:-1]
    signs = [s for s in signs if s is not None]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def root(polynomial: list[int], number: int, limit: int) -> tuple[int, int, int]:
    """(low, first, last): the root that is ``number``-th from the top lies in
    (low, low + 1] / 2**EXTRA_BITS, and so do those from ``first`` to ``last``.
    ``limit`` is at least the greatest root."""
    size = len(polynomial) - 1
    fine = [c << EXTRA_BITS * (size - k) for k, c in enumerate(polynomial)]
    low, high = 0, (limit + 1) << EXTRA_BITS
    above_low, above_high = size, 0
    while high - low > 1:
        middle = (low + high) // 2
        if above_low == number and above_high == number - 1:
            value = 0
            for c in reversed(fine):
                value = value * middle + c
            above = number - 1 if value == 0 or (value > 0) == (number % 2 == 1) else number
        else:
            above = roots_above(fine, middle)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return low, above_high + 1, above_low


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchanges, in decimals."""
    a, size = np.concatenate([matrix, right], axis=1), len(matrix)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k + 1:, k:] -= np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
    x = a[:, size:]
    for k in range(size - 1, -1, -1):
        x[k] = (x[k] - (a[k, k + 1:size, None] * x[k + 1:]).sum(axis=0)) / a[k, k]
    return x


def eigenvector(matrix: np.ndarray, low: int, first: int, last: int, number: int) -> list[float]:
    """A unit eigenvector for the ``number``-th root. Roots ``first`` to ``last``
    are equal; their vectors stand at right angles to each other."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = len(str(np.trace(matrix))) + 70
        decimals = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        near = (Decimal(2 * low + 1)) / Decimal(2 << EXTRA_BITS)
        decimals[np.arange(size), np.arange(size)] -= near
        start = np.random.default_rng(size).integers(-999, 1000, (size, last - first + 1))
        vectors = np.array([[Decimal(int(v)) for v in row] for row in start], object)
        for _ in range(2):
            vectors = solve(decimals, vectors)
            for i in range(vectors.shape[1]):
                for j in range(i):
                    vectors[:, i] -= (vectors[:, i] * vectors[:, j]).sum() * vectors[:, j]
                vectors[:, i] /= (vectors[:, i] ** 2).sum().sqrt()
        return [float(v) for v in vectors[:, number - first]]
