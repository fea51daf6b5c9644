"""Singular values and right singular vectors of a small square matrix, to high accuracy.

Householder reflections bring the matrix to bidiagonal form. The quotient-difference algorithm with
shifts then finds the squares of the singular values without ever subtracting large numbers from
each other, and each vector follows from two factorisations that meet where they agree best.
"""

from __future__ import annotations

import numpy as np

NEGLIGIBLE = 1e-31
"""A squared entry this small, next to the squares on the diagonal, no longer changes them."""
EQUAL = 1e-9
"""Squares that differ by less, relative to their size, count as one square with several vectors."""


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector of the reflection that leaves only the first entry of ``x``."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, entries ``b`` above it and an orthogonal ``right`` such that the matrix is an
    orthogonal matrix times the bidiagonal one times ``right`` transposed."""
    m = np.array(matrix, float)
    size = len(m)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(v, v @ m[k:, k:])
        if k + 2 < size:
            v = _reflector(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diagonal(m).copy(), np.diagonal(m, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One step: the next ``q`` and ``e``, whose squares are smaller by ``shift``, and a bound from
    above for the smallest of them. None when the shift was greater than the smallest square."""
    d = least = q[0] - shift
    new_q, new_e = [], []
    for above, following in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + above
        if total == 0:
            return None
        ratio = following / total
        new_q.append(total)
        new_e.append(above * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else (new_q + [d], new_e, least)


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squares of the singular values of a bidiagonal matrix without zeros on its diagonal,
    greatest first."""
    found = []
    waiting = [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while waiting:
        q, e, shifted = waiting.pop()
        least, back = min(q), 0.5
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= NEGLIGIBLE * (shifted + min(q[k], q[k + 1]))), None)
            if cut is not None:
                waiting.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                least, back = min(q), 0.5
                continue
            # ``least`` is a little too great a shift; how far to stay below it is learned as it goes.
            shift = least * (1 - back)
            stepped = _transform(q, e, shift)
            if stepped is None:
                if shift == 0:
                    raise ArithmeticError("the diagonal holds a zero")
                back = min(1.0, 4 * back)
                continue
            q, e, least = stepped
            shifted += shift
            back /= 4
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """For each square the vector from the factorisations downwards and upwards, joined at the row
    where the least is left over. All squares are worked on at once."""
    size, tiny = len(a), np.finfo(float).tiny ** 0.5
    nonzero = lambda x: np.where(np.abs(x) < tiny, tiny, x)
    down, up = np.empty((size, len(squares))), np.empty((size, len(squares)))  # multipliers
    s, p = np.empty_like(down), np.empty_like(down)
    s[0] = -squares
    for i in range(size - 1):
        down[i] = a[i] * b[i] / nonzero(s[i] + a[i] ** 2)
        s[i + 1] = down[i] * (b[i] / a[i]) * s[i] - squares
    p[-1] = a[-1] ** 2 - squares
    for i in range(size - 2, -1, -1):
        pivot = nonzero(b[i] ** 2 + p[i + 1])
        up[i] = a[i] * b[i] / pivot
        p[i] = p[i + 1] * (a[i] ** 2 / pivot) - squares
    left = s + p + squares
    left[-1] = s[-1] + a[-1] ** 2
    twist = np.argmin(np.abs(left), axis=0)
    z = np.zeros_like(down)
    z[twist, np.arange(len(squares))] = 1
    for i in range(size - 2, -1, -1):
        z[i] = np.where(i < twist, -down[i] * z[i + 1], z[i])
    for i in range(1, size):
        z[i] = np.where(i > twist, -up[i - 1] * z[i - 1], z[i])
    return z / np.linalg.norm(z, axis=0)


def right_singular_vectors(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The right singular vectors of a bidiagonal matrix, one column for each of ``squares`` (in
    falling order). Equal squares get an orthogonal basis of their common space."""
    z = _twisted(a, b, squares)
    bounds = [0, *(np.flatnonzero(np.diff(squares) < -EQUAL * squares[:-1]) + 1), len(squares)]
    for start, end in zip(bounds, bounds[1:]):
        if end - start > 1:
            product = np.diag(a ** 2 + np.append(0, b ** 2)) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
            beside = product - squares[start:end].mean() * (1 + EQUAL / 100) * np.eye(len(a))
            basis = np.random.default_rng(1).normal(size=(len(a), end - start))
            for _ in range(4):
                basis = np.linalg.qr(np.linalg.solve(beside, basis))[0]
            z[:, start:end] = basis
    return np.linalg.qr(z)[0]


def singular_directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The squares of the singular values of a square matrix, greatest first, and the right singular
    vectors as columns. Squares that are zero but for rounding, and their vectors, are left out."""
    a, b, right = bidiagonalise(matrix)
    scale = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if scale == 0:
        return np.zeros(0), np.zeros((len(a), 0))
    smallest = scale * np.finfo(float).eps
    a = np.where(np.abs(a) < smallest, smallest, a)
    squares = squared_singular_values(a, b)
    squares = squares[squares > (len(a) * 4 * smallest) ** 2]
    return squares, right @ right_singular_vectors(a, b, squares)
