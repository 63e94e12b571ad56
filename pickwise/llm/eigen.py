"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal. How many eigenvalues lie
below a number then shows in the signs of a short recurrence, so each eigenvalue
is found by bisection, and its vector by inverse iteration. Vectors of close
eigenvalues are made orthogonal to each other in every iteration.
"""

from __future__ import annotations

import numpy as np

TINY = np.finfo(float).tiny
EPSILON = np.finfo(float).eps
CLOSE = 1e-3


def tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections, the k-th for the rows after k."""
    a, mirrors = np.array(matrix, float), []
    n = len(a)
    for k in range(n - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.sqrt(mirror @ mirror)
        mirror[0] += np.copysign(length, mirror[0])
        size = np.sqrt(mirror @ mirror)
        mirror = mirror / size if size > 0 else mirror
        rest = a[k + 1 :, k + 1 :]
        p = rest @ mirror
        w = 2 * (p - (mirror @ p) * mirror)
        rest -= np.outer(mirror, w) + np.outer(w, mirror)
        column = a[k + 1 :, k]
        column -= 2 * (mirror @ column) * mirror
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each number of ``at``."""
    count, pivot = np.zeros(len(at), np.int64), np.ones(len(at))
    for d, o in zip(diagonal, [0.0, *off]):
        pivot = d - at - o * o / np.where(np.abs(pivot) < TINY, -TINY, pivot)
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection down to rounding."""
    n, reach = len(diagonal), np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = (np.full(count, x) for x in ((diagonal - reach).min(), (diagonal + reach).max()))
    wanted = n - np.arange(1, count + 1)  # so many eigenvalues are smaller
    high = high + EPSILON * np.abs(high) + TINY
    while True:
        middle = 0.5 * (low + high)
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves (T - shift) x = b for each shift and column of ``right``, exchanging rows where the pivot is smaller."""
    n, off = len(diagonal), np.append(off, 0.0)
    least = EPSILON * max(np.abs(diagonal).max(), np.abs(off).max(), TINY)
    rows = np.zeros((n, 4, len(shifts)))  # pivot, the two entries behind it, right side
    row = np.array([diagonal[0] - shifts, np.full(len(shifts), off[0]), np.zeros(len(shifts)), right[0]])
    for k in range(1, n):
        below = np.array([np.full(len(shifts), off[k - 1]), diagonal[k] - shifts, np.full(len(shifts), off[k]), right[k]])
        swap = np.abs(below[0]) > np.abs(row[0])
        top, other = np.where(swap, below, row), np.where(swap, row, below)
        top[0] = np.where(np.abs(top[0]) < least, least, top[0])
        factor = other[0] / top[0]
        rows[k - 1] = top
        row = np.array([other[1] - factor * top[1], other[2] - factor * top[2], np.zeros(len(shifts)), other[3] - factor * top[3]])
    row[0] = np.where(np.abs(row[0]) < least, least, row[0])
    rows[-1] = row
    x = np.zeros((n + 2, len(shifts)))
    for k in range(n - 1, -1, -1):
        pivot, first, second, b = rows[k]
        x[k] = (b - first * x[k + 1] - second * x[k + 2]) / pivot
    return x[:n]


def leading_components(matrix: np.ndarray, count: int, steps: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows; all of them if there are fewer than ``count``."""
    n = len(matrix)
    count = min(count, n)
    scale = np.abs(matrix).max() if n else 0.0
    if not scale > 0:
        return np.zeros(count), np.eye(n)[:count]
    diagonal, off, mirrors = tridiagonalize(matrix / scale)
    values = largest_values(diagonal, off, count)
    vectors = np.random.default_rng(0).standard_normal((n, count))
    width = np.abs(values).max()
    for _ in range(steps):
        vectors = solve_shifted(diagonal, off, values, vectors / np.abs(vectors).max(axis=0))
        for k in range(count):
            near = np.flatnonzero(np.abs(values[:k] - values[k]) <= CLOSE * width)
            vectors[:, k] /= np.sqrt(vectors[:, k] @ vectors[:, k])
            for _ in range(2 if len(near) else 0):
                vectors[:, k] -= vectors[:, near] @ (vectors[:, near].T @ vectors[:, k])
                vectors[:, k] /= np.sqrt(vectors[:, k] @ vectors[:, k])
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1 :])
    return values * scale, vectors.T
