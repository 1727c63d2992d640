"""Leading eigenvalues and eigenvectors of one symmetric matrix, with numpy.

The matrix is reduced to three diagonals by Householder reflections. Counting
the sign changes of the Sturm sequence tells how many eigenvalues lie below a
number, so bisection finds any of them alone. Inverse iteration then gives
their vectors; those of close eigenvalues are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix norm count as one cluster.
CLUSTER = 1e-3


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal q with matrix = q @ tridiagonal @ q.T."""
    a, size = np.array(matrix, np.float64), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        rest = a[k + 1:, k + 1:]
        w = 2 * (rest @ v)
        w -= (w @ v) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in `at`, how many eigenvalues of the tridiagonal matrix are smaller."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - at
    below = (pivot < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = d - at - e * (e / np.where(np.abs(pivot) < least, -least, pivot))
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The `most` largest eigenvalues, falling, each by bisection to the last bits."""
    size = len(diagonal)
    wanted = size - 1 - np.arange(min(most, size))
    radius = np.append(np.abs(off), 0) + np.insert(np.abs(off), 0, 0)
    edge = np.finfo(float).eps * np.max(np.abs(diagonal) + radius)
    low = np.full(len(wanted), np.min(diagonal - radius) - edge)
    high = np.full(len(wanted), np.max(diagonal + radius) + edge)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= edge / 8)):
            return middle
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix as columns, one for each of the falling `values`."""
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = np.abs(matrix).sum(axis=0).max() or 1.0
    random = np.random.default_rng(1)
    found = np.zeros((len(diagonal), len(values)))
    first = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * norm:
            first = j
        # A shift by a few roundings keeps the equations solvable without turning the result.
        shifted = matrix - (value + 4 * np.finfo(float).eps * norm) * np.eye(len(diagonal))
        v = random.standard_normal(len(diagonal))
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= found[:, first:j] @ (found[:, first:j].T @ v)
        found[:, j] = v / np.linalg.norm(v)
    return found


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, off, q = tridiagonalise(matrix)
    values = leading_values(diagonal, off, most)
    return values, q @ leading_vectors(diagonal, off, values)
