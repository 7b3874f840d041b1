"""Leading eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. Sturm
counts then bisect for each eigenvalue wanted, and inverse iteration finds its
vector; vectors of close eigenvalues are kept at right angles to each other."""

from __future__ import annotations

import numpy as np

#: Eigenvalues nearer than this share of the matrix norm form a cluster.
CLUSTER = 1e-3
SOLVES = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections."""
    a = np.array(matrix, dtype=np.float64)
    mirrors = []
    for k in range(len(a) - 2):
        column = a[k + 1:, k]
        mirror = column.copy()
        mirror[0] += np.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest = a[k + 1:, k + 1:]
            image = rest @ mirror
            image -= mirror * (mirror @ image)
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
            column -= 2 * mirror * (mirror @ column)
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def smaller_values(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``bounds``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    found, pivot = np.zeros(len(bounds), dtype=np.int64), np.ones(len(bounds))
    for i, value in enumerate(diagonal):
        pivot = value - bounds - (off[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest ``count`` eigenvalues, falling."""
    reach = np.abs(np.concatenate(([0], off))) + np.abs(np.concatenate((off, [0])))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    rank = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        above = smaller_values(diagonal, off, middle) > rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solved(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray, least: float) -> np.ndarray:
    """``x`` with (T - value) x = ``right``, by elimination with row swaps."""
    n, right = len(diagonal), right.copy()
    main, upper, second = diagonal - value, np.append(off, 0.0), np.zeros(n)
    for i in range(n - 1):
        below = off[i]
        if abs(below) > abs(main[i]):
            main[i], below = below, main[i]
            upper[i], main[i + 1] = main[i + 1], upper[i]
            second[i], upper[i + 1] = upper[i + 1], 0.0
            right[i], right[i + 1] = right[i + 1], right[i]
        main[i] = main[i] if abs(main[i]) > least else least
        factor = below / main[i]
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * second[i]
        right[i + 1] -= factor * right[i]
    main[-1] = main[-1] if abs(main[-1]) > least else least
    for i in range(n - 1, -1, -1):
        after = upper[i] * right[i + 1] if i + 1 < n else 0.0
        after += second[i] * right[i + 2] if i + 2 < n else 0.0
        right[i] = (right[i] - after) / main[i]
    return right


def leading_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues, falling, and their unit eigenvectors
    as rows."""
    size = len(matrix)
    count = min(count, size)
    scale = np.abs(matrix).max() if size else 0.0
    if not scale:
        return np.zeros(count), np.eye(size)[:count]
    diagonal, off, mirrors = tridiagonal(matrix / scale)
    values = leading_values(diagonal, off, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    random = np.random.default_rng(0)
    vectors = np.zeros((count, size))
    first = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER * norm:
            first = k
        near = vectors[first:k]
        vector = random.standard_normal(size)
        for _ in range(SOLVES):
            vector = _solved(diagonal, off, values[k], vector / np.abs(vector).max(), np.finfo(float).eps * norm)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= near.T @ (near @ vector)
            vector /= np.linalg.norm(vector)
        vectors[k] = vector
    for k in range(len(mirrors) - 1, -1, -1):
        part = vectors[:, k + 1:]
        part -= 2 * np.outer(part @ mirrors[k], mirrors[k])
    return values * scale, vectors
