"""Leading eigenvalues and eigenvectors of one symmetric matrix, small enough for one machine:
Householder reflections make it tridiagonal, bisection on Sturm counts finds the eigenvalues, and
inverse iteration the vectors, which are kept orthogonal where eigenvalues lie close together."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, and the
    reflections (unit vectors) that lead to it."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each x, how many eigenvalues are less: the negative pivots of the matrix minus x."""
    tiny = _EPS * (np.abs(diagonal).max(initial=0) + np.abs(off).max(initial=0)) or _EPS
    pivot, count = np.ones_like(x), np.zeros(len(x), int)
    for i, d in enumerate(diagonal):
        pivot = d - x - (off[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each halved down to the spacing of doubles."""
    n = len(diagonal)
    reach = np.abs(np.r_[0, off]) + np.abs(np.r_[off, 0])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    low, high = low - _EPS * np.abs(low), high + _EPS * np.abs(high)
    wanted = n - 1 - np.arange(k)
    for _ in range(120):
        middle = (low + high) / 2
        above = eigenvalues_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system, exchanging neighbouring rows where that keeps pivots large."""
    n, b = len(diagonal), right.copy()
    main, upper, second = diagonal.copy(), np.r_[off, 0.0], np.zeros(n)
    for i in range(n - 1):
        row = (off[i], main[i + 1], upper[i + 1])
        if abs(row[0]) > abs(main[i]):
            row, (main[i], upper[i], second[i]) = (main[i], upper[i], 0.0), row
            b[i], b[i + 1] = b[i + 1], b[i]
        share = row[0] / main[i] if main[i] else 0.0
        main[i + 1], upper[i + 1] = row[1] - share * upper[i], row[2] - share * second[i]
        b[i + 1] -= share * b[i]
    main = np.where(np.abs(main) < tiny, tiny, main)
    x = np.zeros(n + 2)
    for i in reversed(range(n)):
        x[i] = (b[i] - upper[i] * x[i + 1] - second[i] * x[i + 2]) / main[i]
    return x[:n]


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as
    rows. Vectors of eigenvalues that lie within a thousandth of the matrix's size of each other
    are made orthogonal after every step."""
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(k, len(diagonal)))
    size = np.abs(diagonal).max(initial=0) + 2 * np.abs(off).max(initial=0) or 1.0
    vectors, rng = [], np.random.default_rng(1)
    for i, value in enumerate(values):
        close = [vectors[j] for j in range(i) if values[j] - value < 1e-3 * size]
        v = rng.standard_normal(len(diagonal))
        for _ in range(6):
            v = _solve(diagonal - value, off, v / np.linalg.norm(v), _EPS * size)
            v /= np.abs(v).max()
            for _ in range(2):
                for other in close:
                    v -= (other @ v) * other
        vectors.append(v / np.linalg.norm(v))
    rows = np.array(vectors).reshape(len(values), len(diagonal))
    for j in reversed(range(len(mirrors))):
        rows[:, j + 1:] -= 2 * np.outer(rows[:, j + 1:] @ mirrors[j], mirrors[j])
    return values, rows
