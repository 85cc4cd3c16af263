"""The eigendecomposition of a scatter matrix, kept up to date row by row.

A :class:`Spectrum` holds the mean of the rows seen so far and the eigenvalues
and eigenvectors of their centred scatter matrix, the sum of
``(x - mean)(x - mean)'``. A further row changes that matrix by one centred
outer product ``r * v v'``. In the eigenvectors' coordinates this is a diagonal
matrix plus ``r * z z'``, whose eigenvalues are the roots of the secular equation

    1 + r * sum_j z_j^2 / (d_j - t) = 0

with one root between each two neighbouring ``d_j``. Entries of ``z`` that are
zero, and all but one of those that share a ``d_j``, keep their eigenpairs and
are taken out first (deflation).

Two spectra are combined the same way: the other's eigenpairs, and the outer
product of the difference of means, are added one by one.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_EPS = np.finfo(np.float64).eps


class Spectrum:
    def __init__(self, dimensions: int):
        self.n = 0
        self.mean = np.zeros(dimensions)
        self.values = np.zeros(dimensions)
        self.vectors = np.eye(dimensions)

    def add(self, x: np.ndarray) -> None:
        """Take in one more row."""
        gap = x - self.mean
        self._update(gap, self.n / (self.n + 1))
        self.n += 1
        self.mean += gap / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in all rows of another spectrum."""
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T):
            self._update(vector, value)
        gap, n = other.mean - self.mean, self.n + other.n
        self._update(gap, self.n * (other.n / n))
        self.mean += gap * (other.n / n)
        self.n = n

    def _update(self, v: np.ndarray, r: float) -> None:
        """Add ``r * v v'`` (r >= 0) to the scatter matrix."""
        d, q, z = self.values, self.vectors, v @ self.vectors
        size = r * (z @ z)
        small = 8 * _EPS * max(d[-1], size)
        if r <= 0 or size <= 0:
            return
        q = self._gather_equal(d, q, z, small)
        live = np.flatnonzero(r * np.abs(z) * np.sqrt(z @ z) > small)
        if len(live):
            moved, turn = secular_pairs(d[live], z[live], r)
            d[live] = moved
            if len(live) == len(d):
                q = q @ turn
            else:
                q[:, live] = q[:, live] @ turn
        order = np.argsort(d, kind="stable")
        self.values, self.vectors = d[order], q[:, order]

    @staticmethod
    def _gather_equal(d: np.ndarray, q: np.ndarray, z: np.ndarray, small: float) -> np.ndarray:
        """Turn the eigenvectors of each run of equal eigenvalues so that only
        the last of them has a part in ``z``."""
        for j in np.flatnonzero(np.diff(d) <= small):
            length = np.hypot(z[j], z[j + 1])
            if length > 0:
                c, s = z[j + 1] / length, z[j] / length
                q[:, j], q[:, j + 1] = c * q[:, j] - s * q[:, j + 1], s * q[:, j] + c * q[:, j + 1]
                z[j], z[j + 1] = 0.0, length
        return q


@cache
def _lower(m: int) -> np.ndarray:
    return np.tril(np.ones((m, m)))


def secular_pairs(d: np.ndarray, z: np.ndarray, r: float, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(d) + r * z z'`` for strictly rising
    ``d``, nonzero ``z`` and positive ``r``.

    All roots are found at once, each as an offset from the nearer of its two
    poles. A step fits a simple rational function to the terms below and above
    the root and takes its zero; where that leaves the bracket it bisects. The
    eigenvectors use the ``z`` for which the computed roots are exact, which
    keeps them orthogonal.
    """
    m = len(d)
    weight = r * z * z
    width = np.append(np.diff(d), weight.sum())
    middle = 1 + (weight / (d - (d + width / 2)[:, None])).sum(axis=1)
    upper = (middle < 0) & (np.arange(m) < m - 1)  # the root is nearer to the pole above
    pole = np.where(upper, np.append(d[1:], 0), d)
    gaps = d - pole[:, None]
    low, high = np.where(upper, -width / 2, 0.0), np.where(upper, 0.0, np.where(middle < 0, width, width / 2))
    t = (low + high) / 2
    here = d - pole
    next_pole = np.append(d[1:], d[-1] + 2 * width[-1]) - pole  # the last root has none above it
    for _ in range(steps):
        inverse = 1 / (gaps - t[:, None])
        squares = inverse * inverse
        f = 1 + inverse @ weight
        below = (squares * _lower(m)) @ weight
        beyond = np.maximum(squares @ weight - below, 0)
        low, high = np.where(f < 0, t, low), np.where(f < 0, high, t)
        a, b = here - t, next_pole - t
        c = f - a * below - b * beyond
        # zero of c + a^2 below / (a - x) + b^2 beyond / (b - x), as a quadratic in x
        p = c * (a + b) + a * a * below + b * b * beyond
        s = a * b * f
        root = np.sqrt(np.maximum(p * p - 4 * c * s, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            x = np.where(p > 0, 2 * s / (p + root), (p - root) / (2 * c))
        near = np.abs(x) <= 1e-6 * np.abs(t)  # convergence is quadratic: the next step would be of no use
        t = np.where(near | ((t + x > low) & (t + x < high)), t + x, (low + high) / 2)
        if near.all():
            break
    away = gaps - t[:, None]  # away[i, j] = d_j - root_i
    apart = d - d[:, None]
    np.fill_diagonal(apart, 1.0)
    ratio = away / apart.T  # (d_j - root_i) / (d_j - d_i), on the diagonal d_i - root_i
    np.fill_diagonal(ratio, -np.diag(away))
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z)
    turn = (exact / away).T
    return pole + t, turn / np.sqrt((turn * turn).sum(axis=0))
