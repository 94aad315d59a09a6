"""Eigendecompositions that grow by one vector at a time.

Adding ``u u'`` to a symmetric matrix of known eigenvalues and vectors moves
every eigenvalue to the next root of a secular equation, one between each two
old eigenvalues. Directions that ``u`` does not touch, or that share their
eigenvalue with another, are set aside first (deflation).
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(squares / (poles - x))`` and ``poles[j] - roots[i]`` as a matrix.

    ``poles`` ascend, ``squares`` are positive. A root is sought as its distance
    from the nearer pole, so that small differences keep all their digits.
    """
    n = len(poles)
    width = np.append(np.diff(poles), squares.sum())
    below = np.tri(n, dtype=bool).T
    middle = 1 + (squares[:, None] / (poles[:, None] - (poles + width / 2))).sum(0)
    left = middle > 0
    left[-1] = True
    origin = np.where(left, poles, np.append(poles[1:], 0.0))
    distance = poles[:, None] - origin
    low = np.where(left, 0.0, -width / 2)
    high = np.where(left, width / 2, 0.0)
    high[-1] = width[-1]
    x = (low + high) / 2
    here = distance.diagonal()
    after = np.append(distance.diagonal(-1), np.inf)
    with np.errstate(all="ignore"):
        for _ in range(100):
            gaps = distance - x
            terms = squares[:, None] / gaps
            slopes = terms / gaps
            total, total_slope = terms.sum(0), slopes.sum(0)
            left_slope = np.where(below, slopes, 0.0).sum(0)
            value = 1 + total
            found = np.abs(value) <= 8 * n * EPSILON * (1 + np.abs(terms).sum(0))
            if found.all():
                break
            low = np.where(value < 0, x, low)
            high = np.where(value < 0, high, x)
            # Both halves of the sum are replaced by a constant and one pole each, which gives a quadratic.
            a, b = here - x, after - x
            right_slope = total_slope - left_slope
            right_slope[-1], b[-1] = 0.0, 1.0
            constant = value - left_slope * a - right_slope * b
            linear = constant * (a + b) + left_slope * a * a + right_slope * b * b
            root = np.sqrt(linear * linear - 4 * constant * a * b * value)
            step = np.where(linear > 0, 2 * a * b * value / (linear + root), (linear - root) / (2 * constant))
            step[-1] = a[-1] + left_slope[-1] * a[-1] ** 2 / constant[-1]
            moved = x + step
            inside = (moved >= low) & (moved <= high) & (moved != 0)
            x = np.where(found, x, np.where(inside, moved, (low + high) / 2))
    return origin + x, distance - x


def add_rank_one(values: np.ndarray, vectors: np.ndarray, update: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and vectors (columns) once ``update update'`` is added."""
    length = float(np.sqrt(update @ update))
    along = vectors.T @ update
    least = 8 * EPSILON * max(values[-1], length * length)
    if not length:
        return values, vectors
    steps = np.diff(values) > least
    if not steps.all():
        # Of directions with one eigenvalue, any basis will do: turn it until the update lies along its first.
        vectors = vectors.copy()
        for group in np.split(np.arange(len(values)), np.flatnonzero(steps) + 1):
            size = float(np.sqrt(along[group] @ along[group]))
            if len(group) > 1 and size * length > least:
                mirror = along[group].copy()
                mirror[0] += np.copysign(size, mirror[0])
                part = vectors[:, group]
                vectors[:, group] = part - np.outer(part @ mirror, 2 / (mirror @ mirror) * mirror)
                along[group[0]] = -np.copysign(size, along[group[0]])
                along[group[1:]] = 0
    moved = np.abs(along) * length > least
    if not moved.any():
        return values, vectors
    poles, along = values[moved], along[moved]
    roots, gaps = secular_roots(poles, along * along)
    # The update whose exact roots these are; with it the new vectors are orthogonal.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(gaps / between, axis=1)))
    turn = np.copysign(exact, along)[:, None] / gaps
    turn /= np.sqrt((turn * turn).sum(0))
    if moved.all():
        return roots, vectors @ turn
    values, vectors = values.copy(), vectors.copy()
    values[moved] = roots
    vectors[:, moved] = vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, sums, and eigendecomposition of the scatter about the mean of the vectors added so far."""

    def __init__(self, size: int):
        self.count = 0
        self.sums = np.zeros(size)
        self.values = np.zeros(size)
        self.vectors = np.eye(size)

    def _update(self, direction: np.ndarray, weight: float) -> None:
        self.values, self.vectors = add_rank_one(self.values, self.vectors, np.sqrt(weight) * direction)

    def add(self, vector: np.ndarray, times: int = 1) -> None:
        """Add a vector that occurs so many times."""
        if self.count:
            self._update(vector - self.sums / self.count, self.count * times / (self.count + times))
        self.sums = self.sums + times * vector
        self.count += times

    def merge(self, other: Spectrum) -> None:
        """Add all vectors of another spectrum: one update for each of its eigenvectors and one for the means."""
        if self.count and other.count:
            apart = other.sums / other.count - self.sums / self.count
            self._update(apart, self.count * other.count / (self.count + other.count))
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self._update(vector, value)
        self.sums = self.sums + other.sums
        self.count += other.count
