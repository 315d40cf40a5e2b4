"""Eigenvectors and eigenvalues of a scatter matrix, kept up to date row by row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS = 45
_TINY = 1e-14


@dataclass
class Spectrum:
    """The scatter of ``n`` rows around their ``mean``: ``vectors @ diag(values) @ vectors.T``."""

    n: int
    mean: np.ndarray
    values: np.ndarray  # ascending
    vectors: np.ndarray  # one per column

    @staticmethod
    def of_nothing(width: int) -> Spectrum:
        return Spectrum(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add_rows(self, rows: np.ndarray) -> None:
        """Add ``rows``; many are first condensed to as many as there are columns, with the same scatter."""
        if not len(rows):
            return
        origin = rows[0]
        shifted = rows - origin
        mean = shifted.mean(axis=0)
        centred = shifted - mean
        if len(centred) > rows.shape[1]:
            centred = np.linalg.qr(centred, mode="r")
        self._join(len(rows), origin + mean, centred)

    def add(self, other: Spectrum) -> None:
        """Add the rows behind another spectrum."""
        if other.n:
            self._join(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def _join(self, n: int, mean: np.ndarray, centred: np.ndarray) -> None:
        apart = mean - self.mean if self.n else np.zeros_like(mean)
        total = self.n + n
        for row in [*centred, apart * np.sqrt(self.n * n / total)]:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.mean = self.mean + apart * (n / total) if self.n else mean
        self.n = total


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum after adding ``outer(row, row)``; ``values`` are ascending.

    The new eigenvalues are the roots of the secular equation ``1 + sum(z^2 / (d - x)) = 0`` for
    ``z = vectors.T @ row``, one between each pair of old ones. Directions that ``row`` does not
    touch, and all but one of several equal eigenvalues, are deflated: they stay as they are.
    """
    z = vectors.T @ row
    size = float(z @ z)
    if size == 0:
        return values, vectors
    near = _TINY * (values[-1] + size)
    starts = np.flatnonzero(np.diff(values, prepend=-np.inf) > near)
    vectors = vectors.copy()
    for a, b in zip(starts, np.append(starts[1:], len(values))):
        length = np.linalg.norm(z[a:b])
        if b - a > 1 and length > 0:  # reflect equal eigenvalues' directions so that the last one takes all of z
            mirror = z[a:b].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
            sign = -np.copysign(1.0, z[b - 1])
            z[a:b] = 0
            z[b - 1] = sign * length
    live = np.flatnonzero(np.abs(z) * np.sqrt(size) > near)
    if not len(live):
        return values, vectors
    d, w = values[live], z[live] ** 2
    gaps, inner = np.append(np.diff(d), w.sum()), np.arange(len(d)) < len(d) - 1

    # Each root is sought as a distance from the nearer of its two neighbours, which keeps small distances exact.
    apart = d[:, None] - d[None, :]
    upper = (1 + w @ (1 / (apart - gaps / 2)) < 0) & inner
    apart = np.where(upper, d[:, None] - np.append(d[1:], d[-1])[None, :], apart)
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, np.where(inner, gaps / 2, gaps))
    far = np.where(upper, -gaps, np.where(inner, gaps, np.inf))
    root = (low + high) / 2
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        for _ in range(_STEPS):
            inverse = 1 / (apart - root)
            f, slope = 1 + w @ inverse, w @ (inverse * inverse)
            low, high = np.where(f < 0, root, low), np.where(f < 0, high, root)
            # Newton's step for the function without its two poles; halving where that leaves the bounds.
            new = root - 1 / (1 / root - 1 / (far - root) + slope / f)
            settled = (np.abs(new - root) <= 1e-13 * np.abs(root)) | (f == 0)
            if settled.all():
                break
            halved = (low + high) / 2
            new = np.where((new > low) & (new < high) | (halved == 0), new, halved)
            root = np.where(settled | (new == 0), root, new)
    distance = apart - root  # old eigenvalue minus new one
    # The z that has exactly these roots, so that the new directions stay at right angles.
    others = d[None, :] - d[:, None]
    np.fill_diagonal(others, 1.0)
    exact = np.sqrt(np.abs(np.prod(distance / others, axis=1))) * np.sign(z[live])
    turn = exact[:, None] / distance
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[live] = np.where(upper, np.append(d[1:], d[-1]), d) + root
    vectors[:, live] = vectors[:, live] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]
