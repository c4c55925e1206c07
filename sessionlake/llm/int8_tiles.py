"""Pairs of vectors with a high cosine, found by int8 products of small tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Rows and columns of a tile.
ROWS, COLUMNS = 512, 2048
#: Pairs whose full vectors are multiplied at a time.
PAIRS = 8192
#: More than the rounding errors of double precision add up to.
ROUNDING = 1e-9


class Panel:
    """Unit vectors with an int8 copy, and for each vector the length of what its copy is off."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)  # keeps squares in range
        self.exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.step = np.abs(self.exact).max(initial=0) / 127 or 1.0
        self.small = np.rint(self.exact / self.step).astype(np.int8)
        self.error = np.linalg.norm(self.exact - self.step * self.small, axis=1)

    def tile(self, start: int, size: int) -> np.ndarray:
        """Some of the int8 vectors, in a float type that holds every sum of their products exactly."""
        kind = np.float32 if 127 * 127 * self.small.shape[1] < 2**24 else np.float64
        return self.small[start:start + size].astype(kind)


def _exact(a: Panel, x: np.ndarray, b: Panel, y: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", a.exact[x[i:i + PAIRS]], b.exact[y[i:i + PAIRS]]) for i in range(0, len(x), PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0)


def linked(a: Panel, b: Panel, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of a vector of ``a`` and one of ``b`` whose cosine is at least ``least``, a tile at a time.

    The int8 product is off by at most ``ea + (1 + ea) * eb``, where ``ea`` and
    ``eb`` are the errors of the two vectors.  Only pairs that this leaves in
    doubt are multiplied in double precision.  If ``a`` and ``b`` are the same
    panel, each of its pairs comes once.
    """
    for j in range(0, len(b.small), COLUMNS):
        right = b.tile(j, COLUMNS).T
        for i in range(0, min(len(a.small), j + COLUMNS) if a is b else len(a.small), ROWS):
            product = a.tile(i, ROWS) @ right
            ea, eb = a.error[i:i + ROWS], b.error[j:j + COLUMNS]
            slack = ea.max() + (1 + ea.max()) * eb.max() + ROUNDING
            x, y = np.nonzero(product >= (least - slack) / (a.step * b.step) * (1 - ROUNDING))
            if not len(x):
                continue
            near = product[x, y] * (a.step * b.step)
            error = ea[x] + (1 + ea[x]) * eb[y] + ROUNDING
            x, y = x + i, y + j
            found = near - error >= least
            doubt = np.flatnonzero(~found & (near + error >= least))
            found[doubt] = _exact(a, x[doubt], b, y[doubt]) >= least
            if a is b:
                found &= x < y
            if found.any():
                yield x[found], y[found]


def join_groups(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the groups of linked items; ``group`` holds the smallest item of each item's group."""
    while True:
        low = np.minimum(group[x], group[y])
        if np.array_equal(group[x], low) and np.array_equal(group[y], low):
            return
        np.minimum.at(group, group[x], low)
        np.minimum.at(group, group[y], low)
        while not np.array_equal(group, group[group]):
            group[:] = group[group]
