"""A forest of sorted hash strings for approximate nearest neighbours by inner product."""

from __future__ import annotations

import numpy as np

BITS = 24


def _planes(trees: int, size: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(5)).standard_normal((size, trees * BITS))


def _hash(vectors: np.ndarray, planes: np.ndarray, trees: int) -> np.ndarray:
    """One string of bits for each tree (rows) and vector (columns), as numbers that sort like the strings."""
    bits = (vectors @ planes > 0).reshape(len(vectors) * trees, BITS).astype(float)
    return (bits @ 2.0 ** np.arange(BITS - 1, -1, -1)).astype(np.int64).reshape(len(vectors), trees).T.copy()


class PrefixForest:
    """Index of vectors under random hash strings, one sorted array for each tree.

    A further component makes all indexed vectors equally long, so that the
    smallest angle is the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, trees: int):
        self.vectors, self.trees = vectors, trees
        squares = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.sqrt(np.maximum(squares.max() - squares, 0.0))
        self.planes = _planes(trees, vectors.shape[1] + 1)
        strings = _hash(np.column_stack([vectors, rest]), self.planes, trees)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the numbers of at least ``wanted`` indexed vectors, or of all if there are fewer.

        Each tree is entered at the longest prefix that it shares with the
        query's string; then all trees shorten their prefixes together, a bit at
        a time, until they hold enough entries between them.
        """
        strings = _hash(np.column_stack([queries, np.zeros(len(queries))]), self.planes, self.trees)
        low = np.zeros((BITS + 1, self.trees, len(queries)), np.int64)
        high = np.zeros_like(low)
        for drop in range(BITS + 1):
            first = strings >> drop << drop
            for t in range(self.trees):
                low[drop, t] = np.searchsorted(self.strings[t], first[t])
                high[drop, t] = np.searchsorted(self.strings[t], first[t] + (1 << drop))
        held = (high - low).sum(axis=1)
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for drop in range(int(np.argmax(held[:, q] >= min(wanted, held[-1, q]))), BITS + 1):
                for t in range(self.trees):
                    found[self.order[t, low[drop, t, q]:high[drop, t, q]]] = True
                if np.count_nonzero(found) >= min(wanted // self.trees, len(found)):
                    break
            yield np.flatnonzero(found)
