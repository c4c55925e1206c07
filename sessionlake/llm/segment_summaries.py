"""Inner products bounded by the means and deviations of vector segments, and searches that use the bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sessionlake.llm.vectors import matrix

#: Products up to this size are exact in double precision.
EXACT = 2.0**53


class Summaries:
    """Vectors of whole numbers with the mean and the deviation of each of their segments.

    Level ``n`` cuts a vector into ``2**n`` segments, up to half of its length.
    Means and deviations are weighted by the root of the segment's length, so
    that the product of two vectors lies within ``means @ means`` plus or minus
    ``deviations @ deviations``.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        size = vectors.shape[1]
        self.levels = []
        segments = 1
        while segments == 1 or 2 * segments <= size:
            cuts = np.arange(segments) * size // segments
            width = np.diff(np.append(cuts, size))
            means = np.add.reduceat(vectors, cuts, axis=1) / width
            apart = vectors - np.repeat(means, width, axis=1)
            deviations = np.sqrt(np.add.reduceat(apart * apart, cuts, axis=1))
            self.levels.append((means * np.sqrt(width), deviations))
            segments *= 2


def products(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, kept within 64 bits."""
    if len(vectors) and np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(vector) >= EXACT:
        other = [int(v) for v in vector]
        sums = [sum(int(a) * b for a, b in zip(row, other)) for row in vectors]
        return np.array([max(-2**63, min(2**63 - 1, s)) for s in sums], np.int64)
    return (vectors @ vector).astype(np.int64)


def scored(rows: Summaries, among: np.ndarray, one: Summaries, i: int, k: int | None = None,
           low: float = -np.inf, high: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Those of the rows ``among`` whose product with row ``i`` of ``one`` lies between ``low`` and ``high``.

    With ``k``, rows that ``k`` others are sure to beat may be missing.  Each
    level of segments narrows the bounds of the rows that the levels above left;
    only those that no level rules out are multiplied in full.  Returns the rows
    and their exact products.
    """
    rounding = 1e-9 * one.lengths[i]
    for (means, deviations), (mean, deviation) in zip(rows.levels, one.levels):
        if not len(among):
            break
        middle = means[among] @ mean[i]
        reach = deviations[among] @ deviation[i] + rounding * rows.lengths[among]
        at_least, at_most = (np.clip(bound, -2.0**63, 2.0**63) for bound in (middle - reach, middle + reach))
        floor = low
        if k is not None and len(among) > k:
            floor = max(low, np.partition(at_least, -k)[-k])
        among = among[(at_most >= floor) & (at_least <= high)]
    found = products(rows.vectors[among], one.vectors[i])
    inside = (found >= low) & (found <= high)
    return among[inside], found[inside]


def _first(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores are, equal ones in the order of their rows."""
    return np.lexsort((rows, ~scores))[:k]


class _Found:
    """Rows found for several searches: the keys of each search, then the row, its id and its score."""

    def __init__(self, block: pa.Table, keys: list[str]):
        self.row, self.id = block["row"].to_numpy(), block["id"].to_numpy()
        self.columns = {name: [np.zeros(0, np.int64)] for name in (*keys, "row", "id", "score")}

    def add(self, keys: tuple[int, ...], rows: np.ndarray, scores: np.ndarray) -> None:
        values = (*(np.full(len(rows), key) for key in keys), self.row[rows], self.id[rows], scores)
        for column, value in zip(self.columns.values(), values):
            column.append(value)

    def table(self) -> pa.Table:
        return pa.table({name: np.concatenate(parts).astype(np.int64) for name, parts in self.columns.items()})


def best_of_label(block: pa.Table, anchors: pa.Table, scale: int, k: int) -> pa.Table:
    """The ``k`` best rows of each anchor's own label in a block sorted by id, the anchor left out."""
    out = _Found(block, ["anchor"])
    if len(block) and len(anchors):
        rows, asked = (Summaries(np.floor(matrix(t["vector"]) * scale)) for t in (block, anchors))
        labels = block["label"].to_numpy()
        members = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
        for i, (key, label) in enumerate(zip(anchors["row"].to_pylist(), anchors["label"].to_pylist())):
            among = members.get(label, np.zeros(0, np.int64))
            found, score = scored(rows, among[out.row[among] != key], asked, i, k)
            best = _first(found, score, k)
            out.add((key,), found[best], score[best])
    return out.table()


def best_of_others(block: pa.Table, anchors: pa.Table, scale: int, k: int, percent: int) -> pa.Table:
    """For each positive score of an anchor, the ``k`` best rows of other labels from ``percent`` of it up to it."""
    out = _Found(block, ["anchor", "positive_score"])
    if len(block) and len(anchors):
        rows, asked = (Summaries(np.floor(matrix(t["vector"]) * scale)) for t in (block, anchors))
        labels = block["label"].to_numpy()
        others = {label: np.flatnonzero(labels != label) for label in np.unique(anchors["label"].to_numpy())}
        columns = (anchors[c].to_pylist() for c in ("row", "label", "positive_scores"))
        for i, (key, label, tops) in enumerate(zip(*columns)):
            least = {top: -(-percent * top // 100) for top in tops}
            found, score = scored(rows, others[label], asked, i, low=min(least.values()), high=max(tops))
            for top, low in least.items():
                fit = np.flatnonzero((score >= low) & (score <= top))
                best = fit[_first(found[fit], score[fit], k)]
                out.add((key, top), found[best], score[best])
    return out.table()
