"""Near-duplicate vectors and hard negatives against brute force over all pairs."""

import numpy as np
import pytest

from sessionlake.llm import int8_tiles
from sessionlake.llm.hard_negatives import hard_negatives
from sessionlake.llm.near_vectors import near_vectors
from sessionlake.llm.segment_summaries import Summaries, scored

COLUMNS = "vec_id long, embedding array<float>, label int, row long, n_links string"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, chains of near copies, exact copies, and vectors that can't be compared."""
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.standard_normal((150, 12))]
    for start in range(0, 30, 10):
        step = np.array(vectors[start])
        for _ in range(8):
            step = step + 0.13 * rng.standard_normal(12)
            vectors.append(step.tolist())
    vectors += [vectors[3]] * 20 + [[0.0] * 12, [], None, [1.0, None, 2.0], [float("nan")] * 12, [float("inf")] + [0.0] * 11,
                                    [1.0, 2.0], [2.0, 4.0], [1e-30] * 12, [3e30] * 12]
    out = [(int(i), v, int(rng.integers(0, 3)), 7, "clash") for i, v in zip(rng.permutation(len(vectors)), vectors)]
    return [*out, (2, vectors[3], None, 7, "clash"), (5, vectors[0], 1, 7, "clash"), (None, vectors[1], 1, 7, "clash")]


def _plain(vector):
    data = [] if vector is None else [np.nan if x is None else x for x in np.array(vector, object)]
    data = np.array(data, np.float32).astype(float)
    return data if len(data) and np.isfinite(data).all() else None


def test_near_vectors_equal_brute_force(spark, rows):
    units = [v / np.linalg.norm(v) if v is not None and v.any() else None for v in (_plain(r[1]) for r in rows)]
    links = [[j for j, v in enumerate(units) if j != i and u is not None and v is not None and len(u) == len(v) and u @ v >= 0.95]
             for i, u in enumerate(units)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in linked)]) for i, linked in enumerate(links)]
    ids = {g: min((r[0] for r, h in zip(rows, group) if g == h and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], len(linked), ids[g]) for r, linked, g in zip(rows, links, group)), key=str)
    assert sum(len(linked) for linked in links) > 400
    found = near_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3))
    assert sorted((tuple(r) for r in found.collect()), key=str) == want
    assert found.columns == ["vec_id", "n_links", "component_id"]
    assert near_vectors(spark.createDataFrame([], COLUMNS)).count() == 0


def test_quantised_products_stay_within_their_error(monkeypatch):
    vectors = np.random.default_rng(1).standard_normal((700, 40))
    vectors[::7] = vectors[0] + 0.2 * vectors[::7]
    panel = int8_tiles.Panel(vectors)
    cosines = panel.exact @ panel.exact.T
    off = np.abs(panel.step**2 * (panel.small.astype(float) @ panel.small.T.astype(float)) - cosines)
    assert (off <= panel.error[:, None] + (1 + panel.error[:, None]) * panel.error + 1e-12).all()
    monkeypatch.setattr(int8_tiles, "ROWS", 64)
    monkeypatch.setattr(int8_tiles, "COLUMNS", 96)
    least = np.sort(cosines[::7, ::7].ravel())[5000]  # a threshold that a pair meets exactly
    pairs = {(int(i), int(j)) for x, y in int8_tiles.linked(panel, panel, least) for i, j in zip(x, y)}
    sure = {(int(i), int(j)) for i, j in zip(*np.nonzero(np.triu(cosines >= least + 1e-12, 1)))}
    assert sure <= pairs and all(cosines[p] >= least - 1e-12 for p in pairs) and len(sure) > 1000


def test_segment_bounds_lose_no_row():
    rng = np.random.default_rng(2)
    smooth = np.cumsum(rng.integers(-3, 4, (400, 37)), axis=1).astype(float)
    rows = Summaries(smooth)
    for i in range(20):
        exact = (smooth @ smooth[i]).astype(int)
        found, score = scored(rows, np.arange(400), rows, i, k=6)
        assert set(np.argsort(-exact, kind="stable")[:6]) <= set(found) and (score == exact[found]).all()
        low, high = np.quantile(exact, [0.9, 0.97])
        found, _ = scored(rows, np.arange(400), rows, i, low=low, high=high)
        assert found.tolist() == np.flatnonzero((exact >= low) & (exact <= high)).tolist()


def test_hard_negatives_equal_brute_force(spark, rows):
    kept = [(r[0], [int(np.floor(256 * x)) for x in v], r[2]) for r in rows
            if (v := _plain(r[1])) is not None and r[0] is not None and r[2] is not None]
    want = []
    for i, (anchor, vector, label) in enumerate(kept):
        if anchor % 4:
            continue
        scores = [(-min(2**63 - 1, max(-2**63, sum(a * b for a, b in zip(vector, other)))), key, j)
                  for j, (key, other, _) in enumerate(kept) if len(other) == len(vector)]
        scores.sort()
        for p, positive, j in [s for s in scores if kept[s[2]][2] == label and s[2] != i][:5]:
            fit = [(-s, key) for s, key, n in scores if kept[n][2] != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            want += [(anchor, positive, rank, key, -p, s) for rank, (s, key) in enumerate(fit, 1)]
    table = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = [tuple(r) for r in hard_negatives(table, table["vec_id"] % 4 == 0).collect()]
    assert len(want) > 100 and sorted(found) == sorted(want)
    empty = spark.createDataFrame([], COLUMNS)
    assert hard_negatives(empty, empty["vec_id"] % 4 == 0).count() == 0
