"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from barsignal.llm import hard_negatives as H
from barsignal.session import new_work_dir

ROWS = "vec_id long, label int, embedding array<float>, score string"


def all_pairs(rows: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> set[tuple]:
    found = set()
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-int(vector @ v), i, other) for i, (other, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:H.POSITIVES]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            found |= {(a, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(fits[:H.NEGATIVES])}
    return found


def mined(spark, rows: list[tuple]) -> set[tuple]:
    found = H.mine(spark.createDataFrame(rows, ROWS), H.F.expr("vec_id % 10 = 0"), new_work_dir(spark, "test")).collect()
    assert len(set(map(tuple, found))) == len(found)
    return set(map(tuple, found))


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(H, "SHARD_ROWS", 300)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    n = 1000
    labels = rng.integers(0, 4, n)
    vectors = (centres[rng.integers(0, 6, n)] + rng.normal(size=(n, 12)) * 0.4) * np.exp(rng.normal(size=(n, 1)) * spread) * 0.2
    vectors[300:600] = vectors[300]  # one vector makes up a third of all rows
    vectors[600:610] = 0
    rows = [(i, int(labels[i]), [float(x) for x in vectors[i].astype("float32")], "clash") for i in range(n)]
    whole = {i: (label, np.floor(np.array(v) * 256).astype(np.int64)) for i, label, v, _ in rows}
    assert mined(spark, rows) == all_pairs(whole, list(range(0, n, 10)))


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, 1, [1.0, 0.0], ""), (1, 1, [1.0, 0.0], ""), (2, 2, [0.75, 0.0], ""), (3, 2, [0.75], ""), (2, 2, [0.75, 0.0], "")]
    odd = [(4, None, [1.0, 0.0], ""), (5, 2, None, ""), (6, 2, [nan, 1.0], ""), (7, 2, [inf, 1.0], ""), (8, 2, [None, 1.0], ""), (None, 2, [0.8, 0.0], "")]
    assert mined(spark, good + odd) == {(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152)}
    assert mined(spark, []) == set() and mined(spark, odd) == set()


def test_pruning_leaves_no_reachable_row_out():
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(5000, 8)) * np.exp(rng.normal(size=(5000, 1))) * 256)
    shard = H.Shard(np.arange(5000), np.zeros(5000, np.int64), vectors)
    for i in range(60):
        best = H.nearest(shard, i, vectors[i], 0, 5)
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((np.arange(5000), -scores)) if j != i][:5]
        assert best.ids.tolist() == order and best.scores.tolist() == scores[order].tolist()
