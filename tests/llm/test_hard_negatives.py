"""Hard negatives against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as module
from ledgerline.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, block string"


def brute_force(rows, every, positives, negatives):
    usable = {}
    for i, v, label in rows:
        if None not in (i, v, label) and v and None not in v and np.isfinite(v).all():
            x = np.floor(np.array(v, float) * 256).astype(int)
            usable[i] = min(usable.get(i, (99,)), (label, *x.tolist(), *[0] * (6 - len(x))))
    out = set()
    for a, (label, *x) in usable.items():
        if a % every == 0:
            scored = sorted((-int(np.dot(x, y)), i, other == label) for i, (other, *y) in usable.items() if i != a)
            for ps, p in [(-s, i) for s, i, same in scored if same][:positives]:
                fits = [(i, -s) for s, i, same in scored if not same and 30 * ps <= -100 * s <= 90 * ps][:negatives]
                out |= {(a, p, rank, i, ps, s) for rank, (i, s) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("leaf_rows", [30, 10_000])
def test_exact_negatives(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(module, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(module, "GROUP_ANCHORS", 40)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 6)) * 3
    vectors = [*(centres[i % 6] + rng.normal(size=6) * rng.choice([0.1, 1]) for i in range(300)), *[np.ones(6)] * 90, *[np.array([1.0, 2.0])] * 3]
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(4))) for i, v in enumerate(vectors)]
    rows += [rows[8], (rows[9][0], rows[10][1], rows[9][2]), (900, None, 1), (905, [], 1), (910, [1.0, None], 1), (915, [float("nan")] * 6, 1),
             (920, [float("inf")] * 6, 1), (925, [1.0] * 6, None), (None, [1.0] * 6, 1), (930, [0.0] * 6, 2), (935, [1.0] * 6, 77)]
    got = hard_negatives(spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA), F.col("vec_id") % 5 == 0, 3, 4).collect()
    assert {tuple(r) for r in got} == (wanted := brute_force(rows, 5, 3, 4)) and len(got) == len(wanted)


def test_distant_leaves_are_left_out():
    rng = np.random.default_rng(6)
    rows = (np.repeat(np.eye(8), 200, 0) * 1000 + rng.normal(size=(1600, 8))).round()
    tree = module.SplitTree(rows, 8, float(np.sqrt((rows ** 2).sum(1).max())))
    leaf = tree.leaf_of(rows, lambda node, below, distances: (
        np.minimum(tree.low[node][:, below], distances.min(0), out=tree.low[node][:, below]),
        np.maximum(tree.high[node][:, below], distances.max(0), out=tree.high[node][:, below])))
    scores = rows[::50] @ rows.T
    reached = tree.reached(rows[::50], np.full(32, 900_000), np.full(32, 2_000_000))
    for anchor, row in zip(*np.nonzero(scores >= 900_000)):
        assert reached[anchor, leaf[row]]
    assert reached.mean() < 0.3


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") > 0).collect() == []
