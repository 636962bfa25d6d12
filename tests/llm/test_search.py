"""Top matches against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import bit_sliced_search
from ledgerline.llm.bit_sliced_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k):
    usable = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v, _ in rows
              if i is not None and v and None not in v and np.isfinite(v).all()]
    out = set()
    for q, x in usable:
        if q % 3 == 0:
            scored = sorted((-int(x @ y), i) for i, y in usable if i != q and len(y) == len(x))[:k]
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored)}
    return out


def test_exact_matches(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(bit_sliced_search, "GROUP_QUERIES", 20)
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=8) * rng.choice([0.01, 1, 40]) for _ in range(400)] + [np.ones(8)] * 20 + [np.array([1.0, 2.0])] * 3
    rows = [(i, [float(np.float32(x)) for x in v], "extra") for i, v in enumerate(vectors)]
    rows += [(900, None, None), (903, [], None), (906, [1.0, None] * 4, None), (909, [float("nan")] * 8, None), (912, [float("inf")] * 8, None),
             (None, [1.0] * 8, None)]
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0, 4).collect()
    assert {tuple(r) for r in got} == brute_force(rows, 4) and len(got) == len(brute_force(rows, 4))


def test_tasks_grow_with_rows_and_not_with_their_square(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced_search, "BLOCK_ROWS", 50)
    rows = [(i, [float(i % 7), float(i % 11)], None) for i in range(1000)]
    best = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") >= 0, 3)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and ", 20), REPARTITION_BY_NUM" in plan, plan
    assert best.count() == 3000


def test_no_rows(spark):
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") > 0).collect() == []
