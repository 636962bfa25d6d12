"""Contiguous cuts against an exhaustive search, and the properties of the shards."""

import random
from itertools import combinations

from ledgerline.llm.balanced_shards import balanced_shards, contiguous_cuts, shard_expression
from tests.llm.rows import odd_documents
from pyspark.sql import functions as F


def test_largest_shard_is_as_small_as_possible():
    rng = random.Random(2)
    for _ in range(200):
        sizes = [rng.choice([1, 1, 2, 5, 30]) for _ in range(rng.randrange(1, 10))]
        shards = rng.randrange(1, 5)
        cost = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(cost(c) for c in combinations(sorted([*range(len(sizes) + 1)] * shards), shards - 1))
        assert cost(contiguous_cuts(sizes, shards)) == best


def test_shards(spark):
    rows = balanced_shards(odd_documents(spark), 4).collect()
    for shard in {r["shard"] for r in rows}:
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    copies = {r["shard"] for r in rows if r["doc_id"] in (6, 7)}
    assert len(copies) == 1 and {r["size"] for r in rows if r["doc_id"] in (0, 1)} == {1}


def test_one_text_with_a_third_of_all_bytes_gets_its_own_shard(spark):
    sizes = {slot: 10 for slot in range(0, 2000, 10)} | {777: 1000}
    frame = spark.createDataFrame([(s,) for s in sizes], "slot int").withColumn("shard", shard_expression(F.col("slot"), sizes, 8))
    totals: dict[int, int] = {}
    for r in frame.collect():
        totals[r["shard"]] = totals.get(r["shard"], 0) + sizes[r["slot"]]
    assert sorted(totals) == list(range(8)) and max(totals.values()) == 1000
    assert max(sorted(totals.values())[:-1]) - min(totals.values()) <= 10
