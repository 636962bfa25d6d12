"""Targets against a direct simulation, and how near the mix comes to them."""

import random

from ledgerline.llm.source_mixing import mix_sources, source_targets
from tests.llm.rows import sentence


def simulated_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        rate = (total - sum(fixed.values())) / (sum(weight[s] for s in free) or 1)
        over = [s for s in free if rate * weight[s] > 3 * sizes[s]]
        if not over:
            return fixed | {s: rate * weight[s] for s in free}
        fixed |= {s: 3.0 * sizes[s] for s in over}


def test_targets(spark):
    rng = random.Random(4)
    for sizes in ({"a": 10, "b": 1000, None: 5, "é": 300}, {"a": 0, "b": 7}, {None: 3},
                  {f"s{i}": rng.choice([0, 3, 50, 4000]) for i in range(12)} | {"big": 90_000}):
        got = {r["source"]: r["target"] for r in source_targets(
            spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
        want = simulated_targets(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in want)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, rng.choice([0, 3, 20, 90])), rng.choice(["a", "a", "a", "b", None])) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(documents).collect()
    assert all(0 <= r["copies"] <= 3 for r in mix)
    for source in ("a", "b", None):
        own = [r for r in mix if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 0.01 * own[0]["target"] + 3
    again = {r["doc_id"]: r["copies"] for r in mix_sources(documents.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in mix}


def test_long_documents_do_not_end_the_fill(spark):
    rng = random.Random(2)
    sizes = [5] * 300 + [400] * 12 + [1500]
    rows = [(i, " ".join(["w"] * size), source) for source in "abc" for i, size in enumerate(sizes, 1000 * ord(source))]
    rows += [(7, "w w w w", "a")] * 3
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        mix = mix_sources(documents, seed).collect()
        assert sorted((r["doc_id"], r["size"]) for r in mix) == sorted((i, len(text.split())) for i, text, _ in rows)
        for source in "abc":
            own = [r for r in mix if r["source"] == source]
            left = own[0]["target"] - sum(r["size"] * r["copies"] for r in own)
            fewest = min(r["copies"] for r in own)
            # Nothing that was left out would still fit; the three rows with one id count together.
            assert left >= 0 and all(r["size"] * (3 if r["doc_id"] == 7 else 1) > left for r in own if r["copies"] == fewest)
