"""Operators that treat large inputs in steps: the steps give what the plain way gives."""

import random

from pyspark.sql import functions as F

from ledgerline.operators import checks, ranking


def test_nth_smallest_by_counting(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SORTED_VALUES", 20)
    monkeypatch.setattr(ranking, "CUTS", 7)
    rng = random.Random(1)
    values = sorted({rng.choice(["", " ", "é", "Z", "0"]) + str(rng.randrange(5000)) for _ in range(2000)})
    table = spark.createDataFrame([(v,) for v in values], "v string").cache()
    for n in (1, 2, 500, len(values) - 1, len(values)):
        assert ranking.nth_smallest(table, "v", n) == values[n - 1]


def test_equality_sees_moved_nulls_and_repeats(spark):
    schema = "a string, b string, v double"
    rows = [(str(i), None if i % 3 else "x", float(i)) for i in range(500)]
    table = spark.createDataFrame(rows, schema)
    diff = lambda a, b: sorted(map(tuple, checks.equality(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)).collect()), key=str)
    assert checks.equality(table, table.orderBy(F.desc("v"))).collect() == []
    assert diff(rows, [*rows[:-1], rows[0]]) == [("a_minus_b", *rows[-1])]
    assert diff([("x", None, 1.0)], [(None, "x", 1.0)]) == [("a_minus_b", "x", None, 1.0), ("b_minus_a", None, "x", 1.0)]
    assert diff([("x", "y", 0.0)] * 2, [("x", "y", -0.0)]) == [] and diff([], []) == []
    assert diff([("x", "y", float("nan"))], []) != []


def test_only_differing_groups_are_compared(spark):
    a = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    b = a.withColumn("k", F.when(F.col("k") == "7", "seven").otherwise(F.col("k")))
    assert checks._differing_groups(a, a).count() == 0 and checks._differing_groups(a, b).count() == 2
