"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    ``edges`` has columns ``a`` and ``b``. Alternating star steps: each node points its larger neighbours,
    then its smaller ones, to the smallest neighbour, until nothing changes. The number of steps grows with
    the logarithm of the longest chain. Only a count and a checksum reach the driver.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "component-edges")
    state = _state(edges)
    while state[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(smallest.select("a", F.col("low").alias("b"))).filter("a > b").distinct())
        edges = stored(small, "component-edges")
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
