"""Deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by``; rows come back unchanged.

    NULL keys group together. The rows are shuffled by their key before the
    window asks for it: Spark would otherwise sort every input split as well,
    to drop later rows of a key early, and hold the whole split in memory.
    """
    keys = [F.col(c) for c in partition_by]
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.repartition(*keys).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column, kept once."""
    return df.dropDuplicates()
