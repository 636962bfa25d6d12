"""Equal-width histogram buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def width_bucket(value: Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Bucket 1..n of ``[min, max)``; 0 below the range, n+1 at or above ``max``.

    The bucket is ``floor((value - min) / width) + 1`` with the width computed
    once, so exact bucket edges land in the upper bucket.
    """
    width = (max_value - min_value) / num_buckets
    inner = (F.floor((value - F.lit(min_value)) / F.lit(width)) + 1).cast("int")
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(value < F.lit(min_value), F.lit(0))
            .when(value >= F.lit(max_value), F.lit(num_buckets + 1))
            .otherwise(inner))
