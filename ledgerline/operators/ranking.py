"""Exact row numbers over a global order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir


def global_row_number(df: DataFrame, order_by: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..n following ``order_by`` (which should be a total order).

    A window with no partition key would move every row into one task. Here
    the rows are sorted across partitions and stored once with their partition
    number. Positions inside each partition and the partition sizes both come
    from that copy, so they always fit together.
    """
    path = new_run_dir(df.sparkSession, "row-numbers")
    df.orderBy(*order_by).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ordered = df.sparkSession.read.parquet(path)
    inside = Window.partitionBy("_part").orderBy(*order_by)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    return (ordered.withColumn("_pos", F.row_number().over(inside)).join(offsets, "_part")
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int")).select(*df.columns, name))


#: Values that are sorted on the driver, and values by which a larger range is cut.
SORTED_VALUES = 10_000
CUTS = 100


def nth_smallest(values: DataFrame, column: str, n: int):
    """The ``n``-th smallest value (from 1) of a column of distinct texts, without sorting them.

    Values below a few sampled cuts are counted, and the search goes on between the two cuts around the ``n``-th value, until a
    range is small enough to be sorted on the driver. ``values`` is read once per step and should be stored.
    """
    while (size := values.count()) > SORTED_VALUES:
        cuts = sorted(r[0] for r in values.select(column).orderBy(F.xxhash64(column), column).limit(CUTS).collect())
        upto = [0, *values.agg(*(F.count_if(F.col(column) <= cut) for cut in cuts)).first(), size]
        place = next(i for i, count in enumerate(upto) if count >= n)
        if place <= len(cuts):
            values = values.filter(F.col(column) <= cuts[place - 1])
        if place > 1:
            values = values.filter(F.col(column) > cuts[place - 2])
        n -= upto[place - 1]
    return sorted(r[0] for r in values.select(column).collect())[n - 1]


def values_with_ranks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each distinct number of a group with its ``count``, the number of larger ones ``above`` it, and the group's ``size``.

    Rows with a NULL key or value take no part. A window per group would put a large group into one task. Here equal values
    are counted first, and the windows run over bands of values within a thousandth of each other, and over the counts per band.
    """
    counts = df.dropna(subset=[*keys, value]).groupBy(*keys, value).agg(F.count("*").alias("count"))
    # Natural logarithms of doubles lie between -745 and 710; the shift keeps the bands of small numbers on their side of 0.
    size_band = F.floor(F.log(F.abs(value)) * 1000) + 800_000
    counts = counts.withColumn("band", F.when(F.col(value) == 0, 0).when(F.col(value) > 0, size_band).otherwise(-size_band))
    larger_bands = Window.partitionBy(*keys).orderBy(F.desc("band"))
    bands = counts.groupBy(*keys, "band").agg(F.sum("count").alias("in_band")).select(
        *keys, "band", (F.sum("in_band").over(larger_bands) - F.col("in_band")).alias("above_band"),
        F.sum("in_band").over(Window.partitionBy(*keys)).alias("size"))
    larger_values = Window.partitionBy(*keys, "band").orderBy(F.desc(value))
    inside = counts.withColumn("above", F.sum("count").over(larger_values) - F.col("count"))
    return inside.join(bands, [*keys, "band"]).select(
        *keys, value, "count", (F.col("above") + F.col("above_band")).alias("above"), "size")


def group_medians(ranked: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact ``median`` and the ``size`` of each group of :func:`values_with_ranks`; the mean of the middle two where they differ."""
    def at(place: str) -> Column:
        return F.max(F.when(F.expr(f"{place} > above and {place} <= above + count"), F.col(value)))
    return ranked.groupBy(*keys).agg(
        F.first("size").alias("size"), ((at("(size + 1) div 2") + at("size div 2 + 1")) / 2).alias("median"))
