"""Filings, numbers and presentation lines stored in buckets that fit together, so that joining them needs no shuffle.

Buckets by filing alone would put all numbers of a very large filing into one task. Numbers and lines are therefore also cut into
slices by their element, and each slice has its own copy of the filing row, which is small beside its numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.statements import read_statement_tables, statement_facts, write_statement_tables
from ledgerline.session import new_run_dir
from ledgerline.tables import read_table, read_tables

SLICES = 16
BUCKET_KEY = ("adsh", "slice")


def _slice(tag: Column) -> Column:
    return F.pmod(F.xxhash64(tag), F.lit(SLICES)).cast("int")


def store_in_buckets(sub: DataFrame, num: DataFrame, pre: DataFrame, folder: str, buckets: int | None = None) -> list[DataFrame]:
    """Store the three tables below ``folder``, a new one, and return them as read from there, with the column ``slice``.

    They are tables of the session's catalog, since Spark keeps the layout there. There are as many buckets as shuffle
    partitions unless ``buckets`` is given; choose it so that a bucket of numbers fits a task at the size the tables will grow to.
    """
    spark = num.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = {"sub": sub.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))),
              "num": num.withColumn("slice", _slice(F.col("tag"))), "pre": pre.withColumn("slice", _slice(F.col("tag")))}
    suffix = folder.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    for name, df in sliced.items():
        # Shuffled the way buckets are cut, so each task writes one file.
        (df.repartition(buckets, *BUCKET_KEY).write.bucketBy(buckets, *BUCKET_KEY).sortBy(*BUCKET_KEY)
         .option("path", f"{folder}/{name}").saveAsTable(f"{name}_{suffix}"))
    return [spark.table(f"{name}_{suffix}") for name in sliced]


@contextmanager
def joins_within_buckets(spark: SparkSession) -> Iterator[None]:
    """While active, joins are planned on stored buckets even where they have further keys, such as the element."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def facts_from_buckets(sub: DataFrame, num: DataFrame, pre: DataFrame, ticker: DataFrame) -> DataFrame:
    """Statement facts from tables of :func:`store_in_buckets`. Run it inside :func:`joins_within_buckets`."""
    return statement_facts(sub, num, pre, ticker, scope=("slice",)).drop("slice")


def bucketed_statement_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the filing tables in buckets and build the statement facts from them."""
    run = new_run_dir(spark, "bucketed_filings")
    stored = store_in_buckets(*read_tables(spark, tables_dir, "sub", "num", "pre"), run)
    with joins_within_buckets(spark):
        write_statement_tables(facts_from_buckets(*stored, read_table(spark, tables_dir, "ticker")), f"{run}/facts")
    return read_statement_tables(spark, f"{run}/facts")
