"""Idempotent quarter loads into a quarter-partitioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir
from ledgerline.sources.sinks import write_partitioned
from ledgerline.tables import read_table


def load_quarter(source: DataFrame, target: str, quarter: str, partition_column: str = "batch") -> None:
    """Replace partition ``quarter`` of ``target`` with the source rows of that quarter.

    Dynamic partition overwrite stages the new files and swaps only the
    partitions written at commit, so other quarters stay untouched, a rerun
    gives the same table, and a load that fails before its commit leaves the
    quarter's previous content in place. A quarter without source rows ends up
    empty in the target, too; a dynamic overwrite would write nothing for it.
    """
    rows = source.filter(F.col(partition_column) == quarter)
    if rows.isEmpty():
        rows.drop(partition_column).limit(0).write.mode("overwrite").parquet(f"{target}/{partition_column}={quarter}")
        return
    write_partitioned(rows, target, [partition_column], mode="overwrite", dynamic_overwrite=True)


def load_quarters(source: DataFrame, target: str, quarters: Sequence[str], partition_column: str = "batch") -> None:
    for q in quarters:
        load_quarter(source, target, q, partition_column)


def incremental_quarter_load(spark: SparkSession, tables_dir: str,
                             quarters: Sequence[str] = ("2021q3", "2021q4", "2021q3")) -> DataFrame:
    """Load quarters of numbers one after another (a rerun included) and return the target."""
    num = read_table(spark, tables_dir, "num")
    target = f"{new_run_dir(spark, 'incremental_quarter_load')}/num"
    load_quarters(num, target, quarters)
    return spark.read.schema(num.schema).parquet(target).select(*num.columns)


INCREMENTAL_QUARTER_LOAD_SQL = "SELECT * FROM num WHERE batch IN ('2021q3', '2021q4')"
