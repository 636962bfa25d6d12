"""Writers with fixed, documented formats."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerline.functions.dates import timestamp_ntz_literal


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "append",
                      dynamic_overwrite: bool = False) -> None:
    """Parquet write partitioned by ``partition_by`` with adaptive file sizing.

    The ``rebalance`` hint adds one shuffle on the partition columns that
    adaptive execution sizes at runtime: a hot partition value (say a quarter
    holding a third of the rows) is split across tasks and small ones are
    merged, so every task writes a few files of similar size instead of one
    small file per partition value.
    """
    w = df.hint("rebalance", *partition_by).write.mode(mode)
    if dynamic_overwrite:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_by).parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """CSV with a header line, '"' quoting only where needed, plain UTF-8, ISO dates."""
    w = (df.write.mode(mode).option("header", True).option("escape", '"')
         .option("dateFormat", "yyyy-MM-dd").option("nullValue", ""))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line; NULL fields are written, not dropped."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_table(df: DataFrame, name: str, mode: str = "append", created_at: dt.datetime | None = None,
                partition_by: Sequence[str] = ()) -> None:
    """Replace (``overwrite``) or append to a catalog table, stamping ``created_at``.

    The load time is passed in rather than read from the clock, so a rerun
    writes identical rows.
    """
    if created_at is not None:
        df = df.withColumn("created_at", timestamp_ntz_literal(created_at))
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def materialize(df: DataFrame, name: str, how: str = "view") -> DataFrame:
    """Publish a result as a temporary ``view``, a stored ``table``, or leave it
    ``ephemeral`` (inlined into whatever uses it). Returns the published rows."""
    if how == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if how == "table":
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
        return df.sparkSession.table(name)
    if how == "ephemeral":
        return df
    raise ValueError("how must be 'view', 'table' or 'ephemeral'")
