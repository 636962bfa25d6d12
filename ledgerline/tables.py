"""Access to the stored input tables by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILING_TABLES = ("sub", "num", "pre", "tag", "ticker", "archives", "landed_files")


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` is stored: one Parquet file or a folder of them."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Rows stored at ``path``, or none when nothing has been written there yet. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
