"""Readers for tab-separated files and the JSON forms of company documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from ledgerline.schemas import COMPANY_DOCUMENT
from ledgerline.sources.zip_members import batch_of_path, normalize_header


def read_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Tab-separated files with a header line, every column as text.

    Header names are trimmed, stripped of a byte-order mark and lower-cased.
    Quotes carry no meaning. A missing path is an error. All files must share
    one header layout (group files by header first when they may not).
    """
    reader = spark.read.option("header", True).option("sep", "\t").option("quote", "")
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return df.toDF(*normalize_header(df.columns))


TICKER_SCHEMA = StructType([StructField("ticker", StringType(), True), StructField("cik", StringType(), True)])


def read_ticker_file(spark: SparkSession, path: str | None) -> DataFrame:
    """Headerless ``ticker<TAB>cik`` file; no path or a missing file gives an empty table."""
    if path:
        try:
            return spark.read.schema(TICKER_SCHEMA).option("sep", "\t").option("quote", "").csv(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return spark.createDataFrame([], TICKER_SCHEMA)


def read_document_object(spark: SparkSession, path: str) -> DataFrame:
    """Company documents stored as one JSON object keyed by company number.

    Each file holds ``{cik: {company_name, filings}}``; the map's entries become
    rows of the ``COMPANY_DOCUMENT`` schema. A whole file is one value, so this
    form suits exports of modest size; JSON lines scale better.
    """
    body = StructType([f for f in COMPANY_DOCUMENT.fields if f.name != "cik"])
    docs = spark.read.option("wholetext", True).text(path)
    entries = docs.select(F.explode(F.from_json("value", MapType(StringType(), body))).alias("cik", "doc"))
    return entries.select("cik", "doc.company_name", "doc.filings")


def select_quarter(df: DataFrame, year: int, quarter: int, first_year: int = 2009,
                   last_year: int = 2024, column: str = "batch") -> DataFrame:
    """Rows of one delivery quarter of a table partitioned by ``batch``.

    Years outside ``[first_year, last_year]`` and quarters outside 1-4 are
    rejected. The equality on the partition column prunes partitions.
    """
    label = batch_of_path(f"{year}q{quarter}", first_year, last_year)
    if label is None:
        raise ValueError(f"quarter {year}q{quarter} outside {first_year}-{last_year} or 1-4")
    return df.filter(F.col(column) == label)
