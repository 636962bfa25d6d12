"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir
from ledgerline.tables import read_table

# A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage at a copy that survives the loss of executors, computes expensive or
    order-dependent steps once, and gives the planner true sizes for what follows.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given names for helper columns, with underscores in front until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


def word_count(text: Column) -> Column:
    """Number of words; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``max_bytes`` each (at least one row), so that
    work on an Arrow batch needs memory for one slice, whatever the batch size."""
    start, size = 0, 0
    for i, length in enumerate(pa.compute.binary_length(column).fill_null(0).to_pylist()):
        if size and size + length > max_bytes:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(column):
        yield start, len(column)


class Remembered(dict):
    """Results of ``compute`` by text, for texts that come again and again. Memory stays bounded: long texts are
    computed each time, and a full memory starts afresh."""

    def __init__(self, compute: Callable, entries: int = 500_000, longest: int = 100):
        super().__init__()
        self._compute, self._entries, self._longest = compute, entries, longest

    def __missing__(self, text: str):
        result = self._compute(text)
        if len(text) <= self._longest:
            if len(self) >= self._entries:
                self.clear()
            self[text] = result
        return result
