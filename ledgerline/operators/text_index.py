"""An index from three-letter sequences to texts, for searches inside many texts without testing each of them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import name_matches


def write_text_index(texts: DataFrame, column: str, folder: str) -> None:
    """Store the distinct texts of ``column`` and, sorted by sequence, the three-letter sequences that each one contains.

    ``folder`` is a new one. NULL is kept among the texts, since an empty search finds it too.
    """
    distinct = texts.select(F.col(column).alias("text")).distinct()
    distinct.write.parquet(f"{folder}/texts")
    lowered = F.lower("text")
    starts = F.sequence(F.lit(1), F.length(lowered) - 2)
    sequences = F.array_distinct(F.transform(starts, lambda at: F.substring(lowered, at, F.lit(3))))
    (texts.sparkSession.read.parquet(f"{folder}/texts").filter(F.length(lowered) >= 3)
     .select(F.explode(sequences).alias("sequence"), "text")
     .repartitionByRange("sequence", "text").sortWithinPartitions("sequence", "text").write.parquet(f"{folder}/sequences"))


def sequences_of_search(search: str | None) -> list[str]:
    """Three-letter sequences that every match contains: those without wildcards, in lower case.

    Letters outside ASCII are left to the exact test, since their lower case depends on who computes it.
    """
    runs = re.findall(r"[^%_\x80-\U0010ffff]+", search or "")
    return sorted({run[at:at + 3].lower() for run in runs for at in range(len(run) - 2)})


def search_text_index(spark: SparkSession, folder: str, search: str | None) -> DataFrame:
    """The distinct texts that match by the rules of ``name_matches``, in a column ``text``.

    Only texts with all sequences of the search are tested. A search without any, such as one of two letters, tests all texts.
    """
    wanted = sequences_of_search(search)
    if not wanted:
        return spark.read.parquet(f"{folder}/texts").filter(name_matches(F.col("text"), search))
    found = spark.read.parquet(f"{folder}/sequences").filter(F.col("sequence").isin(wanted))
    return (found.groupBy("text").agg(F.count("*").alias("sequences")).filter(F.col("sequences") == len(wanted))
            .select("text").filter(name_matches(F.col("text"), search)))
