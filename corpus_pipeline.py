"""Cleans, mixes and tokenises a text corpus in five stages, each over all that the one before has kept.

Every stage is a function of ``(spark, docs, tables_dir)``. ``run`` stores the result of each stage and reads it
back for the next, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import read_ranks, round_trip, vocabulary_path
from ledgerline.llm.common import free_names, read_documents, stored
from ledgerline.llm.compression_classifier import compression_score, fit_quality_model
from ledgerline.llm.ngram_join import near_duplicate_components
from ledgerline.llm.personal_data import learn_patterns, redact
from ledgerline.llm.source_mixing import mix_sources

QUALITY_THRESHOLD = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    (score,) = free_names(docs, "_score")
    scored = docs.withColumn(score, compression_score(F.col("text"), fit_quality_model(spark, tables_dir)))
    return scored.filter(F.col(score) >= QUALITY_THRESHOLD).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of those that repeat it.
    Documents that share an id are told apart by their texts. Rows without an id stay."""
    rows, key = free_names(docs, "_rows", "_key")
    repeated = stored(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias(rows)).filter(F.col("doc_id").isNotNull() & (F.col(rows) > 1)),
                      "corpus-repeated-ids")
    keyed = docs.join(repeated, "doc_id", "left").withColumn(
        key, F.when(F.col(rows).isNull(), F.col("doc_id").cast("long")).otherwise(F.xxhash64("doc_id", "text")))
    groups = near_duplicate_components(keyed, key).select(F.col("doc_id").alias(key), "component_id").distinct()
    members = stored(keyed.filter(F.col(key).isNotNull()).select(key, "doc_id").distinct().join(groups, key), "corpus-groups")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", key))[key].alias("first"))
    others = members.join(first, "component_id").filter(F.col(key) != F.col("first")).select(key)
    kept = keyed.join(others, key, "left_anti")
    return kept.filter(F.col(rows).isNull()).unionByName(kept.filter(F.col(rows).isNotNull()).dropDuplicates([key])).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return redact(docs, learn_patterns(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its target share. Rows that share an id, or have none,
    are taken alike."""
    key, copies, copy = free_names(docs, "_id", "_copies", "_copy")
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken[key])).filter(F.col(copies) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))).select(*docs.columns))


def encode_to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes they decode to."""
    return round_trip(docs, read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one stored."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
