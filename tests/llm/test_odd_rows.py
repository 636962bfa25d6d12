"""Each operator over odd rows, and over an empty table."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import balanced_shards, byte_bpe, compression_classifier, decision_list, ngram_join, personal_data, source_mixing, token_counts
from tests.llm.rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def operators(ranks):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        rules = file.read()
    return {
        "shards": balanced_shards.balanced_shards,
        "round_trip": lambda d: byte_bpe.round_trip(d, ranks),
        "encode": lambda d: byte_bpe.encode_texts(d, ranks),
        "mix": source_mixing.mix_sources,
        "counts": lambda d: token_counts.token_counts(d, rules),
        "statistics": decision_list.text_statistics,
        "near_duplicates": ngram_join.near_duplicate_components,
        "personal_data": lambda d: personal_data.with_personal_spans(d, personal_data.learn_patterns(d)),
        "quality": lambda d: d.withColumn("q", compression_classifier.compression_score(F.col("text"), compression_classifier.fit_compression_model(
            d, d.select("doc_id", (F.col("doc_id") % 2).alias("quality"))))),
    }


NAMES = ["shards", "round_trip", "encode", "mix", "counts", "statistics", "near_duplicates", "personal_data", "quality"]


@pytest.mark.parametrize("name", NAMES)
def test_one_row_per_document(spark, operators, name):
    documents = odd_documents(spark)
    rows = operators[name](documents).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in rows) == sorted(
        (r["doc_id"] is None, r["doc_id"]) for r in documents.select("doc_id").collect())


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, operators, name):
    assert operators[name](no_documents(spark)).collect() == []
