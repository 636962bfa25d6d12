"""The stages of the corpus pipeline on odd rows."""

import random

import corpus_pipeline
from tests.llm.rows import no_documents, odd_documents, sentence


def test_stages_take_odd_rows(spark, mid_dir):
    # The last columns have the names that the stages give to columns of their own.
    documents = odd_documents(spark).selectExpr("*", *(f"1 as {c}" for c in "_id _rows _key _copies _copy _score _text _patterns".split())).cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, documents, mid_dir)
        assert out.columns == documents.columns and out.count() > 0, name
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, mid_dir).collect()
    ids = [r["doc_id"] for r in kept]
    assert len(ids) == len(set(ids)) and {6, None} <= set(ids) and not {7, 8, 9} & set(ids)


def test_different_texts_with_one_id_stay(spark, mid_dir):
    rng = random.Random(8)
    one, two, three = (sentence(rng, 60) for _ in range(3))
    rows = [(5, one), (5, two), (5, two), (9, two + " end"), (3, three), (5, three + " end"), (4, one + " end"), (6, None), (6, None), (None, one)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), mid_dir).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(4, one + " end"), (5, two), (3, three), (6, None), (None, one)]))


def test_all_stages(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert rows and all(r["n_tokens"] >= 0 for r in rows)


def test_stages_take_an_empty_table(spark, mid_dir):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents(spark), mid_dir).collect() == [], name
