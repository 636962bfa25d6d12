"""Held-out accuracy of the classifier and of the learned rules, and the text statistics behind them."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm.common import held_out
from ledgerline.llm.compression_classifier import compression_score, document_quality, fit_compression_model
from ledgerline.llm.decision_list import Condition, covers, document_rules, learn_decision_list, text_statistics, verdict
from tests.llm.rows import odd_documents


def labelled(spark, rows, folder):
    return rows.join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality"), "doc_id").filter(held_out(F.col("doc_id")))


def test_held_out_accuracy_of_compression(spark, mid_dir):
    rows = labelled(spark, document_quality(spark, mid_dir), mid_dir).collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.93 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_rules_keep_good_documents(spark, mid_dir):
    rows = [r for r in labelled(spark, document_rules(spark, mid_dir), mid_dir).collect() if not r["base_failed"]]
    assert sum(r["kept"] == (r["quality"] == 1) for r in rows) >= 0.93 * len(rows)


def test_statistics(spark):
    window = re.compile(r"[^\x20\x09-\x0D]+")

    def expected(text):
        words, covered = window.findall(text or ""), set()
        starts = range(len(words) - 4)
        seen = Counter(tuple(words[i:i + 5]) for i in starts)
        for i in starts:
            if seen[tuple(words[i:i + 5])] > 1:
                covered |= set(range(i, i + 5))
        lines = [line for line in (text or "").split("\n") if window.search(line)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))

    rng = random.Random(8)
    made = [("".join(rng.choice(["a ", "b ", "c\n", "#", "é\t", "a b c d e f "]) for _ in range(rng.randrange(60))),) for _ in range(300)]
    for documents in (spark.createDataFrame(made, "text string"), odd_documents(spark)):
        for r in text_statistics(documents).collect():
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected(r["text"])


def test_learned_rules(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        symbols, repeated = rng.choice([0, 0, 0, 90]), rng.choice([0, 0, 15])
        rows.append((i, 100, 500, symbols, 0, 0, repeated, 0, None if i % 50 == 0 else symbols > 0 and repeated > 0))
    table = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_capitals long, n_marks long, "
                                        "n_repeat_words long, n_dup_lines long, bad boolean")
    rules = learn_decision_list(table)
    assert len(rules) == 1 and {c.feature for c in rules[0]} == {"symbols_per_word", "repeated_share"}
    assert table.filter("bad is not null").filter(verdict(rules) == F.col("bad")).count() == 0
    assert table.filter(covers(rules[0])).count() > 0
    assert learn_decision_list(table.filter("not bad")) == [] and learn_decision_list(table.limit(0)) == []


def test_rules_on_texts_without_words(spark):
    # One ratio in two rules and both bounds in one rule: Spark then computes the ratio for every row.
    rules = [(Condition("symbols_per_word", True, 0.5),), (Condition("symbols_per_word", True, 0.1), Condition("symbols_per_word", False, 0.3))]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "# a"), (4, "a b c d #"), (5, "a b")]
    statistics = text_statistics(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _words string"))
    assert {r["doc_id"]: r["kept"] for r in statistics.withColumn("kept", verdict(rules)).collect()} == {
        0: True, 1: True, 2: True, 3: True, 4: False, 5: True} and "_words" in statistics.columns
    assert learn_decision_list(statistics.withColumn("bad", F.col("doc_id") < 3)) == []


def test_a_model_from_long_texts_only(spark):
    rng = random.Random(9)
    text = lambda words: " ".join(rng.choice(words) for _ in range(30_000))
    kinds = "alpha beta gamma delta".split(), "win cash now free".split()
    rows = [(i, text(kinds[i % 2]), 1 - i % 2) for i in range(24)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_compression_model(table, table.select("doc_id", "quality"))
    scored = table.withColumn("score", compression_score(F.col("text"), model)).collect()
    assert all((r["score"] > 0.5) == (r["quality"] == 1) for r in scored)
