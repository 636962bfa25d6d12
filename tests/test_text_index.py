"""Searches through the index find the same texts as testing every text."""

import pytest

from ledgerline.functions import name_matches
from ledgerline.operators.text_index import search_text_index, sequences_of_search, write_text_index

NAMES = ["Acme Corp", "ACME CORP", "acme", "Ac", "", None, "100% Pure_Oil\\Gas", "Mc Acorn Ltd", "Élan Vital", "Kelvin Inc", "aaaa", "Acme Corp", "𝒜cme 𝒜cme"]
SEARCHES = ["", None, "a", "ac", "acme", "ACME C", "a_me", "ac%rp", "cor%acm", "%", "_", "___", "100% pure", "oil\\gas", "élan", "ÉLAN VI", "kelvin", "aaa", "aaaaa",
            "me 𝒜c", "zzz"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('index')}/names"
    write_text_index(spark.createDataFrame([(n,) for n in NAMES], "name string"), "name", folder)
    return folder


def test_same_texts_as_without_index(spark, index):
    names = spark.createDataFrame([(n,) for n in set(NAMES)], "text string")
    for search in SEARCHES:
        plain = {r.text for r in names.filter(name_matches(names["text"], search)).collect()}
        found = [r.text for r in search_text_index(spark, index, search).collect()]
        assert len(found) == len(set(found)) and set(found) == plain, search


def test_wildcards_cut_a_search():
    assert sequences_of_search("Acme%co_Ltd") == ["acm", "cme", "ltd"]


def test_sequences_are_filtered_in_the_scan(spark, index):
    plan = search_text_index(spark, index, "acme")._jdf.queryExecution().executedPlan().toString()
    assert "In(sequence, [acm,cme])" in plan
