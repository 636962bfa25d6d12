"""Components against brute force over all pairs."""

import random
import re

from ledgerline.llm.connected_components import connected_components
from ledgerline.llm.ngram_join import near_duplicate_components
from tests.llm.rows import odd_documents, sentence


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * (both := len(sets[a] & sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - both) and both:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "edit" + str(rng.randrange(1000))
    return " ".join(words)


def test_components_of_edited_copies(spark):
    rng = random.Random(11)
    line = sentence(rng, 12)
    texts = [sentence(rng, rng.choice([3, 5, 6, 9, 14, 30, 200])) for _ in range(60)]
    for base in (sentence(rng, 250), sentence(rng, 25), sentence(rng, 9)):
        texts += [edited(rng, base, rng.randrange(8)) for _ in range(40)]
    texts += [sentence(rng, 4) + " " + line for _ in range(20)] + ["a b c d e", "A b c d e", "a b c d e f", "a b"]
    long = sentence(rng, 4120)
    texts += [edited(rng, long, edits) for edits in range(0, 400, 80)] + [" ".join(long.split()[:4080]), sentence(rng, 4120)]
    rng.shuffle(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_components(documents).collect()}
    assert got == brute_force(enumerate(texts))


def test_odd_rows(spark):
    rng = random.Random(5)
    text = sentence(rng, 80)
    more = [(None, text), (901, text), (900, text + " end"), (None, sentence(rng, 9))]
    documents = odd_documents(spark).select("doc_id", "text")
    documents = spark.createDataFrame(more, documents.schema).unionAll(documents).coalesce(1)
    rows = [tuple(r) for r in documents.collect()]
    want = brute_force({i: t for i, t in rows if i is not None}.items())
    result = near_duplicate_components(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in result if r["doc_id"] is not None} == want
    # Rows without an id belong to the documents with the same text, and link nothing themselves.
    same = {t: want[i][1] for i, t in rows if i is not None and t and t.split()}
    key = lambda c: (c is None, c)
    assert sorted((r["component_id"] for r in result if r["doc_id"] is None), key=key) == sorted(
        (same.get(t) for i, t in rows if i is None), key=key)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (103, 101), (7, 7)]
    random.Random(1).shuffle(edges)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {100: 100, 101: 100, 103: 100}
