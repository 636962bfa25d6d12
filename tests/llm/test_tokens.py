"""Encoding, decoding and counting against the tokenizer libraries."""

import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm.byte_bpe import ByteBPE, decode_ids, encode_texts, read_ranks, tokenizer_of, vocabulary_path
from ledgerline.llm.token_counts import TokenCounter, count_after_merges
from tests.llm.rows import odd_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "aa", " ", "  ", "\n", "\t", "=", "ab", "é", "日", "😀", "1", "²", "'s", "'", "<|endoftext|>", "the", " The", "\xa0", "\x1c",
         "́", "ing", "\r\n", ".", "ｘ"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return read_ranks(vocabulary_path(request.param))


def random_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(25))) for _ in range(n)]


def test_ids_equal_the_rank_library(ranks):
    own = ByteBPE(tokenizer_of(ranks).to_str())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*random_texts(3000), " " * 9_000 + "a", "\n \n" * 5_000 + " b", "a" * 9_000, "a. " * 5_000, "", None]
    for text, ids in zip(texts, own.ids(texts)):
        assert ids == library.encode_ordinary(text or ""), repr(text)[:100]
        assert own.written(ids) == (" ".join(map(str, ids)), (text or "").encode())


def test_offsets_and_round_trip(spark, ranks):
    documents = odd_documents(spark).filter("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    encoded = encode_texts(documents, ranks)
    for row in encoded.collect():
        text = texts[row["doc_id"]]
        for token, start, end in zip(row["token_ids"], row["starts"], row["ends"]):
            assert start < end <= len(text)
        assert not text or (row["starts"][0], row["ends"][-1]) == (0, len(text))
    assert {r["doc_id"]: r["text"] for r in decode_ids(encoded, ranks).collect()} == texts


def test_character_split_over_tokens(spark, ranks):
    row = spark.createDataFrame([(1, [ranks[b"\xe6"], ranks[b"\x97"], ranks[b"\xa5"]]), (2, [ranks[b"\xe6"]]), (3, None)],
                                "doc_id long, token_ids array<int>")
    assert [(r["data"], r["text"]) for r in decode_ids(row, ranks).orderBy("doc_id").collect()] == [
        (bytearray("日".encode()), "日"), (bytearray(b"\xe6"), "�"), (None, None)]


def test_counts_equal_the_library():
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        count = TokenCounter(file.read())
    for text in random_texts(3000):
        assert count(text) == len(library.encode(text, add_special_tokens=False)), repr(text)


def test_merging_prefers_low_ranks_then_the_left():
    merges = {("a", "b"): 1, ("b", "c"): 0, ("a", "bc"): 2, ("a", "a"): 3}
    assert count_after_merges(list("abc"), merges) == 1
    assert count_after_merges(list("aaa"), merges) == 2
    assert count_after_merges([], merges) == 0
