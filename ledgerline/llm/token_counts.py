"""Token counts without tokens: how many ids a byte-level BPE tokenizer would give.

Each piece of a text starts as one symbol per byte. A heap holds the adjacent pairs by merge rank and
a linked list joins the symbols; the lowest pair is merged until none is left. A merge makes one
symbol of two, so the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_alphabet import byte_characters, chunk_pattern, piece_pattern
from ledgerline.llm.byte_bpe import vocabulary_path
from ledgerline.llm.common import Remembered, read_documents, text_slices

Merges = dict[tuple[str, str], int]


def count_after_merges(symbols: list[str], merges: Merges) -> int:
    """Number of symbols left when no adjacent pair can be merged any more."""
    rank_of = merges.get
    heap = [(merges[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    end = left = len(symbols)
    if not heap:
        return left
    heapify(heap)
    symbols = list(symbols)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        # A pair is out of date when either symbol has been merged since it was pushed.
        if j == end or rank_of((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] = merged = symbols[i] + symbols[j]
        symbols[j] = ""
        left -= 1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if (r := rank_of((merged, symbols[k]))) is not None:
                heappush(heap, (r, i))
        if (h := before[i]) >= 0 and (r := rank_of((symbols[h], merged))) is not None:
            heappush(heap, (r, h))
    return left


class TokenCounter:
    """Counts tokens of texts under the rules of a tokenizer's JSON file.

    Covers byte-level BPE as that file describes it: no normaliser, no blank added in front, and
    added tokens that match exactly as written, each of which counts as one token.
    """

    def __init__(self, tokenizer_json: str):
        rules = json.loads(tokenizer_json)
        model, splitter = rules["model"], rules["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or not splitter.get("use_regex", True) or rules["normalizer"] or model.get("ignore_merges")
                or any(t[k] for t in rules["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self._merges: Merges = {pair: rank for rank, pair in enumerate(pairs)}
        added = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self._chunks = chunk_pattern().findall
        self._pieces = piece_pattern().findall
        self._characters = byte_characters()
        self._piece_counts = Remembered(self._count_piece)
        self._chunk_counts = Remembered(self._count_chunk)

    def _count_piece(self, piece: str) -> int:
        return count_after_merges([self._characters[b] for b in piece.encode()], self._merges)

    def _count_chunk(self, chunk: str) -> int:
        return sum(map(self._piece_counts.__getitem__, self._pieces(chunk)))

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        total, at = 0, 0
        for added in self._added.finditer(text):
            total += 1 + sum(map(self._chunk_counts.__getitem__, self._chunks(text, at, added.start())))
            at = added.end()
        return total + sum(map(self._chunk_counts.__getitem__, self._chunks(text, at)))


def token_counts(documents: DataFrame, tokenizer_json: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """UTF-8 size, token count and whether the count exceeds ``limit``, for each whole text.

    NULL counts as an empty text, which has no tokens. Other columns are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json)
        for batch in batches:
            for start, end in text_slices(batch.column(2)):
                rows = batch.slice(start, end - start)
                counts = [counter(t) for t in rows.column(2).to_pylist()]
                yield pa.record_batch([rows.column(0), rows.column(1), pa.array(counts, pa.int64())],
                                      names=["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).cast("string").alias("text"))
    return (texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the byte-level vocabulary, and which exceed 512 tokens."""
    with open(vocabulary_path("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        return token_counts(read_documents(spark, tables_dir), file.read())
