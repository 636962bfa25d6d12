"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

A text is encoded by both. Where tokens of both end at the same byte and both continue with a token that begins with a
blank, the text is cut. The windows between such anchors are short and come again and again, so each distinct pair of
token id tuples is aligned once and remembered. Linked token pairs are then counted over the whole corpus, and every
text is rated by the counts of its links.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.byte_alphabet import SPACE, byte_characters
from ledgerline.llm.byte_bpe import vocabulary_path
from ledgerline.llm.common import read_documents, stored, text_slices

#: Windows that a task keeps aligned, and the tokens of the longest one kept; beyond that it starts afresh.
REMEMBERED_WINDOWS = 500_000
LONGEST_REMEMBERED = 40
#: Linked pairs whose counts a task looks up at once. More pairs take further passes over the stored links.
PAIRS_PER_PASS = 4_000_000

# The split of byte-level BPE, with repeats that never give back what they matched.
_PIECES = r"'(?:[smtd]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Very long white space, but for the character that belongs to what follows. The split pattern cannot look behind it.
_LONG_SPACE = re.compile(f"([{SPACE}]{{1000,}}(?=[{SPACE}][^{SPACE}])|[{SPACE}]{{1000,}}\\Z)")


class ByteLevelTokens:
    """A byte-level BPE vocabulary from its JSON file. Texts get a blank in front."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.bytes = {i: bytes(byte_of[c] for c in token) for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of merged tokens must follow the order of the merges")
        known = set(merged)
        ranks = {token: i for i, token in self.bytes.items() if len(token) == 1 or i in known}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        encode = self._encoding.encode_ordinary
        return [encode(" " + t) if len(t) < 1000 or not _LONG_SPACE.search(" " + t)
                else [i for part in _LONG_SPACE.split(" " + t) for i in encode(part)] for t in texts]


class PieceTokens:
    """A sentencepiece vocabulary from its model file. It puts a blank in front of texts itself."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        byte = re.compile("<0x([0-9A-F]{2})>")
        pieces = map(self._processor.id_to_piece, range(self._processor.get_piece_size()))
        self.bytes = {i: bytes([int(m[1], 16)]) if (m := byte.fullmatch(piece)) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


class _Side:
    """Sizes of a vocabulary's tokens, and which of them begin with a blank, by id."""

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.size = [len(token) for token in self.bytes]
        self._sizes = np.array(self.size)
        self._spaced = np.array([token[:1] == b" " for token in self.bytes])

    def ends(self, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The end of each token in bytes, and those ends that a token with a blank follows."""
        own = np.array(ids)
        ends = np.cumsum(self._sizes[own])
        return ends, ends[:-1][self._spaced[own[1:]]]


class TokenAligner:
    """Aligns the tokens of texts. Linked pairs are written as one number, ``a * width + b``."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self._encode_a, self._encode_b = a.encode, b.encode
        self._a, self._b = _Side(a.bytes), _Side(b.bytes)
        self.width = len(self._b.size)
        self._known: dict[tuple, tuple[str, int, bytes]] = {}

    def _aligned(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[str, int, bytes]:
        """Groups of a window as text, their number, and the links. Both sides cover the same bytes."""
        size_a, size_b, width = self._a.size, self._b.size, self.width
        token_a, token_b = a[0], b[0]
        end_a, end_b, next_a, next_b = size_a[token_a], size_b[token_b], 1, 1
        text, group_b, links, groups = str(token_a), str(token_b), [token_a * width + token_b], 1
        while True:
            if end_a < end_b:
                token_a = a[next_a]
                end_a, next_a = end_a + size_a[token_a], next_a + 1
                text = f"{text},{token_a}"
            elif end_b < end_a:
                token_b = b[next_b]
                end_b, next_b = end_b + size_b[token_b], next_b + 1
                group_b = f"{group_b},{token_b}"
            elif next_a == len(a):
                return f"{text}|{group_b}", groups, array("q", links).tobytes()
            else:
                token_a, token_b = a[next_a], b[next_b]
                end_a, end_b, next_a, next_b = end_a + size_a[token_a], end_b + size_b[token_b], next_a + 1, next_b + 1
                text, group_b, groups = f"{text}|{group_b};{token_a}", str(token_b), groups + 1
            links.append(token_a * width + token_b)

    def __call__(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray] | None]:
        """For each text the number of tokens of both sides, the number of groups, the groups as text and all links; None
        for an empty text and where the tokens of a side don't give back the text after a blank."""
        for text, a, b in zip(texts, self._encode_a(texts), self._encode_b(texts)):
            data = b" " + text.encode()
            if not text or any(b"".join(map(side.bytes.__getitem__, ids)) != data for side, ids in ((self._a, a), (self._b, b))):
                yield None
                continue
            (ends_a, spaced_a), (ends_b, spaced_b) = self._a.ends(a), self._b.ends(b)
            anchors = np.intersect1d(spaced_a, spaced_b, assume_unique=True)
            cuts_a, cuts_b = ([0, *(np.searchsorted(ends, anchors) + 1).tolist(), len(ends)] for ends in (ends_a, ends_b))
            ids_a, ids_b, known, parts = tuple(a), tuple(b), self._known, []
            for (start_a, end_a), (start_b, end_b) in zip(pairwise(cuts_a), pairwise(cuts_b)):
                window = (ids_a[start_a:end_a], ids_b[start_b:end_b])
                part = known.get(window)
                if part is None:
                    part = self._aligned(*window)
                    if end_a - start_a <= LONGEST_REMEMBERED:
                        if len(known) >= REMEMBERED_WINDOWS:
                            known.clear()
                        known[window] = part
                parts.append(part)
            groups, counts, links = zip(*parts)
            yield len(a), len(b), sum(counts), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


ALIGNED_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")


def align_tokens(documents: DataFrame, a_json: str, b_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of each whole text under a byte-level vocabulary (A) and a sentencepiece vocabulary (B).

    ``groups`` lists the smallest groups of tokens that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the distinct
    links, the pairs of an A and a B token with a byte in common, as ``a * size of B + b``; ``times`` says how often each occurs.
    NULL and empty texts have no tokens, nor have texts that a vocabulary cannot give back exactly. Other columns are
    left out.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(ByteLevelTokens(a_json), PieceTokens(b_model))
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                rows = batch.slice(start, end - start)
                figures, pairs, times = [], [], []
                for found in aligner([t or "" for t in rows.column(1).to_pylist()]):
                    links = found[4] if found else np.empty(0, np.int64)
                    figures.append((*found[:3], len(links), found[3]) if found else (0, 0, 0, 0, ""))
                    own, counts = np.unique(links, return_counts=True)
                    pairs.append(own)
                    times.append(counts)
                offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                yield pa.record_batch([
                    rows.column(0), *(pa.array(c, pa.int64()) for c in list(zip(*figures))[:4]), pa.array([f[4] for f in figures], pa.string()),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pairs), pa.int64())),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(times), pa.int32())),
                ], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        align, ALIGNED_SCHEMA)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """In how many texts each pair is linked: ``pair, documents``, and whether that is the highest count of its A token
    (``best``, true for each of several)."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "alignment-counts")
    token = F.floor(F.col("pair") / F.lit(width)).cast("long")
    highest = counts.groupBy(token.alias("a")).agg(F.max("documents").alias("highest"))
    return stored(counts.withColumn("a", token).join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")),
                  "alignment-pairs")


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best``, the number of links whose pair is the best of its A token, and ``count_sum``, the
    sum of the counts of all links.

    The counts go to the tasks in parts of bounded size, with one pass over ``aligned`` for each part. ``aligned`` should be stored.
    """
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times")]
    passes = -(-counts.count() // PAIRS_PER_PASS) or 1
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long", "count_sum long"])
    rated = None
    for number in range(passes):
        part = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(passes)) == number).orderBy("pair").toArrow()
        known, documents, best = (part[c].to_numpy() for c in ("pair", "documents", "best"))

        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
                links = pairs.flatten().to_numpy()
                at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
                found = times * (known[at] == links) if len(known) else times[:0]
                totals = [np.concatenate([[0], np.cumsum(found * value[at])]) for value in (best, documents)]
                bounds = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(pairs).to_numpy(zero_copy_only=False))]).astype(np.int64)
                yield pa.record_batch([*(batch.column(f.name) for f in kept), *(pa.array(np.diff(t[bounds]), pa.int64()) for t in totals)],
                                      names=[*(f.name for f in kept), "n_best", "count_sum"])

        rows = aligned.mapInArrow(rate, schema)
        if passes > 1:  # stored one by one, so that one part of the counts is in use at a time
            rows = stored(rows, "alignment-rated")
        rated = rows if rated is None else rated.unionAll(rows)
    if passes == 1:
        return rated
    return rated.groupBy(*(f.name for f in kept)).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How well two public vocabularies agree on every document: tokens, groups, links, and what the links count in the corpus."""
    with open(vocabulary_path("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as a, \
            open(vocabulary_path("piece_bpe_32k.model", tokenizer_dir), "rb") as b:
        a_json, b_model = a.read(), b.read()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(align_tokens(read_documents(spark, tables_dir), a_json, b_model).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs", "times"),
        "alignment-documents")
    width = SentencePieceProcessor(model_proto=b_model).get_piece_size()
    return rate_links(aligned, pair_counts(aligned, width)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
