"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes.

A vocabulary is a rank file (one base64 token and its rank per line). The ``tokenizers`` library
does the merging; texts come in Arrow batches. Ids decode through the reversed byte alphabet, and
a character whose bytes lie in several tokens is put together from all of them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerline.llm.byte_alphabet import byte_characters
from ledgerline.llm.common import read_documents, text_slices


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, ...]:
    """The parts of ``token`` before its last merge: join the lowest-ranked neighbours while that
    rank is below the token's own."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return tuple(parts)


def tokenizer_of(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer with the vocabulary and merge order of ``ranks``.

    Tokens that no merge produces are reached only as whole pieces, which the model looks up first.
    """
    characters = byte_characters()
    spell = lambda token: "".join(characters[b] for b in token)
    merges = [parts for token in sorted(ranks, key=ranks.get) if len(token) > 1
              and len(parts := _last_merge(token, ranks)) == 2]
    tokenizer = Tokenizer(models.BPE({spell(t): r for t, r in ranks.items()},
                                     [(spell(a), spell(b)) for a, b in merges], ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class ByteBPE:
    """Encodes whole texts, and writes ids as decimal text and as the bytes they stand for."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = {i: bytes(byte_of[c] for c in token) for token, i in self._tokenizer.get_vocab().items()}
        self._bytes = [vocabulary.get(i, b"") for i in range(max(vocabulary, default=-1) + 1)]
        self._decimal = list(map(str, range(len(self._bytes))))

    def ids(self, texts: list[str | None]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]

    def tokens(self, texts: list[str | None]) -> list[tuple[list[int], list[int], list[int]]]:
        """For each text its ids, and the characters from start to end (exclusive) that hold each token's bytes."""
        encodings = self._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
        return [(e.ids, [start for start, _ in e.offsets], [end for _, end in e.offsets]) for e in encodings]

    def written(self, ids: list[int]) -> tuple[str, bytes]:
        """The decimal ids joined by blanks, and the bytes that the ids decode to."""
        return " ".join(map(self._decimal.__getitem__, ids)), b"".join(map(self._bytes.__getitem__, ids))


ENCODED_SCHEMA = "doc_id long, token_ids array<int>, starts array<int>, ends array<int>"


def _id_and_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"cast(`{text_col}` as string) as text")


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its token ids and their character offsets. NULL counts as empty, and an
    empty text has no tokens. Other columns are left out."""
    tokenizer_json = tokenizer_of(ranks).to_str()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(tokenizer_json)
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                rows = batch.slice(start, end - start)
                encoded = bpe.tokens(rows.column(1).to_pylist())
                yield pa.record_batch([rows.column(0), *(pa.array([e[k] for e in encoded], pa.list_(pa.int32()))
                                                         for k in range(3))],
                                      names=["doc_id", "token_ids", "starts", "ends"])

    return _id_and_text(documents, id_col, text_col).mapInArrow(encode, ENCODED_SCHEMA)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """Replace the token ids of each row by ``data`` (the exact bytes) and ``text``.

    The bytes of all tokens are joined before they are read as UTF-8, so characters split over tokens
    come back whole; bytes that are no UTF-8 (from ids that were cut off) read as U+FFFD. NULL ids stay NULL.
    """
    tokens = {r: t for t, r in ranks.items()}
    rest = [c for c in encoded.columns if c not in (ids_col, "data", "text")]
    schema = encoded.select(*rest).schema.add("data", "binary").add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [None if ids is None else b"".join(map(tokens.__getitem__, ids))
                    for ids in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(data, pa.binary()),
                 pa.array([None if d is None else d.decode(errors="replace") for d in data], pa.string())],
                names=[*rest, "data", "text"])

    return encoded.select(*rest, ids_col).mapInArrow(decode, schema)


ROUND_TRIP_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def round_trip(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode and decode each whole text in one pass and return digests of both results: of the
    decimal ids joined by blanks, and of the decoded bytes. NULL counts as an empty text."""
    tokenizer_json = tokenizer_of(ranks).to_str()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(tokenizer_json)
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                rows = batch.slice(start, end - start)
                counts, encoded, decoded = [], [], []
                for ids in bpe.ids(rows.column(1).to_pylist()):
                    text, data = bpe.written(ids)
                    counts.append(len(ids))
                    encoded.append(hashlib.sha256(text.encode()).hexdigest())
                    decoded.append(hashlib.sha256(data).hexdigest())
                yield pa.record_batch([rows.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                       pa.array(decoded, pa.string())],
                                      names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _id_and_text(documents, id_col, text_col).mapInArrow(digests, ROUND_TRIP_SCHEMA)


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a vocabulary file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the 50,256-token byte-level vocabulary."""
    ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return round_trip(read_documents(spark, tables_dir), ranks)
