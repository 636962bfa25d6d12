"""Quality scores from compression: text resembles the class whose dictionary shrinks it more.

Two Zstandard dictionaries are built, one from good and one from bad labelled texts. A text is
compressed with both, and the difference of the two sizes per byte, passed through a logistic
curve fitted on further labelled texts, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import held_out, read_documents
from ledgerline.tables import read_table

#: Texts are compressed in pieces of this size. Within a long piece the compressor would learn from
#: the text itself and the dictionary would stop to matter.
PIECE_BYTES = 2048
DICTIONARY_BYTES = 112 << 10
LEVEL = 3
#: Bounds of the training sample: labelled texts of each class for the dictionaries and for the
#: curve, and the pieces taken from a text; a text with more gives pieces from all over it. Scoring has no such bounds.
DICTIONARY_TEXTS = 1200
CALIBRATION_TEXTS = 2000
SAMPLE_PIECES = 8


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _sampled(text: Column) -> Column:
    """The text, or ``SAMPLE_PIECES`` pieces at equal distances from a longer one."""
    length = F.length(text)
    spread = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PIECES - 1)), lambda i: F.substring(
        text, F.floor(i * (length - PIECE_BYTES) / (SAMPLE_PIECES - 1)).cast("int") + 1, F.lit(PIECE_BYTES)))
    return F.when(length <= SAMPLE_PIECES * PIECE_BYTES, text).otherwise(F.array_join(spread, ""))


def _dictionary(texts: list[str]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=200, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        # Too few samples to train on: the texts themselves serve as the dictionary.
        return b"".join(pieces)[-DICTIONARY_BYTES:]


class SizeDifference:
    """Computes, for a text, (size with the bad dictionary - size with the good one) per byte."""

    def __init__(self, good: bytes, bad: bytes):
        self._good, self._bad = self._compressor(good), self._compressor(bad)

    @staticmethod
    def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                        write_checksum=False, write_dict_id=False)

    def __call__(self, text: str | None) -> float:
        pieces = _pieces(text or "")
        good = sum(len(self._good.compress(p)) for p in pieces)
        bad = sum(len(self._bad.compress(p)) for p in pieces)
        return (bad - good) / (sum(map(len, pieces)) + 16)


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries and the curve ``1 / (1 + exp(-(slope * difference + intercept)))``."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value by Newton's method. Both classes get equal total weight, so
    the score reads as a probability for a text drawn evenly from good and bad ones."""
    x = np.c_[values * 10, np.ones(len(values))]
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    b = np.zeros(2)
    ridge = 1e-3 * np.eye(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        gradient = x.T @ (weight * (labels - p)) - ridge @ b
        b += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, gradient)
    return float(b[0] * 10), float(b[1])


def fit_compression_model(documents: DataFrame, labels: DataFrame, label: str = "quality",
                          id_col: str = "doc_id", text_col: str = "text") -> CompressionModel | None:
    """Fit the model on a bounded sample of labelled documents (see the constants above).

    ``labels`` holds ``id_col`` and ``label`` (1 good, 0 bad); rows with a NULL in either, and texts
    that are NULL or empty, are not learned from. Returns None when a class has no text at all.
    """
    per_class = DICTIONARY_TEXTS + CALIBRATION_TEXTS
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label")).filter(
        F.col("_id").isNotNull())
    order = F.xxhash64(F.col("_id"), F.lit(17))
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("_label") == value).orderBy(order, "_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    # At most 2 * per_class ids, so this side is always small enough to broadcast.
    rows = (documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).filter("_text != ''")
            .join(F.broadcast(chosen), "_id").select("_id", _sampled(F.col("_text")).alias("_text"), "_label", order.alias("_order")).collect())
    rows.sort(key=lambda r: (r["_order"], r["_id"], r["_text"]))
    texts = {v: [r["_text"] for r in rows if r["_label"] == v] for v in (0, 1)}
    if not texts[0] or not texts[1]:
        return None
    # A small sample is shared out in the same proportion as a full one.
    cut = {v: max(1, len(t) * DICTIONARY_TEXTS // per_class) for v, t in texts.items()}
    good, bad = (_dictionary(texts[v][:cut[v]]) for v in (1, 0))
    difference = SizeDifference(good, bad)
    held = [(difference(t), v) for v in (0, 1) for t in (texts[v][cut[v]:] or texts[v])]
    slope, intercept = _fit_curve(np.array([d for d, _ in held]), np.array([v for _, v in held]))
    return CompressionModel(good, bad, slope, intercept)


def compression_score(text: Column, model: CompressionModel | None) -> Column:
    """Score from 0 to 1 of each whole text; higher means more like the good texts.

    NULL counts as an empty text. Without a model (nothing to learn from) every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        difference = SizeDifference(model.good, model.bad)
        for batch in batches:
            values = np.array([difference(t.as_py()) for t in batch], dtype=float)
            yield pa.array(1 / (1 + np.exp(-np.clip(model.slope * values + model.intercept, -30, 30))))

    return score(text)


def fit_quality_model(spark: SparkSession, tables_dir: str) -> CompressionModel | None:
    """The model for ``labels.quality``, learned without the held-out documents."""
    labels = read_table(spark, tables_dir, "labels")
    return fit_compression_model(read_documents(spark, tables_dir), labels.filter(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted`` (1 from ``threshold`` on)."""
    model = fit_quality_model(spark, tables_dir)
    scored = read_documents(spark, tables_dir).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), compression_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
