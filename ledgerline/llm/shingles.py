"""Hashed word shingles of whole Arrow batches, computed with array arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_U = np.uint64
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
# Weights of the words of a shingle: powers of an odd number, modulo 2**64.
_WORD_WEIGHTS = [_U(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in range(SHINGLE_WORDS)]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _byte_values() -> np.ndarray:
    """A random value per byte; 0 for white space, and equal ones for A-Z and a-z."""
    values = mix(np.arange(1, 257, dtype=_U))
    values[65:91] = values[97:123]
    values[[32, *range(9, 14)]] = 0
    return values


class Shingler:
    """Finds the distinct shingles of texts: five words in a row, with A-Z read as a-z.

    A text with fewer words has one shingle, its whole sequence of words; a text without words has none.
    Shingles are known by a 64-bit hash.
    """

    def __init__(self) -> None:
        self._values = _byte_values()
        self._powers = self._inverses = np.ones(1, _U)

    def _grow(self, size: int) -> None:
        if size > len(self._powers):
            size = max(size, 1 << 16)
            inverse = pow(_BASE, -1, 1 << 64)
            self._powers = np.cumprod(np.concatenate([[_U(1)], np.full(size, _U(_BASE))]))
            self._inverses = np.cumprod(np.concatenate([[_U(1)], np.full(size, _U(inverse))]))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Sorted distinct shingle hashes of each text of a slice; a NULL text has none."""
        texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        bounds = ends - ends[0]
        if not len(data):
            return [np.empty(0, _U)] * len(texts)
        self._grow(len(data) + 1)
        values = self._values[data]
        in_word = values != 0
        starts_word = in_word.copy()
        starts_word[1:] &= ~in_word[:-1]
        firsts = bounds[:-1][bounds[:-1] < len(data)]
        starts_word[firsts] = in_word[firsts]
        starts = np.flatnonzero(starts_word)
        if not len(starts):
            return [np.empty(0, _U)] * len(texts)
        # A word's hash is the polynomial over its bytes: a difference of running sums, shifted to power 0.
        values *= self._powers[:len(values)]
        sums = np.concatenate([[_U(0)], np.cumsum(values, dtype=_U)])
        words = mix((sums[np.append(starts[1:], len(data))] - sums[starts]) * self._inverses[starts])

        first_word = np.searchsorted(starts, bounds)  # of each text, and one past the last
        counts = np.diff(first_word)
        last_word = np.repeat(first_word[1:], counts)
        at = np.arange(len(words))
        shingles = np.zeros(len(words), _U)
        for k, weight in enumerate(_WORD_WEIGHTS):
            inside = at + k < last_word
            shingles[inside] += words[at[inside] + k] * weight
        shingles = mix(shingles)
        n = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
        return [np.unique(shingles[f:f + k]) for f, k in zip(first_word.tolist(), n.tolist())]
