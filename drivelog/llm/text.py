"""Words and their hashes for whole Arrow columns of text at once.

Numpy works on the column's own UTF-8 buffer, so a batch costs a few passes over its bytes and no
Python object per word. A-Z count as a-z; white space is the space and the bytes 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; one longer text is handled on its own.
SLICE_BYTES = 2_000_000

_rng = np.random.default_rng(20_240_607)
#: Hash values of bytes, telling A-Z from a-z or not.
EXACT = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE = EXACT.copy()
_VALUE[65:91] = _VALUE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of a column: byte span, hash, and for each text the index of its first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers_of(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers_of(_BASE), powers_of(_BASE_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts in them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Hashed(NamedTuple):
    """Prefix sums from which the hash of any byte span follows."""

    total: np.ndarray
    inverse: np.ndarray

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])


def hashed(data: np.ndarray, value: np.ndarray = _VALUE) -> Hashed:
    return hashed_values(value[data])


def hashed_values(values: np.ndarray) -> Hashed:
    """The same for a sequence of 64-bit values, such as the hashes of words."""
    size = 1 << max(16, int(len(values)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return Hashed(total, inverse)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word runs from one text into the next."""
    letter = ~_IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = letter
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = letter
    after[offsets] = False
    return np.flatnonzero(letter & ~before[:-1]), np.flatnonzero(letter & ~after[1:]) + 1


def words_of(texts: pa.Array) -> Words:
    data, offsets = buffer_of(texts)
    start, end = word_spans(data, offsets)
    return Words(data, start, end, hashed(data).span(start, end), np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def gathered(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``start`` and hold ``size`` each, one after the other."""
    shift = start - (np.cumsum(size) - size)
    return values[np.repeat(shift, size) + np.arange(int(size.sum()))]


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one for each word) by text."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
