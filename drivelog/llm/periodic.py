"""Stretches of a text in which the same words come again and again, and the text without them.

A run is a stretch of words with a smallest period q (words q apart are equal) that no neighbouring
word extends, at least twice q and :data:`LEAST_LENGTH` words long. Suffixes of the text are united
into classes in the order of how many words they share, most first (Kruskal's order over the suffix
array's common prefixes). A class keeps its positions in order; two positions that become
neighbours in it, no further apart than the words they share, lie in a run of that period.

Defined cases: null, empty and blank texts have no runs; a text longer than a slice is handled on
its own; repeated rows each get their own result; an empty table gives no rows; columns other than
the key and ``text`` are left out.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.llm.text import EXACT, Hashed, buffer_of, gathered, hashed, hashed_values, slices, word_spans

#: Words of a run at least.
LEAST_LENGTH = 12

RUNS = "array<struct<start: long, length: long, period: long>>"


def periodic_runs(docs: DataFrame, key: str = "doc_id", least: int = LEAST_LENGTH) -> DataFrame:
    """One row for each row of ``docs``: ``key``, its ``runs`` and its ``text`` with each run said once.

    Runs are ordered by their first word (counted from 0), then by period. Words are what white
    space parts; ``text`` joins those that are left by single spaces and drops a word if any run
    contains it after that run's first period.
    """
    docs = docs.select(F.col(key).alias("key"), "text")
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["key"], *collapse(batch["text"], least)], [key, "runs", "text"])

    return docs.mapInArrow(run, f"`{key}` {kind}, runs {RUNS}, text string")


def collapse(texts: pa.Array, least: int = LEAST_LENGTH) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text with its runs said once."""
    data, offsets = buffer_of(texts)
    begin, end = word_spans(data, offsets)
    first = np.searchsorted(begin, offsets)
    start, length, period = find_runs(hashed(data, EXACT).span(begin, end), first, least)
    covered = np.zeros(len(begin) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    kept = np.flatnonzero(np.cumsum(covered)[:-1] == 0)

    text = np.searchsorted(first, start, "right") - 1  # the last text that starts there: those before it are empty
    counts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(texts)))))
    fields = [pa.array(c) for c in (start - first[text], length, period)]
    runs = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))

    size = end[kept] - begin[kept] + 1
    joined = gathered(np.append(data, np.uint8(32)), begin[kept], size)
    stops = np.cumsum(size)
    joined[stops - 1] = 32
    upto = np.concatenate(([0], stops))[np.searchsorted(kept, first)]  # where each text's words end, a space too many
    filled = np.diff(upto) > 0
    joined = np.delete(joined, upto[1:][filled] - 1)
    bounds = upto - np.concatenate(([0], np.cumsum(filled)))
    return runs, pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)]).cast(pa.string())


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run in texts of hashed ``words``, by first word and period.

    ``first`` holds the index of each text's first word and, last, the number of words. A run of
    period q repeats all but its last q words q further on, which is half of ``least`` at least. So
    only suffixes that share so many words with another one of their text are looked at.
    """
    shared = -(-least // 2)
    hashes = hashed_values(words)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stop = first[1:][text]
    suffixes = _repeated(hashes, text, stop, shared)
    order = _sorted_suffixes(words, suffixes, text, stop, shared)
    a, b = order[:-1], order[1:]
    near = text[a] == text[b]
    a, b = a[near], b[near]
    common = _common(hashes, a, b, stop[a] - np.maximum(a, b), 1)
    near = common >= shared
    i, j = _seeds(a[near], b[near], common[near])
    common = _common(hashes, i, j, stop[i] - j, 1)
    before = _common(hashes, i, j, i - first[text[i]], -1)
    start, length, period = i - before, before + j - i + common, j - i
    found = np.unique(np.stack([start, period, length], axis=1)[length >= least], axis=0)
    return found[:, 0], found[:, 2], found[:, 1]


def _repeated(hashes: Hashed, text: np.ndarray, stop: np.ndarray, shared: int) -> np.ndarray:
    """Positions whose next ``shared`` words occur elsewhere in their text too."""
    at = np.flatnonzero(np.arange(len(text)) + shared <= stop)
    window = hashes.span(at, at + shared) + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(window)
    same = np.diff(window[order]) == 0
    return np.sort(at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]) if len(at) else at


def _sorted_suffixes(
    words: np.ndarray, suffixes: np.ndarray, text: np.ndarray, stop: np.ndarray, shared: int
) -> np.ndarray:
    """``suffixes`` in the order of their words, text by text.

    Ranks by the first words are doubled until all differ. A suffix whose rank is shared needs the
    rank of the one so many words later; those are ranked along.
    """
    after = suffixes + shared
    ranked = np.union1d(suffixes, after[after < stop[suffixes]])
    padded = np.append(words, np.zeros(shared, np.uint64))
    inside = [np.where(ranked + k < stop[ranked], padded[ranked + k], 0) for k in range(shared)]
    columns = [text[ranked], *inside]
    order = np.lexsort(columns[::-1])
    differs = np.zeros(len(order), bool)
    for column in columns:
        differs[1:] |= np.diff(column[order]) != 0
    rank = np.full(len(words) + 1, -1, np.int64)
    rank[ranked[order]] = _ranks(differs)
    length = shared
    while True:
        # Positions in order of rank; only those that share a rank are sorted further.
        at = ranked[order]
        equal = np.diff(rank[at]) == 0
        open_ = np.flatnonzero(np.concatenate((equal, [False])) | np.concatenate(([False], equal)))
        if not len(open_):
            return at[np.isin(at, suffixes, assume_unique=True)]
        tied = at[open_]
        later = np.where(tied + length < stop[tied], rank[np.minimum(tied + length, len(words))], -1)
        key = rank[tied] * (len(words) + 2) + later + 1
        inner = np.argsort(key, kind="stable")
        order[open_] = order[open_[inner]]
        key = key[inner]
        fresh = np.concatenate(([True], np.diff(key) != 0))
        # The new rank of a tied position is its place among all, that of the first of its equals.
        place = np.maximum.accumulate(np.where(fresh, open_, 0))
        rank[ranked[order[open_]]] = place
        length *= 2


def _ranks(differs: np.ndarray) -> np.ndarray:
    """For sorted rows, the place of the first row that equals each."""
    return np.maximum.accumulate(np.where(differs, np.arange(len(differs)), 0))


def _common(hashes: Hashed, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words, ``limit`` at most, are equal from ``a`` and ``b`` on, or before them if ``step`` is -1."""
    low, high = np.zeros(len(a), np.int64), limit.astype(np.int64)
    while (low < high).any():
        middle = (low + high + 1) // 2
        if step > 0:
            same = hashes.span(a, a + middle) == hashes.span(b, b + middle)
        else:
            same = hashes.span(a - middle, a) == hashes.span(b - middle, b)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _seeds(a: np.ndarray, b: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that become neighbours in a class, no further apart than the words they share."""
    order = np.argsort(-common, kind="stable")
    classes: dict[int, list[int]] = {}
    found = []
    for x, y, level in zip(a[order].tolist(), b[order].tolist(), common[order].tolist(), strict=True):
        large, small = classes.get(x) or [x], classes.get(y) or [y]
        if len(large) < len(small):
            large, small = small, large
        for new in small:
            large.insert(bisect(large, new), new)
            classes[new] = large
        classes[x] = classes[y] = large
        for new in small:
            k = bisect(large, new)  # the place after it
            if k > 1 and new - large[k - 2] <= level:
                found.append((large[k - 2], new))
            if k < len(large) and large[k] - new <= level:
                found.append((new, large[k]))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]
