"""Vectors as short codes: each part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are improved in rounds of k-means over whole numbers, so every result is exact. A part's
nearest entries rarely change between rounds. Each part therefore keeps its closest entries in order, with
lower bounds of its distance to each, and one bound for all others. When entries move, bounds
shrink by how far they moved; distances are computed anew only where the bounds leave a doubt. How many
entries are kept is adapted after each round to how many were needed.

Defined cases: vectors that are null or hold null or non-finite components are left out; those whose
length differs from that of the first vector (by key) get no code and no error; components must
lie within :data:`WIDEST`; repeated rows are coded each on their own; with fewer vectors than entries
the codebooks are smaller; an empty table gives no rows and empty codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.session import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Largest component. Squared distances then stay whole numbers that doubles hold exactly.
WIDEST = 2.0**14
#: Closest entries that a part keeps at first, and at least.
KEPT, LEAST_KEPT = 8, 2
#: Share of parts that may need more entries than are kept; they are compared with all.
BEYOND = 0.05
#: Bounds are lowered by this share, which is more than rounding can add to them.
MARGIN = 1e-6
#: Vectors handled at once.
ROWS = 8192

STATE = "fits boolean, whole binary, near binary, lower binary, needed binary, error long"


class Coded(NamedTuple):
    """``codes`` has the given columns, ``code`` (one byte for each part) and ``error``; see :func:`encode_vectors`."""

    codes: DataFrame
    codebooks: np.ndarray


class Near(NamedTuple):
    """For each part its closest entries, their distances' lower bounds in order and then that of all others."""

    entry: np.ndarray
    lower: np.ndarray
    needed: np.ndarray
    error: np.ndarray


def encode_vectors(
    vectors: DataFrame, keep: tuple[str, ...] = ("vec_id",), column: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> Coded:
    """Learn codebooks from all vectors and encode them.

    The codebooks start as the first ``entries`` vectors by ``keep[0]``. ``codebooks`` are whole numbers by part, entry and
    position within the part. ``error`` is the squared distance between a vector and its entries.
    """
    finite = lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    rows = vectors.where(F.col(column).isNotNull() & F.forall(column, finite))
    rows = rows.select(F.struct(*keep).alias("row"), F.col(column).cast("array<double>").alias("vector"))
    first = rows.orderBy(f"row.{keep[0]}", "vector").limit(entries).collect()
    length = len(first[0].vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = [r.vector for r in first if len(r.vector) == length]
    books = _whole(np.array(start, np.float64).reshape(-1, parts, length // parts)).transpose(1, 0, 2)

    width = kept = min(KEPT, books.shape[1])
    state = stored(_assigned(rows, books, None, width, kept), "codes")
    for _ in range(rounds):
        moved, needed = _improved(state, books, width)
        kept = min(width, max(LEAST_KEPT, needed))
        state = stored(_assigned(state, moved, np.sqrt(((moved - books) ** 2).sum(axis=2)), width, kept), "codes")
        books, width = moved, kept
    return Coded(state.select("row.*", F.substring("near", 1, parts).alias("code"), "error"), books)


def _whole(x: np.ndarray) -> np.ndarray:
    if x.size and np.abs(x).max() > WIDEST:
        raise ValueError(f"a component lies beyond {WIDEST}")
    return np.floor(x * SCALE)


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, width: int, kept: int) -> DataFrame:
    """``rows`` with the ``kept`` closest entries of ``books``.

    ``moved`` says how far each entry went since ``rows`` got the closest ``width`` the last time.
    ``near`` holds the nearest entry of each part first, then the second of each and so on.
    """
    parts, _, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            if moved is None:
                values, lengths = batch["vector"].flatten().to_numpy(), batch["vector"].value_lengths().to_numpy()
                fits = lengths == parts * size
                x = _whole(values[np.repeat(fits, lengths)])
            else:
                fits = batch["fits"].to_numpy(zero_copy_only=False)
                x = _read(batch, "whole", "<i4", -1).astype(np.float64)
                near = _read(batch, "near", np.uint8, (-1, width, parts))
                lower = _read(batch, "lower", "<f4", (-1, width + 1, parts)).astype(np.float64)
            x = x.reshape(-1, parts, size)
            found = []
            for part, book in enumerate(books):
                before = None if moved is None else _drifted(near[:, :, part], lower[:, :, part], moved[part], kept)
                found.append(_nearest(x[:, part], book, before, kept))
            entry, lower, needed, error = (np.stack(f, axis=-1) for f in zip(*found, strict=True))
            lower = np.nextafter(lower.astype("<f4"), np.float32(-np.inf))
            columns = [
                batch["row"], pa.array(fits), _binary(x.astype("<i4"), fits), _binary(entry.astype(np.uint8), fits),
                _binary(lower, fits), _binary(needed.astype(np.uint8), fits), _long(error.sum(axis=1), fits),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", *(c.split()[0] for c in STATE.split(", "))])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {STATE}")


def _drifted(near: np.ndarray, lower: np.ndarray, moved: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries and bounds after entries moved; only ``kept`` entries stay, the others join the last bound."""
    lower = np.concatenate([lower[:, :-1] - moved[near], lower[:, -1:] - moved.max()], axis=1) * (1 - MARGIN) - MARGIN
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
    return near[:, :kept], lower[:, : kept + 1]


def _nearest(x: np.ndarray, book: np.ndarray, before: tuple[np.ndarray, np.ndarray] | None, kept: int) -> Near:
    """The closest entries of ``book`` for each row of ``x``; of equally close ones the first is nearest."""
    n = len(x)
    if before is None:
        entry, lower = np.zeros((n, kept), np.int64), np.zeros((n, kept + 1))
        needed, error = np.full(n, len(book)), np.zeros(n)
        doubt = np.arange(n)
    else:
        entry, lower = before[0].astype(np.int64), before[1].copy()
        error = ((x - book[entry[:, 0]]) ** 2).sum(axis=1)
        needed = np.ones(n, np.int64)
        # The nearest entry of before stays where it is closer than any other can be.
        doubt = np.flatnonzero(np.sqrt(error) >= lower[:, 1])
        exact = ((x[doubt, None] - book[entry[doubt]]) ** 2).sum(axis=2)
        by_index = np.argsort(entry[doubt], axis=1)
        order = np.take_along_axis(by_index, np.argsort(np.take_along_axis(exact, by_index, 1), axis=1, kind="stable"), 1)
        exact = np.take_along_axis(exact, order, 1)
        needed[doubt] = (lower[doubt, :-1] <= np.sqrt(exact[:, :1])).sum(axis=1)
        entry[doubt], error[doubt] = np.take_along_axis(entry[doubt], order, 1), exact[:, 0]
        lower[doubt, :-1] = np.minimum(np.sqrt(exact), lower[doubt, -1:])
        doubt = doubt[np.sqrt(exact[:, 0]) >= lower[doubt, -1]]
        needed[doubt] = len(book)
    if len(doubt):
        x = x[doubt]
        square = (x**2).sum(axis=1)[:, None] - 2 * x @ book.T + (book**2).sum(axis=1)
        best = square.argmin(axis=1)
        error[doubt] = square[np.arange(len(x)), best]
        square[np.arange(len(x)), best] = -1
        closest = np.argpartition(square, min(kept, len(book) - 1), axis=1)[:, : kept + 1]
        distance = np.take_along_axis(square, closest, 1)
        order = np.argsort(distance, axis=1)
        closest, distance = np.take_along_axis(closest, order, 1), np.take_along_axis(distance, order, 1)
        distance[:, 0] = error[doubt]
        beyond = np.full((len(x), kept + 1 - distance.shape[1]), np.inf)  # where all entries are kept
        entry[doubt], lower[doubt] = closest[:, :kept], np.concatenate([np.sqrt(distance), beyond], axis=1)
    return Near(entry, lower, needed, error)


def _improved(state: DataFrame, books: np.ndarray, width: int) -> tuple[np.ndarray, int]:
    """Each entry moved to the mean of its parts, rounded down, and how many entries most parts needed."""
    parts, entries, size = books.shape
    names = [f"s{i}" for i in range(size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, needed = np.zeros((parts, entries, size + 1), np.int64), np.zeros(256, np.int64)
        for batch in batches:
            x = _read(batch, "whole", "<i4", (-1, parts, size))
            near = _read(batch, "near", np.uint8, (-1, width, parts))[:, 0]
            needed += np.bincount(_read(batch, "needed", np.uint8, -1), minlength=256)
            for part in range(parts):
                for i in range(size):
                    sums[part, :, i] += np.bincount(near[:, part], x[:, part, i], entries).astype(np.int64)
                sums[part, :, size] += np.bincount(near[:, part], minlength=entries)
        part, entry = np.nonzero(sums[:, :, size])
        used = np.flatnonzero(needed)
        columns = [np.append(part, np.full(len(used), -1)), np.append(entry, used)]
        rows = np.concatenate([sums[part, entry], np.pad(needed[used][:, None], ((0, 0), (size, 0)))])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, *rows.T)], ["part", "entry", *names, "n"])

    schema = ", ".join(f"{c} long" for c in ("part", "entry", *names, "n"))
    found = state.select("whole", "near", "needed").mapInArrow(run, schema)
    totals = found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in (*names, "n")]).collect()
    moved, needed = books.copy(), np.zeros(256, np.int64)
    for part, entry, *sums, n in totals:
        if part < 0:
            needed[entry] = n
        else:
            moved[part, entry] = [s // n for s in sums]
    enough = np.cumsum(needed[: entries]) >= (1 - BEYOND) * needed.sum()
    return moved, int(enough.argmax()) if enough.any() else entries


def _read(batch: pa.RecordBatch, name: str, kind: str | type, shape: int | tuple[int, ...]) -> np.ndarray:
    """The numbers in a column of binary values, of the rows that have some."""
    return np.frombuffer(b"".join(v for v in batch[name].to_pylist() if v is not None), kind).reshape(shape)


def _binary(values: np.ndarray, fits: np.ndarray) -> pa.Array:
    """Each row's numbers as one binary value; null where the vector does not fit."""
    own = iter(np.ascontiguousarray(values))
    return pa.array([next(own).tobytes() if fit else None for fit in fits.tolist()], pa.binary())


def _long(values: np.ndarray, fits: np.ndarray) -> pa.Array:
    filled = np.zeros(len(fits), np.int64)
    filled[fits] = values
    return pa.array(filled, mask=~fits)
