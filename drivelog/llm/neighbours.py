"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random lines. On each line, sorted by value, a window around every
vector holds those near it. Two vectors of the least cosine meet in a window with a known
probability, so the number of lines on which they must meet follows from the recall wanted. Pairs
with that many collisions are verified with their exact cosine.

So that no task sees all vectors, collisions are counted within cells: vectors on the same side of
a few random planes. Several tables of cells bring every pair that counts together with the same
recall, and a pair is counted in the first table in which it shares a cell.

Defined cases: equal vectors count as one and are linked with each other; vectors that are null,
zero or hold null or non-finite components are linked with nothing; vectors of different lengths are
never linked; an empty table gives no rows; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.llm.components import connected_components
from drivelog.session import stored

LINES = 24
#: Chance that a pair of exactly the least cosine is missed by the cells, and again by the count.
MISSED = 1e-4
#: Vectors in a cell on average, and at most in one task.
CELL, MOST = 1024, 4096


def collisions_needed(cosine: float, width: float) -> int:
    """The largest count of window collisions that a pair of this cosine reaches with the recall wanted."""
    p = erf(width / sqrt(2) / sqrt(2 - 2 * cosine))
    missed = 0.0
    for k in range(LINES + 1):
        missed += comb(LINES, k) * p**k * (1 - p) ** (LINES - k)
        if missed > MISSED:
            return k
    return LINES


def tables_needed(cosine: float, planes: int) -> int:
    """Tables of cells in which a pair of this cosine meets with the recall wanted."""
    together = (1 - acos(cosine) / pi) ** planes
    return 1 if together >= 1 else ceil(log(MISSED) / log(1 - together))


def near_pairs(unit: np.ndarray, lines: np.ndarray, cosine: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each vector the earlier ones whose cosine with it is at least ``cosine``."""
    width = 1.5 * sqrt(2 - 2 * cosine)
    needed, hits = collisions_needed(cosine, width), np.zeros((len(unit), len(unit)), np.uint8)
    for value in (unit @ lines).T:
        order = np.argsort(value)
        ranked = value[order]
        first = np.searchsorted(ranked, value - width).tolist()
        last = np.searchsorted(ranked, value + width, side="right").tolist()
        for i, (a, b) in enumerate(zip(first, last, strict=True)):
            hits[i, order[a:b]] += 1
    for i in range(1, len(unit)):
        met = np.flatnonzero(hits[i, :i] >= needed)
        yield i, met[unit[met] @ unit[i] >= cosine]


def _cells(vectors: DataFrame, tables: int, planes: int, seed: int) -> DataFrame:
    """``vectors`` with ``cells``, the number of its cell in each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in np.unique(widths).tolist():
                alike = batch.filter(pa.array(widths == width))
                normal = np.random.default_rng(seed).normal(size=(width, tables * planes))
                flat = alike["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(alike), width)
                side = (flat @ normal > 0).reshape(len(alike), tables, planes)
                cells = (side * (1 << np.arange(planes))).sum(axis=2).astype(np.int32)
                ends = pa.array(np.arange(len(alike) + 1, dtype=np.int32) * tables)
                own = pa.ListArray.from_arrays(ends, pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([*alike.columns, own], [*alike.schema.names, "cells"])

    return vectors.mapInArrow(run, vectors.withColumn("cells", F.array(F.lit(0))).schema)


def _linked(tasks: DataFrame, cosine: float, seed: int) -> DataFrame:
    """Per task: the weight each vector is linked with (``n``), and links (``b``) that connect them."""
    kind = tasks.schema["vec_id"].dataType.simpleString()

    def run(_: tuple, table: pa.Table) -> pa.Table:
        ids, part = table["vec_id"].combine_chunks(), table["part"].to_numpy()
        t, across, width = (table[name][0].as_py() for name in ("table", "across", "width"))
        unit = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), width)
        cells = np.stack(table["cells"].to_numpy())
        weight = table["weight"].to_numpy()
        lines = np.random.default_rng(seed + 1).normal(size=(width, LINES))
        n, root, a, b = np.zeros(len(ids), np.int64), np.arange(len(ids)), [], []
        for i, near in near_pairs(unit, lines, cosine):
            near = near[~(cells[near, :t] == cells[i, :t]).any(axis=1)] if t else near
            near = near[part[near] != part[i]] if across else near
            n[i] += weight[near].sum()
            n[near] += weight[i]
            for r in np.unique(root[near]):
                if r != root[i]:
                    a.append(i)
                    b.append(near[np.argmax(root[near] == r)])
                    root[root == r] = root[i]
        own = np.flatnonzero(n)
        first = pa.concat_arrays([ids.take(pa.array(own)), ids.take(pa.array(a, pa.int64()))])
        second = pa.concat_arrays([pa.nulls(len(own), ids.type), ids.take(pa.array(b, pa.int64()))])
        return pa.table({"a": first, "b": second, "n": np.concatenate([n[own], np.zeros(len(a), np.int64)])})

    return tasks.groupBy("width", "table", "cell", "x", "y").applyInArrow(run, f"a {kind}, b {kind}, n long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, seed: int = 17) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (smallest reachable vector) and ``kept`` (is that one)."""
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    sized = vectors.select("vec_id", "embedding", size.alias("size"))
    usable = (F.col("size") > 0) & (F.col("size") < float("inf"))  # null and NaN sizes fail, too
    right = usable & ~F.isnan("size")
    unit = F.transform("embedding", lambda x: x.cast("double") / F.col("size"))
    own = sized.select("vec_id", F.when(right, unit).alias("embedding"))
    distinct = own.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight"), F.first(F.size("embedding")).alias("width")
    )
    distinct = stored(distinct, "vectors")
    planes = max(0, ceil(log2(max(1, distinct.count()) / CELL)))
    celled = _cells(distinct, tables_needed(cosine, planes), planes, seed)
    celled = celled.select("*", F.posexplode("cells").alias("table", "cell"))
    # A cell with too many vectors is split into parts, and every two parts meet in one task.
    parts = celled.groupBy("width", "table", "cell").agg(F.ceil(F.count(F.lit(1)) * 2 / MOST).alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    celled = celled.join(parts, ["width", "table", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    tasks = celled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tasks = tasks.withColumns({"x": F.least("part", "other"), "y": F.greatest("part", "other"), "across": F.col("part") != F.col("other")})
    tasks = tasks.drop("parts", "other")
    found = stored(_linked(tasks, cosine, seed), "links")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    by_vector = distinct.join(counts, distinct.vec_id == counts.node, "left").drop("node").join(groups, F.col("vec_id") == F.col("node"), "left")
    by_vector = by_vector.select(
        "embedding",
        (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    result = own.join(by_vector, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
