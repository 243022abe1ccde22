"""Groups of documents whose sets of word shingles nearly agree.

Equal sets count as one. Sets that may be similar are brought together by keys made of smallest
shingle hashes, and are then compared exactly, with two savings that follow from relations between
sets. Index lists are ordered by set size, so the parts whose sets are too small or too large are
skipped by position. And the overlaps of a set with all others are derived from those of the set
before it, a very similar one as a rule, by adding and taking away only the shingles that differ.

Two sets that reach the least similarity of 0.9 share a key with a probability of over
0.9999999, as do sets that reach 0.8 where that is asked for; everything after that is exact.

Defined cases: a null text or one without words has the empty set and is linked with nothing; with
fewer words than a shingle, the whole sequence is the only one; equal texts are always linked;
texts of any length are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.llm.components import connected_components
from drivelog.llm.text import mix, slices, words_of
from drivelog.session import stored

#: Keys of a set, and smallest hashes that make up one, by the least similarity in percent.
KEYS = {90: (16, 4), 80: (24, 3)}
#: Shingles compared in one task; larger groups are split.
GROUP_SHINGLES = 1_500_000
_SALTS = np.random.default_rng(11).integers(1, 2**63, max(a * b for a, b in KEYS.values()), dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the ``words``-word shingles of each text."""
    found = words_of(texts)
    hashed = np.zeros(max(0, len(found.hash) - words + 1), np.uint64)
    for i in range(words):
        hashed = mix(hashed + found.hash[i : i + len(hashed)] + np.uint64(i + 1))
    sets = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(hashed[a : b - words + 1]))
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for h in found.hash[a:b]:
                whole = mix(whole + h + np.uint64(0x5851F42D4C957F2D))
            sets.append(whole)
    return sets


def _keys(own: np.ndarray, keys: int, hashes: int) -> np.ndarray:
    """Keys that similar sets are likely to share: each joins the smallest values of some hash functions."""
    least = np.array([(own * (s | np.uint64(1)) ^ (own >> np.uint64(29)) * s).min() for s in _SALTS[: keys * hashes]])
    key = np.arange(1, keys + 1, dtype=np.uint64)
    for part in least.reshape(keys, hashes).T:
        key = mix(key + part)
    return key


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document the size of its set, a fingerprint of the set, and its keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    shape = KEYS[max(k for k in KEYS if k <= percent)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], words)
            sums = [(int(s.sum()), int(mix(s ^ np.uint64(77)).sum())) if len(s) else (0, 0) for s in sets]
            keys = [_keys(s, *shape).view(np.int64) if len(s) else None for s in sets]
            marks = pa.array([f"{a:x}-{b:x}-{len(s)}" for (a, b), s in zip(sums, sets, strict=True)])
            columns = [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), marks, pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "fingerprint", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, fingerprint string, keys array<long>"
    )


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is at least ``percent`` percent, without redundant ones."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    _, code = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(order)), size)
    lists = owner[np.argsort(code, kind="stable")]  # by shingle, then by position in the order of sizes
    ends = np.cumsum(np.bincount(code))
    starts = ends - np.bincount(code)
    own = np.split(code, np.cumsum(size)[:-1])
    root = np.arange(len(order))
    overlap, low, before = np.zeros(len(order), np.int64), 0, np.zeros(0, np.int64)
    links = []

    def lists_of(codes: np.ndarray) -> np.ndarray:
        parts = [lists[a:b] for a, b in zip(starts[codes].tolist(), ends[codes].tolist(), strict=True) if b - a > 1]
        where = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return np.bincount(where[where >= low], minlength=len(order))

    for x, codes in enumerate(own):
        low = int(np.searchsorted(size, -(-size[x] * percent // 100)))  # smaller sets are skipped from here on
        gone, new = np.setdiff1d(before, codes, True), np.setdiff1d(codes, before, True)
        if len(gone) + len(new) < len(codes):
            overlap += lists_of(new) - lists_of(gone)
        else:
            overlap = lists_of(codes)
        before = codes
        near = low + np.flatnonzero(100 * overlap[low:x] >= percent * (size[low:x] + size[x] - overlap[low:x]))
        for r in np.unique(root[near]):
            y = near[np.argmax(root[near] == r)]
            links.append((order[x], order[y]))
            root[root == r] = root[x]
    return links


def _links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among rows (``task``, ``doc_id``, ``text``) of the same task."""
    kind = members.schema["doc_id"].dataType.simpleString()

    def linked(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        ids, sets = table["doc_id"].combine_chunks(), []
        for batch in slices(iter(table.to_batches()), "text"):
            sets += shingle_sets(batch["text"], words)
        found = links_within(sets, percent)
        a, b = (pa.array([link[i] for link in found], pa.int64()) for i in (0, 1))
        return pa.RecordBatch.from_arrays([ids.take(a), ids.take(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            task = batch["task"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if held and b > a and held[-1]["task"][0].as_py() != task[a]:
                    yield linked(held)
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield linked(held)

    return members.repartition("task").sortWithinPartitions("task").mapInArrow(run, f"a {kind}, b {kind}")


def _tasks(groups: DataFrame, percent: int) -> DataFrame:
    """Which tasks compare each document of ``groups`` (``component``, ``doc_id``, ``n_shingles``).

    A group is one task. One with too many shingles is split by set size, so that only neighbouring
    sizes meet, and each size into parts, so that every two parts meet in one task.
    """
    by_group = groups.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    sized = groups.join(by_group, "component").withColumn("large", F.col("total") > GROUP_SHINGLES)
    small = sized.where("not large").select("doc_id", F.xxhash64("component").alias("task"))
    large = sized.where("large").withColumn("level", F.floor(F.log("n_shingles") / -F.log(F.lit((percent - 1) / 100))))
    levels = large.groupBy("component", "level").agg(F.ceil(F.sum("n_shingles") * 2 / GROUP_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    here = large.join(levels, ["component", "level"]).withColumn("part", part)
    next_parts = levels.select("component", (F.col("level") - 1).alias("level"), F.col("parts").alias("above"))
    before = levels.select("component", (F.col("level") + 1).alias("level"), F.col("parts").alias("below"))
    here = here.join(next_parts, ["component", "level"], "left").join(before, ["component", "level"], "left")
    count = lambda c: F.when(F.coalesce(c, F.lit(0)) > 0, F.sequence(F.lit(0), c - 1)).otherwise(F.array().cast("array<bigint>"))
    name = lambda level, a, other, b: F.xxhash64("component", level, a, other, b)
    met = F.concat(
        F.transform(count(F.col("parts")), lambda i: name(F.col("level"), F.least("part", i), F.col("level"), F.greatest("part", i))),
        F.transform(count(F.col("above")), lambda i: name(F.col("level"), F.col("part"), F.col("level") + 1, i)),
        F.transform(count(F.col("below")), lambda i: name(F.col("level") - 1, i, F.col("level"), F.col("part"))),
    )
    return small.union(here.select("doc_id", F.explode(met)))


def similar_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document reachable by links.

    Two documents are linked when their shingle sets share at least ``percent`` percent of their
    union; ``percent`` is 80 at least. Rows with a null ``doc_id`` are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    signed = stored(_signatures(docs, words, percent), "signatures")
    own = F.when(F.col("n_shingles") > 0, F.col("fingerprint"))
    sets = signed.where("n_shingles > 0").groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    sets = stored(sets, "sets")
    keyed = sets.select("doc_id", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    groups = connected_components(keyed.join(first, "key").select(F.col("doc_id").alias("a"), "b"))
    groups = groups.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node").withColumnRenamed("node", "doc_id")
    members = _tasks(stored(groups, "groups"), percent).join(docs.select("doc_id", "text"), "doc_id")
    linked = connected_components(_links(members.select("task", "doc_id", "text"), words, percent))
    by_set = sets.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return signed.withColumn("own", own).join(by_set.withColumnRenamed("fingerprint", "own"), "own", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
