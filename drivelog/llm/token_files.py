"""Token ids of documents in files that store a grammar for each shard.

Texts are encoded in the order of their keys and cut into shards of whole documents. In a shard
the most frequent pairs of neighbouring ids are replaced by new symbols, again and again (Re-Pair),
so that repeated passages shrink to a few symbols. A shard keeps its rules and how many ids each
rule stands for; with these, any stretch of ids is decoded without the rest of the shard.

Files are Parquet with one row for each shard, so a reader fetches single shards by key. Defined
cases: a null or empty text is its end id alone; a text longer than a shard has a shard of its own;
rows with a null key come first; rows of equal keys stand next to each other; an empty table gives
no shards; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelog.llm.packing import word_encoder
from drivelog.llm.text import EXACT, buffer_of, gathered, hashed, slices

#: Ids of a shard, unless one document alone has more.
SHARD_IDS = 1 << 21
#: A pair gets a rule if it occurs so often at least.
LEAST_COUNT = 8
#: A shard is done when a pass over it removes less than this share of its symbols.
LEAST_GAIN = 0.01
#: Each pass takes pairs down to this fraction of the greatest count.
STEP = 8
#: Pairs are counted in two to this power of slots.
SLOT_BITS = 18
#: Distinct words whose ids a worker remembers, as a power of two.
WORD_BITS = 20

#: Documents handed back at once.
DOCUMENTS = 2000

SHARDS = "part int, before long, ids long, ends array<long>, terminals int, rules binary, sizes binary, symbols binary"


class WordEncoder:
    """Token ids of whole columns of text, for byte-level tokenizers that never join words over a space.

    Texts are cut before every single space that stands between other characters. Each distinct
    piece is encoded once and its ids are then copied to wherever it occurs.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.terminals = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.words = word_encoder(path)
        self.clear()

    def clear(self) -> None:
        self.key = np.zeros(1 << WORD_BITS, np.uint64)
        self.start = np.zeros(1 << WORD_BITS, np.int64)
        self.size = np.zeros(1 << WORD_BITS, np.int64)
        self.ids, self.used = np.zeros(1 << WORD_BITS, np.uint32), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and how many each has."""
        data, offsets = buffer_of(texts)
        begin, end = piece_spans(data, offsets)
        hashes = hashed(data, EXACT).span(begin, end)
        if self.used > 8 << WORD_BITS:
            self.clear()
        slot = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        new = np.flatnonzero(self.key[slot] != hashes)
        start, size = self.start[slot], self.size[slot]
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[first]
            start_new, size_new = self.learn(data, begin[at], end[at])
            start[new], size[new] = start_new[which], size_new[which]
            self.key[slot[at]], self.start[slot[at]], self.size[slot[at]] = hashes[at], start_new, size_new
        total = np.concatenate(([0], np.cumsum(size)))
        return gathered(self.ids, start, size), np.diff(total[np.searchsorted(begin, offsets)])

    def learn(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces and remember their ids; where each piece's ids start and how many there are."""
        raw = gathered(data, begin, end - begin).tobytes()
        ends = np.cumsum(end - begin).tolist()
        pieces = [raw[a:b].decode() for a, b in zip([0, *ends], ends, strict=False)]
        plain = [p for p in pieces if p[:1] == " " and not p[-1].isspace() and "<|" not in p]
        found = dict(self.words(plain)) if plain else {}
        rest = [p for p in pieces if p not in found]
        coded = self.tokenizer.encode_batch(rest, add_special_tokens=False)
        found.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(rest, coded, strict=True))
        ids = [found[p] for p in pieces]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        new = np.frombuffer(b"".join(ids), "<u4")
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(new)), np.uint32)])
        self.ids[self.used : self.used + len(new)] = new
        self.used += len(new)
        return self.used - len(new) + np.cumsum(size) - size, size


_WHITE = np.zeros(256, bool)
_WHITE[[*range(9, 14), *range(28, 33)]] = True
#: First bytes of the characters among which there is more white space.
_MAY_BE_WHITE = np.zeros(256, bool)
_MAY_BE_WHITE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the pieces of texts: a cut is before each space with no white space beside it."""
    cut = np.zeros(len(data) + 1, bool)
    at = np.flatnonzero(data == 32)
    at = at[(at > 2) & (at < len(data) - 1)]
    before = _WHITE[data[at - 1]] | _MAY_BE_WHITE[data[at - 2]] | _MAY_BE_WHITE[data[at - 3]]
    cut[at[~(before | _WHITE[data[at + 1]] | _MAY_BE_WHITE[data[at + 1]])]] = True
    cut[offsets] = True
    cut = np.flatnonzero(cut)
    return cut[:-1], cut[1:]


class Grammar(NamedTuple):
    """Symbols from ``terminals`` on stand for the pair in their row of ``rules``, ``sizes`` ids in all."""

    terminals: int
    rules: np.ndarray
    sizes: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, terminals: int, apart: int) -> Grammar:
    """Replace frequent pairs of neighbouring ids by new symbols until that gains little.

    ``terminals`` is above all ids. The id ``apart`` joins no pair, so that no symbol runs over it.
    Each pass takes pairs of at least half the greatest count, or fewer once few are left. Within
    a pass no symbol is the first of one pair and the second of another, so that occurrences of
    the pairs never overlap.
    """
    symbols, rules, sizes = ids.astype(np.uint32), np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    factors, goal = np.random.default_rng(0), len(ids)
    while len(symbols) > 1 and goal >= LEAST_COUNT:
        slot = symbols * np.uint32(factors.integers(1 << 31) * 2 + 1)
        slot = (slot[:-1] + (slot[1:] ^ (slot[1:] >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - SLOT_BITS)
        count = np.bincount(slot, minlength=1 << SLOT_BITS)
        goal = min(goal, int(count.max())) // STEP
        least = max(goal, LEAST_COUNT)
        at = np.flatnonzero((count >= least)[slot])
        left, right, slot = symbols[at], symbols[at + 1], slot[at]
        pair = (left.astype(np.uint64) << np.uint64(32)) | right
        held = np.zeros(1 << SLOT_BITS, np.uint64)
        held[slot] = pair  # of pairs that share a slot one is counted; the next pass deals out the slots anew
        fit = (held[slot] == pair) & (left != apart) & (right != apart)
        twins = np.flatnonzero(fit & (left == right))
        fit[twins[_odd_in_run(at[twins])]] = False
        at, slot = at[fit], slot[fit]
        count = np.bincount(slot, minlength=1 << SLOT_BITS)
        frequent = np.flatnonzero(count >= least)
        frequent = frequent[np.argsort(-count[frequent], kind="stable")]
        chosen = frequent[_without_overlap(held[frequent])]
        symbol = np.zeros(1 << SLOT_BITS, np.uint32)
        symbol[chosen] = terminals + len(rules) + np.arange(len(chosen), dtype=np.uint32)
        new = symbol[slot]
        at, new = at[new > 0], new[new > 0]
        made = np.stack([held[chosen] >> np.uint64(32), held[chosen] & np.uint64(2**32 - 1)], axis=1).astype(np.int64)
        known = np.concatenate([sizes, [1]])  # an id stands for itself
        sizes = np.concatenate([sizes, known[np.where(made < terminals, -1, made - terminals)].sum(axis=1)])
        rules = np.concatenate([rules, made.astype(np.uint32)])
        symbols[at] = new
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols = symbols[stay]
        if goal < LEAST_COUNT and len(at) > LEAST_GAIN * len(symbols):
            goal = LEAST_COUNT
    return Grammar(terminals, rules, sizes, symbols)


def _odd_in_run(at: np.ndarray) -> np.ndarray:
    """Whether each position is the second, fourth and so on of its run of neighbours."""
    first = np.concatenate(([True], np.diff(at) != 1))[: len(at)]
    return (at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 1


def _without_overlap(pairs: np.ndarray) -> list[int]:
    """Indexes of pairs, taken in order, in which no symbol stands both first and second."""
    side, chosen = {}, []
    for i, pair in enumerate(pairs.tolist()):
        left, right = pair >> 32, pair & 0xFFFFFFFF
        if left == right:
            if left not in side:
                side[left] = "both"
                chosen.append(i)
        elif side.get(left, "left") == "left" and side.get(right, "right") == "right":
            side[left], side[right] = "left", "right"
            chosen.append(i)
    return chosen


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` (excluded); only the symbols that cover them are opened."""
    symbols, first = grammar.symbols, 0
    if start or stop is not None:
        size = np.ones(len(symbols), np.int64)
        rule = symbols >= grammar.terminals
        size[rule] = grammar.sizes[symbols[rule] - grammar.terminals]
        ends = np.cumsum(size)
        stop = int(ends[-1]) if stop is None else stop
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        symbols, first = symbols[a:b], int(ends[a - 1]) if a else 0
    while len(at := np.flatnonzero(symbols >= grammar.terminals)):
        pair = grammar.rules[symbols[at] - grammar.terminals]
        times = np.ones(len(symbols), np.int8)
        times[at] = 2
        symbols = np.repeat(symbols, times)
        at += np.arange(len(at))
        symbols[at], symbols[at + 1] = pair[:, 0], pair[:, 1]
    return symbols[start - first : None if stop is None else stop - first]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id") -> None:
    """Write the token ids of ``text``, each followed by ``end_id``, in ascending order of ``key``.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read. The files
    keep the key of each document under ``keys`` and where its ids end in the shard under ``ends``.
    """
    docs = docs.select(F.col(key).alias("key"), "text").repartitionByRange("key").sortWithinPartitions("key")
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for keys, ends, ids in _shards(batches, encoder, end_id):
            grammar = compress(ids, encoder.terminals, end_id)
            parts = (grammar.rules.astype("<u4"), grammar.sizes.astype("<i8"), grammar.symbols.astype("<u4"))
            row = [part, before, len(ids), ends.tolist(), encoder.terminals, *(p.tobytes() for p in parts)]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            columns += [pa.array([value], t) for value, t in zip(row, kinds, strict=True)]
            before += len(ids)
            yield pa.RecordBatch.from_arrays(columns, ["keys", *(c.split()[0] for c in SHARDS.split(", "))])

    docs.mapInArrow(run, f"keys array<{kind}>, {SHARDS}").write.option("compression", "zstd").parquet(path)


def _shards(
    batches: Iterator[pa.RecordBatch], encoder: WordEncoder, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, ends and ids of shard after shard."""
    keys, sizes, parts, held = [], [], [], 0

    def shard() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        return pa.concat_arrays(keys), np.cumsum(np.concatenate(sizes)), np.concatenate(parts)

    for batch in slices(batches, "text"):
        ids, size = encoder.encode(batch["text"])
        ids, size = np.insert(ids, np.cumsum(size), end_id), size + 1
        if held and held + len(ids) > SHARD_IDS:
            yield shard()
            keys, sizes, parts, held = [], [], [], 0
        keys.append(batch["key"])
        sizes.append(size)
        parts.append(ids)
        held += len(ids)
    if keys:
        yield shard()


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so that later tasks know the words of earlier ones."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row for each document: ``key``, the ids before it in all files, ``n_tokens``, and its ``ids``.

    ``ids`` holds little-endian 32-bit numbers, the end id included.
    """
    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("ids").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("_earlier"))
    # One row for each task that wrote files, so the broadcast does not grow with the documents of a task.
    placed = files.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("_earlier"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                keys, ends = batch["keys"][i].values, batch["ends"][i].values.to_numpy()
                before, starts = batch["before"][i].as_py(), np.concatenate(([0], ends[:-1]))
                grammar = grammar_of({name: batch[name][i].as_py() for name in ("terminals", "rules", "sizes", "symbols")})
                ids = expand(grammar).astype("<u4")
                for a in range(0, len(ends), DOCUMENTS):
                    b = min(a + DOCUMENTS, len(ends))
                    held = pa.py_buffer(ids[starts[a] : ends[b - 1]].tobytes())
                    bounds = (np.concatenate((starts[a:b], ends[b - 1 : b])) - starts[a]) * 4
                    binary = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(bounds.astype(np.int64)), held])
                    columns = [keys[a:b], pa.array(starts[a:b] + before), pa.array((ends - starts)[a:b]), binary.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, [key, "start", "n_tokens", "ids"])

    columns = "keys", "ends", "before", "terminals", "rules", "sizes", "symbols"
    return placed.select(*columns).mapInArrow(run, f"`{key}` {kind}, start long, n_tokens long, ids binary")


def grammar_of(row: dict) -> Grammar:
    """The grammar that a shard's row holds, for decoding parts of it with :func:`expand`."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    return Grammar(row["terminals"], rules, np.frombuffer(row["sizes"], "<i8"), np.frombuffer(row["symbols"], "<u4"))
