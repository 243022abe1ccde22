"""Harmonic packing of tokenised documents into training sequences.

Lengths fall into reciprocal classes: a piece of class k is at most 1/k of a sequence, and each
sequence of the class takes exactly k pieces. A document is cut so that its pieces nearly fill
their class. Every task fills its own sequences from its own documents, so nothing is shuffled and
no task waits for another; what is left in a task's open sequences is laid end to end, which
leaves at most one partly filled sequence for each task.

Defined cases: a null or empty text is one closing token; very long texts make many whole
sequences; equal texts are packed each on its own; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.llm.text import slices

CAPACITY = 1024
TOKEN_BYTES = 4
#: Tokens of a sequence that a class may leave empty before a piece is cut to fit better.
SLACK = 8
#: Pieces are not cut below this length.
SHORTEST = 32
#: Distinct words whose ids a worker remembers.
REMEMBERED = 400_000

#: How byte-level encoding splits text before merging: contractions, letters, numbers, other signs, white space.
WORD_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers.

    Byte-level pair encoding never joins a word with what stands before a single space, so texts
    are encoded word by word and the ids of words seen before are reused.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.words = word_encoder(path)

    @staticmethod
    def units(text: str) -> list[str]:
        parts = text.split(" ") if not re.search(r" \s|\s ", text) else re.split(r"(?<!\s) (?!\s)", text)
        return [parts[0], *[" " + p for p in parts[1:]]]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.units(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*split) - self.known.keys()
        plain = [w for w in new if w[:1] == " " and not w[-1].isspace() and "<|" not in w]
        rest = list(new.difference(plain))
        found = self.tokenizer.encode_batch(rest, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, found, strict=True))
        if plain:
            self.known.update(self.words(plain))
        return [b"".join(map(self.known.__getitem__, units)) for units in split]


def word_encoder(path: str) -> Callable[[list[str]], Iterator[tuple[str, bytes]]]:
    """The same merges in a faster encoder, for words that start with their space.

    The file writes bytes that are not printable as the characters from 256 on, in byte order.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(Path(path).read_text())["model"]["vocab"]
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if "<|" not in token}
    encoding = tiktoken.Encoding("words", pat_str=WORD_PIECES, mergeable_ranks=ranks, special_tokens={})
    width = np.zeros(max(ranks.values()) + 1, np.int64)
    width[list(ranks.values())] = [len(token) for token in ranks]

    def encode(words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode all words as one text; where each ends follows from the bytes of its tokens."""
        ids = np.array(encoding.encode_ordinary("".join(words)), "<u4")
        ends = np.searchsorted(np.cumsum(width[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * TOKEN_BYTES).tolist(), strict=True):
            yield word, raw[start:end]
            start = end

    return encode


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Piece lengths of a document of ``length`` tokens, each with the number that fills a sequence."""
    pieces = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        fit = capacity // rest
        if rest <= SHORTEST or capacity - fit * rest <= SLACK:
            return [*pieces, (rest, fit)]
        size = capacity // (fit + 1)
        pieces.append((size, fit + 1))
        rest -= size
    return pieces


class Packer:
    """Open sequences of one task by class; a piece is (key, start, ids, doc_tokens)."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.next, self.capacity = first_sequence, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, total in pieces:
            size = len(ids) // TOKEN_BYTES
            yield key, start, size, total, self.next, offset, ids
            offset += size
        self.next += 1

    def add(self, key: object, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // TOKEN_BYTES, 0
        for size, count in cut(total, self.capacity):
            own = self.open[count]
            own.append((key, start, ids[start * TOKEN_BYTES : (start + size) * TOKEN_BYTES], total))
            start += size
            if len(own) == count:
                yield from self.close(self.open.pop(count))

    def finish(self) -> Iterator[tuple]:
        """Lay what is left end to end, cutting wherever a sequence is full."""
        pieces, room = [], self.capacity
        for key, start, ids, total in (p for k in sorted(self.open) for p in self.open[k]):
            while ids:
                head, ids = ids[: room * TOKEN_BYTES], ids[room * TOKEN_BYTES :]
                pieces.append((key, start, head, total))
                start, room = start + len(head) // TOKEN_BYTES, room - len(head) // TOKEN_BYTES
                if not room:
                    yield from self.close(pieces)
                    pieces, room = [], self.capacity
        if pieces:
            yield from self.close(pieces)
        self.open.clear()


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece: ``key``, its start in the document, length and ids, and its place.

    ``ids`` holds little-endian 32-bit token ids; a document's ids end with the closing token 0.
    ``sequence_id`` and ``offset`` say where the piece lies. ``tokenizer`` is the path of a
    byte-level tokenizer file that every executor can read.
    """
    docs = docs.select(F.col(key).alias("key"), "text")
    schema = f"`{key}` {docs.schema['key'].dataType.simpleString()}, {PIECES}"
    names = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(tokenizer), Packer(TaskContext.get().partitionId() << 33, capacity)
        kind = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in slices(batches, "text"):
            kind = batch["key"].type
            coded = encoder.encode([t or "" for t in batch["text"].to_pylist()])
            rows = [r for k, ids in zip(batch["key"].to_pylist(), coded, strict=True) for r in packer.add(k, ids + bytes(TOKEN_BYTES))]
            if rows:
                yield table(rows)
        if rest := list(packer.finish()):
            yield table(rest)

    return docs.mapInArrow(run, schema)


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker, so that later tasks know the words of earlier ones."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
