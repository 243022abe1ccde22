"""Text quality from how well text compresses with dictionaries of good and of bad writing.

Two zstandard dictionaries hold labelled good and bad text. A text is cut into blocks, each block
is compressed with either dictionary, and the difference of the summed sizes, divided by the
plain size, says which writing it resembles. A logistic curve fitted on labelled texts that the
dictionaries have not seen turns the difference and the plain compression ratio into a score
between 0 and 1.

Defined cases: a null or empty text, and every text when one of the labels has no example, scores
the share of good labels. Very long texts are read whole, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.llm.rows import bounded_sample

BLOCK = 1024
LEVEL = 3
#: Bytes of a text that stand together in a dictionary.
EXCERPT = 200


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text, and the logistic curve over a text's measures."""

    good: bytes
    bad: bytes
    weight: np.ndarray
    prior: float


class Compressors:
    """The three ways to compress a block: plain, with good text at hand, with bad text at hand."""

    def __init__(self, good: bytes, bad: bytes):
        raw = zstd.DICT_TYPE_RAWCONTENT
        self.each = [zstd.ZstdCompressor(level=LEVEL, write_content_size=False)]
        for text in (good, bad):
            held = zstd.ZstdCompressionDict(text, dict_type=raw)
            held.precompute_compress(level=LEVEL)
            self.each.append(zstd.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False))

    def measures(self, text: bytes) -> tuple[float, float, float]:
        """1, the normalised size difference, and the plain size by the length."""
        plain = good = bad = 0
        for at in range(0, len(text), BLOCK):
            block = text[at : at + BLOCK]
            sizes = [len(c.compress(block)) for c in self.each]
            plain, good, bad = plain + sizes[0], good + sizes[1], bad + sizes[2]
        return 1.0, 10 * (bad - good) / max(1, plain), plain / max(1, len(text))


def excerpts(text: bytes, size: int) -> bytes:
    """About ``size`` bytes of ``text``, in pieces spread evenly from its start to its end."""
    pieces = max(2, size // EXCERPT)
    if len(text) <= max(size, pieces * EXCERPT):
        return text
    return b"\n".join(text[a : a + EXCERPT] for a in (i * (len(text) - EXCERPT) // (pieces - 1) for i in range(pieces)))


def fit(sample: pd.DataFrame, dictionary_bytes: int = 400_000, seed: int = 3) -> QualityModel:
    """Learn from ``text`` and ``quality`` (1 good, 0 bad): half the rows fill dictionaries.

    Each of these rows has a share in its dictionary, of at least 600 bytes however many there are.
    """
    sample = sample.dropna().sample(frac=1, random_state=seed)
    sample = sample[sample["text"].str.len() > 0]
    good = sample["quality"].to_numpy() == 1
    prior = float((good.sum() + 1) / (len(good) + 2))
    if good.all() or not good.any():
        return QualityModel(b"", b"", np.zeros(3), prior)
    texts = [t.encode() for t in sample["text"]]
    half = np.zeros(len(texts), bool)
    for label in (True, False):
        half[np.flatnonzero(good == label)[::2]] = True

    def joined(label: bool) -> bytes:
        own = [texts[i] for i in np.flatnonzero(half & (good == label))]
        share = max(600, dictionary_bytes // len(own))
        return b"\n".join(excerpts(t, share) for t in own)

    dictionaries = joined(True), joined(False)
    tools = Compressors(*dictionaries)
    rest = np.flatnonzero(~half) if min(np.bincount(good[~half], minlength=2)) else np.arange(len(texts))
    x, y = np.array([tools.measures(texts[i]) for i in rest]), good[rest].astype(float)
    weight = np.zeros(3)
    for _ in range(30):  # Newton steps of a lightly penalised logistic regression
        p = 1 / (1 + np.exp(-x @ weight))
        slope = x.T @ (y - p) - 0.01 * weight
        weight = weight + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return QualityModel(*dictionaries, weight, prior)


def train_quality_model(labelled: DataFrame, key: str = "doc_id", rows: int = 4000) -> QualityModel:
    """Fit on at most about ``rows`` rows of ``text`` and ``quality`` for each of the two labels."""
    parts = []
    for label in (0, 1):
        own = labelled.where((F.col("quality") == label) & F.col("text").isNotNull())
        parts.append(bounded_sample(own, key, rows // 2).select("text", "quality").toPandas())
    model = fit(pd.concat(parts))
    counts = labelled.where(F.col("quality").isNotNull()).agg(F.avg("quality")).first()[0]
    return model._replace(prior=float(counts)) if counts is not None else model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (replacing a column of that name): how likely the text is good."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        tools = Compressors(m.good, m.bad) if m.good else None
        for batch in batches:
            scores = np.full(len(batch), m.prior)
            if tools:
                for i, text in enumerate(batch["text"]):
                    if raw := (text.as_py() or "").encode():
                        scores[i] = 1 / (1 + np.exp(-np.dot(tools.measures(raw), m.weight)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
