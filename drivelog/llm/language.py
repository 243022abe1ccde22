"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean embedding of its byte n-grams inside words (word edges included); a linear
softmax on that mean gives the language. Both are trained together by stochastic gradient descent
on a bounded sample of labelled texts. Because the model is linear after the mean, prediction sums
one small vector of class scores for each n-gram.

Defined cases: a null text, or one without a letter, gets ``und`` with score 0; a text whose
calibrated probability stays under the rejection level is ``und`` only when ``reject`` asks for it.
Very long texts are read whole. An empty table gives an empty result; without any labelled text
every prediction is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.llm.rows import bounded_sample
from drivelog.llm.text import hashed, slices, sum_by_text, words_of

UNDETERMINED = "und"
BUCKETS = 1 << 16
ORDERS = (2, 3, 4)


class LanguageModel(NamedTuple):
    """Class scores by n-gram bucket, and the scale that calibrates the probabilities."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    scale: float
    reject: float


def _subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct word the buckets of its n-grams; for each word which one it is.

    Returns the buckets, the distinct word that each belongs to, the distinct word of every word,
    and for each text the index of its first word.
    """
    words = words_of(texts)
    _, at, word = np.unique(words.hash, return_index=True, return_inverse=True)
    start, end = words.start[at], words.end[at]
    size, sums = end - start, hashed(words.data)
    own = np.arange(len(at))
    buckets, owner = [], []
    for n in ORDERS:
        here = _within(start, size - n + 1)
        buckets.append(sums.span(here, here + n))
        owner.append(np.repeat(own, np.maximum(size - n + 1, 0)))
    # A word's first and last bytes count once more as such: endings tell languages apart.
    buckets += [sums.span(start, np.minimum(start + 2, end)) * np.uint64(3), sums.span(np.maximum(end - 3, start), end) * np.uint64(5)]
    owner += [own, own]
    return (np.concatenate(buckets) >> np.uint64(48)).astype(np.int64), np.concatenate(owner), word, words.first


def _within(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``start`` on, none where the count is not positive."""
    count = np.maximum(count, 0)
    before = np.cumsum(count) - count
    return np.arange(count.sum()) + np.repeat(start - before, count)


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    buckets, owner, word, _ = _subwords(pa.array([text]))
    counts = np.bincount(buckets, np.bincount(word, minlength=1)[owner] if len(owner) else None)
    found = np.flatnonzero(counts)
    return found, (counts[found] / max(1, counts.sum())).astype(np.float32)


def fit(sample: pd.DataFrame, width: int = 16, epochs: int = 6, rate: float = 8.0, reject: float = 0.5, seed: int = 5) -> LanguageModel:
    """Train on the columns ``text`` and ``lang``; a tenth of the rows only calibrates."""
    sample = sample.dropna().sample(frac=1, random_state=seed)
    languages = sorted(sample["lang"].unique())
    rng = np.random.default_rng(seed)
    bags = [_bag(t) for t in sample["text"]]
    labels = np.array([languages.index(x) for x in sample["lang"]], np.int64)
    embed = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    weight = np.zeros((width, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    kept = [i for i in range(len(bags)) if len(bags[i][0])]
    tuning, training = kept[::10], [i for k, i in enumerate(kept) if k % 10 or len(kept) < 50]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(training):
            found, share = bags[i]
            mean = share @ embed[found]
            error = -_softmax(mean @ weight + bias)
            error[labels[i]] += 1
            back = weight @ error
            weight += 0.05 * step * np.outer(mean, error)
            bias += 0.01 * step * error
            embed[found] += step * share[:, None] * back[None, :]
    scores = embed @ weight
    logits = np.array([share @ scores[found] + bias for found, share in (bags[i] for i in tuning)]).reshape(-1, len(languages))
    loss = {s: -np.log(_softmax(logits * s)[np.arange(len(tuning)), labels[tuning]] + 1e-9).sum() for s in (0.5, 0.7, 1, 1.5, 2, 3)}
    return LanguageModel(languages, scores.astype(np.float32), bias, min(loss, key=loss.get), reject)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language index and calibrated probability of each text; -1 where no language can be told."""
    buckets, owner, word, first = _subwords(texts)
    count = np.maximum(sum_by_text(np.bincount(owner)[word] if len(word) else word, first), 1)
    logits = np.empty((len(texts), len(model.languages)))
    for k in range(len(model.languages)):
        by_word = np.bincount(owner, model.scores[:, k][buckets])
        logits[:, k] = sum_by_text(by_word[word], first) / count + model.bias[k]
    sure = _softmax(logits * model.scale)
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    return np.where(lettered, sure.argmax(axis=1), -1), np.where(lettered, sure.max(axis=1), 0.0)


def train_language_model(labelled: DataFrame, key: str = "doc_id", rows: int = 4000) -> LanguageModel | None:
    """Fit on at most about ``rows`` rows of ``text`` and ``lang`` that have both."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = bounded_sample(usable, key, rows).select("text", "lang").toPandas()
    return fit(sample) if len(sample) else None


def identify_language(docs: DataFrame, model: LanguageModel | None, reject: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (replacing columns of those names).

    With ``reject``, predictions less sure than the model's rejection level become ``und`` too.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(batches, "text"):
            best, score = predict(batch["text"], m)
            best = np.where(score < m.reject, -1, best) if reject else best
            label = pa.array(np.array([*m.languages, UNDETERMINED], object)[best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, label, pa.array(score)], [*names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)
