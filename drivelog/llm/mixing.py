"""A language model that mixes bit predictors, trained on the words of a whole corpus.

A word is spelled as the bits of its letters (a Huffman code) and an end sign. For each bit,
several predictors look up how often 0 and 1 followed their context, a number of letters before
it, in hashed tables of counts. Logistic mixing joins them, with weights chosen by how much the
longer contexts have seen; an adaptive map then corrects the mixed probability. Weights and map
are learned online from the counted words, each time without the word's own occurrence. Some
predictors also know the style of the text, one of a few clusters by letters, which mostly are
languages; a text's score pays for naming its style.

Before a word is spelled, one more bit says whether it is the word that followed the last two words
when the text had them before, and another the same for the last word alone. How likely these bits are
depends on how often the text had that context and how many such guesses were right in a row. So
a passage costs little the second time, and the order of words counts.

Counts come from all training documents: words are counted with Spark, and each task adds up its
share of the tables. The tables have a fixed size, so the model can be sent to every executor.

A-Z count as a-z. Defined cases: repeated rows are scored each on their own; a null or empty text is only its end; without training documents
every bit has probability one half; words of any length are spelled whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.llm.text import buffer_of, hashed, mix, slices, sum_by_text, words_of
from drivelog.session import stored

#: Letters of the word before a bit that each predictor sees, and whether it sees the text's style.
ORDERS = ((2, True), (3, True), (5, False), (1 << 30, False), (1 << 30, True))
TABLE_BITS = 19
#: Styles of writing (languages above all) by which texts are told apart.
STYLES = 8
BLOCK = 8192
#: Weight sets: how many predictors know their context, and how often the longest one saw it.
GATES = (len(ORDERS) + 1) * 4
LEVELS = 33
WORDS_AT_ONCE = 8192
#: Bytes of text whose repeated words are scored once.
TEXT_BYTES = 1_500_000
#: Words whose scores a worker keeps for later texts.
REMEMBERED = 1_000_000
#: Words before a word by which a text's earlier words are looked up, longest first.
BEFORE = (2, 1)
#: Times a context was there before, and guesses in a row that were right (by powers of two), that are told apart.
TIMES, STREAKS = 3, 6
#: Groups of texts by their most frequent letters, from whose means the styles are found.
GROUPS = 256 * 16
#: A share of 1 in the sums of a group.
SHARE = 1 << 20
#: Words whose training counts every task holds; counts of rarer ones are joined.
FREQUENT = 500_000


class Mixer(NamedTuple):
    """Weights by gate, and hits and totals of the correcting map by gate and level."""

    weight: np.ndarray
    ones: np.ndarray
    seen: np.ndarray


class Spelling(NamedTuple):
    """Distinct words of a style each: byte spans in ``data``, style, and the hash of the word alone."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    style: np.ndarray
    hash: np.ndarray


class Model(NamedTuple):
    centres: np.ndarray  # letter shares of each style
    code: np.ndarray  # bits of each byte, 1 before them; 0 is the end sign
    counts: np.ndarray  # predictor and slot, times 0 and 1; unused once there are predictions
    mixer: Mixer
    end: float  # probability that a token is the end of a text
    again: np.ndarray  # by row of BEFORE and guess: probability that the word after a context comes again
    predictions: tuple[np.ndarray, np.ndarray] | None = None  # by predictor and slot: log odds, share in the gate


def letter_code(frequency: np.ndarray) -> np.ndarray:
    """A Huffman code of the 256 byte values, each with a leading 1."""
    heap = [(float(f) + 1e-3, i, (i,)) for i, f in enumerate(frequency)]
    heapq.heapify(heap)
    code, width = [0] * 256, [0] * 256
    while len(heap) > 1:
        (a, i, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, part in ((0, left), (1, right)):
            for s in part:
                code[s] |= bit << width[s]
                width[s] += 1
        heapq.heappush(heap, (a + b, i, left + right))
    return np.array([c | 1 << w for c, w in zip(code, width, strict=True)], np.int64)


def new_mixer() -> Mixer:
    return Mixer(np.full((GATES, len(ORDERS)), 0.3), np.zeros((GATES, LEVELS)), np.zeros((GATES, LEVELS)))


def _bits(words: Spelling, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots (by predictor), value and word of every bit."""
    size = words.end - words.start + 1
    word = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    at = words.start[word] + within
    ended = within == size[word] - 1
    letters = np.where(ended, 0, np.append(words.data, 0)[at])
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    coded = code[letters]
    width = np.frexp(coded.astype(float))[1] - 1
    letter = np.repeat(np.arange(len(coded)), width)
    left = np.repeat(np.cumsum(width), width) - np.arange(len(letter))  # bits from here to the letter's last
    node = (coded[letter] >> left).astype(np.uint64)
    sums, slots = hashed(words.data), np.empty((len(ORDERS), len(letter)), np.int64)
    style = (words.style[word] + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k, (order, styled) in enumerate(ORDERS):
        back = np.minimum(within, order)
        context = sums.span(at - back, at) + (back + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        context = mix(context + style if styled else context)
        slots[k] = mix(context[letter] + node) >> np.uint64(64 - TABLE_BITS)
    return slots, (coded[letter] >> (left - 1)) & 1, word[letter]


def _predictions(zero: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's log odds of a 1, and its share in the number of the gate."""
    total = zero + one
    share = (total > 0) * np.int8(4)
    share[-1] += np.minimum(np.log2(total[-1] + 1) / 3, 3).astype(np.int8)
    return np.log((one + np.float32(0.3)) / (zero + np.float32(0.3))), share


def for_scoring(model: Model) -> Model:
    """``model`` with the predictions of every slot worked out, in place of the counts."""
    return model._replace(
        counts=model.counts[:, :0].copy(),
        predictions=_predictions(model.counts[..., 0], model.counts[..., 1]),
        mixer=Mixer(*(x.astype(np.float32) for x in model.mixer)),
    )


def _mixed(mixer: Mixer, inputs: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixed probability of a 1, and the level it has in the correcting map."""
    odds = np.clip(sum(own[gate] * x for own, x in zip(mixer.weight.T, inputs, strict=True)), -12, 12)
    return 1 / (1 + np.exp(-odds)), np.rint((odds + 12) * (LEVELS - 1) / 24).astype(np.int64)


def learn(mixer: Mixer, model: Model, words: Spelling, times: np.ndarray, step: int = 16_384, rate: float = 0.3) -> None:
    """Go through the bits of ``words`` in order, adapting weights and map as errors come in."""
    slots, value, word = _bits(words, model.code)
    # Each bit is predicted as if this occurrence had not been counted.
    zero, one = (np.stack([np.maximum(c[s, v] - (value == v), 0) for c, s in zip(model.counts, slots, strict=True)]) for v in (0, 1))
    inputs, share = _predictions(zero, one)
    gate = share.sum(axis=0, dtype=np.int64)
    weight = times[word]
    for a in range(0, len(value), step):
        x, g, y, w = inputs[:, a : a + step], gate[a : a + step], value[a : a + step], weight[a : a + step]
        p, level = _mixed(mixer, x, g)
        total = np.bincount(g, w, minlength=GATES) + 1
        for k in range(len(ORDERS)):
            mixer.weight[:, k] += rate * np.bincount(g, w * (y - p) * x[k], minlength=GATES) / total
        at = g * LEVELS + level
        mixer.ones[:] += np.bincount(at, w * y, minlength=mixer.ones.size).reshape(mixer.ones.shape)
        mixer.seen[:] += np.bincount(at, w, minlength=mixer.seen.size).reshape(mixer.seen.shape)


def word_scores(model: Model, words: Spelling) -> np.ndarray:
    """The log10 probability of the spelling of each word."""
    scores = np.zeros(len(words.start))
    for a in range(0, len(scores), WORDS_AT_ONCE):
        part = _compact(Spelling(words.data, *(x[a : a + WORDS_AT_ONCE] for x in words[1:])))
        slots, value, word = _bits(part, model.code)
        inputs, share = (np.stack([own[s] for own, s in zip(table, slots, strict=True)]) for table in model.predictions)
        gate = share.sum(axis=0, dtype=np.int64)
        p, level = _mixed(model.mixer, inputs, gate)
        seen = model.mixer.seen[gate, level]
        refined = (model.mixer.ones[gate, level] + 20 * p) / (seen + 20)
        p = np.clip((p + refined).astype(np.float64) / 2, 1e-6, 1 - 1e-6)
        scores[a : a + WORDS_AT_ONCE] = np.bincount(word, np.log(np.abs(1 - value - p)), minlength=len(part.start)) / np.log(10)
    return scores


def remembered_scores(model: Model, words: Spelling, memory: dict[str, np.ndarray]) -> np.ndarray:
    """``word_scores``, but words that ``memory`` holds from earlier texts are not scored again."""
    key = words.hash + words.style.astype(np.uint64)
    keys, known = memory.get("keys", key[:0]), memory.get("scores", np.zeros(0))
    at = np.searchsorted(keys, key)
    found = np.append(keys, 0)[at] == key
    scores = np.where(found, np.append(known, 0)[at], 0)
    new = np.flatnonzero(~found)
    scores[new] = word_scores(model, Spelling(words.data, *(x[new] for x in words[1:])))
    if len(keys) + len(new) > REMEMBERED:
        keys, known = keys[:0], known[:0]
    keys, known = np.concatenate([keys, key[new]]), np.concatenate([known, scores[new]])
    order = np.argsort(keys, kind="stable")
    memory["keys"], memory["scores"] = keys[order], known[order]
    return scores


def _by_context(words: np.ndarray, text: np.ndarray, at: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """``at`` sorted by the ``order`` words before each, then by place, and whether each has the same context as the one before."""
    bits = len(at).bit_length()
    for back in range(1, order + 1):
        key = words[at - back] << bits | np.arange(len(at))
        key.sort()
        at = at[key & ((1 << bits) - 1)]
    same = np.zeros(len(at), bool)
    same[1:] = np.diff(text[at]) == 0
    for back in range(1, order + 1):
        same[1:] &= np.diff(words[at - back]) == 0
    return at, same


def guesses(words: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each row of ``BEFORE`` the words with a guess, the kind of guess, and whether it is right.

    ``words`` are small numbers that tell words apart. The guess is the word that came after the same words the last
    time in the same text. Words that a longer context guessed right are left out of the shorter ones.
    """
    words, text = words.astype(np.int64), np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(words))
    within = place - first[text]
    row = np.minimum(np.ceil(np.log2(np.arange(1 << STREAKS) + 1)), STREAKS - 1).astype(np.int64)
    found, told = [], np.zeros(len(words), bool)
    for order in BEFORE:
        at, same = _by_context(words, text, np.flatnonzero(within >= order), order)
        times = place[: len(at)] - np.maximum.accumulate(np.where(same, 0, place[: len(at)]))
        last, now = at[np.flatnonzero(same) - 1], at[same]
        right, guessed = np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        right[now], guessed[now] = words[last] == words[now], np.minimum(times[same], TIMES)
        # Right guesses in a row up to each word.
        streak = place - np.maximum.accumulate(np.where(right, -1, place))
        own = np.flatnonzero((guessed > 0) & ~told)
        before = np.where(within[own] > 0, streak[own - 1], 0)
        found.append((own, (guessed[own] - 1) * STREAKS + row[np.minimum(before, len(row) - 1)], right[own]))
        told |= right
    return found


def learn_texts(training: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How likely each kind of guess is right, and the centres of the styles, both from all training texts."""
    kinds = len(BEFORE) * TIMES * STREAKS
    sizes = (kinds, kinds, GROUPS * 257)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, seen, groups = (np.zeros(n, np.int64) for n in sizes)
        for batch in slices(batches, "text", TEXT_BYTES):
            words = words_of(batch["text"])
            numbers = np.unique(words.hash, return_inverse=True)[1]
            for k, (_, kind, right) in enumerate(guesses(numbers, words.first)):
                hits += np.bincount(kind[right] + k * TIMES * STREAKS, minlength=kinds)
                seen += np.bincount(kind + k * TIMES * STREAKS, minlength=kinds)
            add_to_groups(groups.reshape(GROUPS, 257), letter_shares(batch["text"]))
        sums = np.concatenate([hits, seen, groups])
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], ["at", "x"])

    sums = np.zeros(sum(sizes), np.int64)
    for at, x in training.select("text").mapInArrow(run, "at long, x long").groupBy("at").agg(F.sum("x")).collect():
        sums[at] = x
    hits, seen, groups = np.split(sums, np.cumsum(sizes)[:-1])
    likely = np.where(seen > 0, (hits + 0.1) / (seen + 1), 0.1)
    return likely.reshape(len(BEFORE), -1), find_styles(groups.reshape(GROUPS, 257))


def with_guesses(spelled: np.ndarray, words: np.ndarray, first: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Each word's log10 probability, given that of its spelling."""
    score = spelled.copy()
    for (own, kind, right), likely in zip(guesses(words, first), again, strict=True):
        score[own] += np.log10(1 - likely[kind])
        score[own[right]] += np.log10(likely[kind[right]]) - np.log10(1 - likely[kind[right]]) - spelled[own[right]]
    return score


def letter_shares(texts: pa.Array) -> np.ndarray:
    """The square root of each byte value's share in each text."""
    data, offsets = buffer_of(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.bincount(owner * 256 + data, minlength=len(texts) * 256).reshape(-1, 256)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def styles_of(shares: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (shares @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)


def add_to_groups(groups: np.ndarray, shares: np.ndarray) -> None:
    """Add texts to the sums of those with the same two most frequent letters: a row of shares, then how many texts.

    Shares are added as whole numbers, so that the sums do not depend on the order of the texts.
    """
    letters = shares.copy()
    letters[:, [9, 10, 11, 12, 13, 32]] = 0
    most = letters.argmax(axis=1)
    filled = letters[np.arange(len(most)), most] > 0
    letters[np.arange(len(most)), most] = 0
    group = most * 16 + letters.argmax(axis=1) % 16
    whole = np.rint(shares * SHARE).astype(np.int64)
    for g in np.unique(group[filled]):
        own = filled & (group == g)
        groups[g, :256] += whole[own].sum(axis=0)
        groups[g, 256] += own.sum()


def find_styles(groups: np.ndarray) -> np.ndarray:
    """Centres of at most ``STYLES`` clusters of texts by their letters, from the sums of ``add_to_groups``."""
    groups = groups[groups[:, 256] > 0]
    if not len(groups):
        return np.zeros((1, 256))
    texts = groups[:, 256]
    means = groups[:, :256] / SHARE / texts[:, None]
    centres = means[[texts.argmax()]]
    while len(centres) < min(STYLES, len(means)):  # next the group farthest from all centres but a few odd texts
        far = ((means[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1)
        order = np.argsort(far)
        centres = np.vstack([centres, means[order[np.searchsorted(np.cumsum(texts[order]), 0.98 * texts.sum())]]])
    for _ in range(20):
        own = styles_of(means, centres)
        centres = np.stack([np.average(means[own == k], axis=0, weights=texts[own == k]) if (own == k).any() else c for k, c in enumerate(centres)])
    return centres


def _distinct(texts: pa.Array, centres: np.ndarray) -> tuple[Spelling, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words by style, how often each comes, which one each word is, and each text's first word."""
    words = words_of(texts)
    style = np.repeat(styles_of(letter_shares(texts), centres), np.diff(words.first))
    _, which, times = np.unique(words.hash + style.astype(np.uint64), return_inverse=True, return_counts=True)
    at = np.empty(len(times), np.int64)
    at[which] = np.arange(len(which))
    return Spelling(words.data, words.start[at], words.end[at], style[at], words.hash[at]), times, which, words.first


def _compact(words: Spelling) -> Spelling:
    """The same words with nothing but them in ``data``, in lower case."""
    size = words.end - words.start
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start - (ends - size), size)
    letters = words.data[at]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    return words._replace(data=letters, start=ends - size, end=ends)


def _strings(words: Spelling) -> pa.Array:
    words = _compact(words)
    offsets = np.concatenate([[0], words.end]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(words.end), [None, pa.py_buffer(offsets), pa.py_buffer(words.data)])


def count_words(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """``word``, its ``hash``, a ``style`` and ``times``, how often it comes in texts of that style."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            own, times, _, _ = _distinct(batch["text"], centres)
            columns = [pa.array(own.hash.view(np.int64)), pa.array(own.style), _strings(own), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "style", "word", "times"])

    found = docs.select("text").mapInArrow(run, "hash long, style long, word string, times long")
    return found.groupBy("hash", "style", "word").agg(F.sum("times").alias("times"))


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Spelling, np.ndarray]]:
    """Counted words in parts of bounded size."""
    for batch in batches:
        for a in range(0, len(batch), WORDS_AT_ONCE):
            part = batch.slice(a, WORDS_AT_ONCE)
            data, offsets = buffer_of(part["word"])
            yield Spelling(data, offsets[:-1], offsets[1:], part["style"].to_numpy(), offsets[:-1]), part["times"].to_numpy()


def train_model(words: DataFrame, texts: int, centres: np.ndarray, again: np.ndarray) -> Model:
    """Learn from counted words (``count_words``) of ``texts`` documents; ``again`` is from ``learn_texts``."""
    context = words.sparkSession.sparkContext
    letters = words.select(F.explode(F.split("word", "")).alias("letter"), "times").groupBy("letter").agg(F.sum("times").alias("n"))
    frequency = np.ones(256)
    for letter, n in letters.collect():  # there are no more than characters
        for b in letter.encode():
            frequency[b] += n
    tokens = (words.agg(F.sum("times")).first()[0] or 0) + texts
    frequency[0] = max(1, tokens - texts)
    code = letter_code(frequency)
    shape = (len(ORDERS), 1 << TABLE_BITS, 2)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.float64)
        for part, times in _spelled(batches):
            slots, value, word = _bits(part, code)
            for k in range(len(ORDERS)):
                counts[k] += np.bincount(slots[k] * 2 + value, times[word], minlength=shape[1] * 2).reshape(shape[1:])
        blocks = counts.astype(np.float32).reshape(-1, BLOCK)
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array([b.tobytes() for b in blocks])], ["block", "counts"])

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c, np.float32).astype(np.float64) for c in parts["counts"])
        return pd.DataFrame({"block": parts["block"][:1], "counts": [counts.astype(np.float32).tobytes()]})

    blocks = "block long, counts binary"
    rows = words.select("word", "style", "times").mapInArrow(add_up, blocks).groupBy("block").applyInPandas(total, blocks).collect()
    counts = np.zeros((shape[0] * shape[1] * 2 // BLOCK, BLOCK), np.float32)
    for block, own in rows:
        counts[block] = np.frombuffer(own, np.float32)
    del rows
    model = Model(centres, code, counts.reshape(shape), new_mixer(), texts / max(1, tokens) or 0.5, again)
    shared = context.broadcast(model)

    def adapt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = new_mixer(), 0
        for part, times in _spelled(batches):
            learn(mixer, shared.value, part, times)
            seen += len(times)
        if seen:
            flat = np.concatenate([mixer.weight.ravel() * seen, mixer.ones.ravel(), mixer.seen.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat), pa.array(np.full(len(flat), seen))], ["at", "x", "n"])

    # Tasks adapt on their own; the mean of their weights, by words seen, is the model's.
    parts = words.select("word", "style", "times").mapInArrow(adapt, "at long, x double, n long")
    found = parts.groupBy("at").agg(F.sum("x"), F.sum("n")).orderBy("at").collect()
    shared.destroy()
    if not found:
        return for_scoring(model)
    flat, cut = np.array([x for _, x, _ in found]), GATES * len(ORDERS)
    ones, seen = flat[cut:].reshape(2, GATES, LEVELS)
    return for_scoring(model._replace(mixer=Mixer(flat[:cut].reshape(GATES, -1) / found[0][2], ones, seen)))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id`` with the size and the probability of its text under the model and by word counts.

    ``n_tokens`` counts words and one end; ``n_known`` those that come in ``training``, which has
    ``train_tokens``. ``base_score`` and ``score`` are log10 probabilities by smoothed word counts
    and by the model. ``bits_per_byte`` is the model's information in the text by its length.
    """
    again, centres = learn_texts(training)
    styled = stored(count_words(training, centres), "words")
    texts = training.count()
    words = stored(styled.groupBy("hash").agg(F.sum("times").alias("times")), "counts")
    distinct, tokens = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("times"), F.lit(0))).first()
    distinct, tokens = distinct + (texts > 0), tokens + texts
    model = train_model(styled, texts, centres, again)
    # The least count for which at most FREQUENT words remain.
    by_count = words.groupBy("times").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("times")).limit(FREQUENT).toPandas()
    fits = by_count[by_count["n"].cumsum() <= FREQUENT]
    least = int(fits["times"].min()) if len(fits) else 1 << 62
    top = words.where(F.col("times") >= least).select("hash", "times").toPandas().sort_values("hash")
    shared = docs.sparkSession.sparkContext.broadcast((model, top["hash"].to_numpy(np.int64), top["times"].to_numpy(np.int64), {}))
    norm = np.log10(tokens + 0.1 * (distinct + 1))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "bytes", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, counts, memory = shared.value  # a worker's tasks share one copy
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text", TEXT_BYTES):
            own, _, which, first = _distinct(batch["text"], model.centres)
            n = np.diff(first)
            spelled = remembered_scores(model, own, memory)[which]
            spelled = sum_by_text(with_guesses(spelled, which, first, model.again), first)
            # The style is told first, then for each token whether it is the end.
            score = spelled + n * np.log10(1 - model.end) + np.log10(model.end) - np.log10(len(model.centres))
            at = np.minimum(np.searchsorted(known, own.hash.view(np.int64)), max(0, len(known) - 1))
            found = known[at] == own.hash.view(np.int64) if len(known) else np.zeros(len(own.hash), bool)
            times = np.where(found, counts[at] if len(counts) else 0, 0)
            base = sum_by_text((np.log10(times + 0.1) * found)[which], first)
            rest = np.flatnonzero(~found[which])
            offsets = np.searchsorted(rest, first).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(offsets), pa.array(own.hash[which[rest]].view(np.int64)))
            size = np.diff(buffer_of(batch["text"])[1])
            known_words = sum_by_text(found[which].astype(float), first).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(batch))), batch["doc_id"], *map(pa.array, (n + 1, known_words, base, score, size)), rare], names
            )
            row += len(batch)

    scored = docs.select("doc_id", "text").mapInArrow(
        run, f"row long, doc_id {kind}, n_tokens long, n_known long, base double, score double, bytes long, rare array<long>"
    )
    scored = stored(scored, "scored")
    # Words outside the frequent ones: their counts come from the table of all words.
    rare = scored.select("row", F.explode("rare").alias("hash")).groupBy("row", "hash").agg(F.count(F.lit(1)).alias("n"))
    rare = rare.join(words.where(F.col("times") < least).select("hash", "times"), "hash", "left").groupBy("row").agg(
        F.sum(F.col("n") * F.log10(F.coalesce("times", F.lit(0)) + 0.1)).alias("rare_base"),
        F.sum(F.when(F.col("times").isNotNull(), F.col("n")).otherwise(0)).alias("rare_known"),
    )
    end = float(np.log10(texts + 0.1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end - F.col("n_tokens") * float(norm)).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )
