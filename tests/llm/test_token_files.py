"""Token files hold the ids that the tokenizer gives, whole and in part."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from drivelog.llm import token_files as tf

END = 2


@pytest.fixture
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_equals_the_tokenizer(path):
    # Made up to hold every kind of white space and sign beside words.
    rng = random.Random(3)
    parts = ["word", "Word", " ", "  ", "\n", "\t", " ", " ", "　", "é", "“quote”", "don't", "12", "#", "<|endoftext|>", "日本", ",", "\x1f"]
    texts = ["", None, " ", "a", *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400))]
    ids, sizes = tf.WordEncoder(path).encode(pa.array(texts))
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_grammar_gives_back_its_ids():
    rng = np.random.default_rng(1)
    passage = rng.integers(3, 90, 700)
    for ids in (
        np.zeros(0, int), np.array([5]), np.full(1000, 7), np.tile([4, 5, 6, END], 300), rng.integers(0, 5, 5000),
        np.concatenate([np.append(passage[a:], END) for a in rng.integers(0, 600, 60)]),
    ):
        grammar = tf.compress(ids.astype(np.uint32), 100, END)
        assert tf.expand(grammar).tolist() == ids.tolist()
        assert not (grammar.rules == END).any()
        for a, b in ((0, 3), (len(ids) // 3, len(ids) // 2), (len(ids) // 2, len(ids))):
            assert not len(ids) or tf.expand(grammar, a, b).tolist() == ids[a:b].tolist()
    assert len(grammar.symbols) + 2 * len(grammar.rules) < len(ids) / 4


def test_files_round_trip(spark, tmp_path, path, monkeypatch):
    monkeypatch.setattr(tf, "SHARD_IDS", 50)
    texts = ["one two three", None, "", "one two three", "x " * 300, *(f"row {i}" for i in range(40))]
    keys = [9, 4, 7, 7, None, *range(100, 140)]
    docs = spark.createDataFrame(list(zip(keys, texts, texts)), "key long, text string, ids string").repartition(3)
    tf.write_token_files(docs, str(tmp_path / "ids"), path, END, key="key")
    rows = sorted(tf.read_token_files(spark, str(tmp_path / "ids"), "key").collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(path)
    coded = lambda t: plain.encode(t or "", add_special_tokens=False).ids + [END]
    assert [r.key for r in rows] == sorted(keys, key=lambda k: -1 if k is None else k)
    assert sorted((r.key or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == sorted((k or 0, coded(t)) for k, t in zip(keys, texts))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    tf.write_token_files(docs.limit(0), str(tmp_path / "none"), path, END, key="key")
    assert tf.read_token_files(spark, str(tmp_path / "none"), "key").count() == 0
