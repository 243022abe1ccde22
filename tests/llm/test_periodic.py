"""Periodic runs against a search that tries every period."""

import random
import re

from drivelog.llm.periodic import periodic_runs


def all_runs(words, least=12):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[start : stop + period]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if len(run) >= max(least, 2 * period) and not smaller:
                found.append((start, len(run), period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", " \n ", "a " * 500, "x", "ab AB " * 9]
    for _ in range(400):
        words = [rng.choice("abcd") * rng.randint(1, 2) for _ in range(rng.choice([1, 8, 40, 120]))]
        for _ in range(rng.randrange(3)):
            at, size = rng.randrange(len(words)), rng.randint(1, 12)
            words[at:at] = words[at : at + size] * rng.randint(1, 5)
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\t ", "\n"]).join(words))
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic_runs(docs).collect()]
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i // 2, runs, " ".join(w for k, w in enumerate(words) if k not in again)))
    assert sorted(rows) == sorted(expected)
    assert sum(len(runs) for _, runs, _ in rows) > 100
    assert periodic_runs(docs.limit(0)).count() == 0
