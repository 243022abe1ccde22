"""The operators against brute force, round trips and held-out accuracy, on small rows made up here."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from drivelog.llm import (
    archives,
    content,
    decontamination,
    language,
    mixing,
    neighbours,
    packing,
    pseudonyms,
    quality,
    similarity,
)
from drivelog.llm.components import connected_components

WORDS = [a + b + c for a in "bdfklm" for b in "aeiou" for c in ("n", "r", "st", "")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=n))


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (5, 5), (None, 4), *((20 + i, 21 + i) for i in range(12)), (1, 2)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7} | {20 + i: 20 for i in range(13)}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1200
    rows = [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nX: y", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "u", long)]
    captures = spark.createDataFrame(rows, "key long, url string, payload string")
    path = str(tmp_path / "warc")
    archives.write_archives(archives.resolve_revisits(captures), path)
    found = {int(r.key): r for r in archives.read_archives(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", "7"), 2: ("revisit", "7"), 7: ("response", None), **{k: ("response", None) for k in (3, 4, 5, 6)}
    }
    assert all(found[k].payload == (text or "") for k, _, text in rows if k not in (1, 2))
    assert {found[k].payload_bytes for k in (1, 2, 7)} == {len(long.encode())}
    empty = str(tmp_path / "none")
    archives.write_archives(archives.resolve_revisits(captures.limit(0)), empty)
    assert archives.read_archives(spark, empty).count() == 0


def brute_groups(texts, words, percent):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("words,percent,limit", [(3, 90, 10**9), (5, 80, 10**9), (3, 90, 500)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, words, percent, limit):
    monkeypatch.setattr(similarity, "GROUP_SHINGLES", limit)
    rng = random.Random(3)
    texts = [None, "", " \t", "one", "ONE", "one two", "one two", "É x", "é x"]
    for size in (12, 60, 200, 200):
        base = prose(rng, size).split()
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + size // 40)):
                copy[rng.randrange(size)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    got = similarity.similar_documents(docs_of(spark, texts), words, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == brute_groups(texts, words, percent)


def test_near_duplicate_embeddings(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 40)
    monkeypatch.setattr(neighbours, "MOST", 60)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(25, 32))
    x = np.repeat(centres, 12, axis=0) + rng.normal(size=(300, 32)) * rng.uniform(0.05, 0.45, (300, 1))
    x[7] = x[8] = x[9]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    have = np.array([r.n_links for r in got])
    assert (have[:300] <= want).all() and have[:300].sum() >= 0.99 * want.sum() > 0
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in got[300:])


def test_packing_covers_every_token_once(spark):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    texts = [None, "", "a  b \n c", " x", "don't <|endoftext|> stop ", "é　ü", prose(rng, 9000), *(prose(rng, rng.randrange(1, 900)) for _ in range(150))]
    rows = packing.pack_documents(docs_of(spark, texts), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert [s for s, _, _ in own] == list(itertools.accumulate([0, *(n for _, n, _ in own)]))[:-1]
        ids = np.frombuffer(b"".join(b for _, _, b in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by_sequence.values():
        own.sort()
        assert [o for o, _ in own] == list(itertools.accumulate([0, *(n for _, n in own)]))[:-1]
        assert sum(n for _, n in own) <= packing.CAPACITY
    used = sum(r.length for r in rows)
    assert used > 0.85 * 1024 * len(by_sequence)  # a few workers with few documents each


def test_pseudonyms_keep_format_and_links(spark):
    # Personal values here are made up for the test.
    card, other = "4539 1488 0343 6467", "4111111111111111"
    text = f"pay {card} or 4539148803436467, born 1980-02-29, ip 10.0.0.1, mail ann.7@x.example.com, iban GB82 WEST 1234 5698 7654 32"
    texts = [text, text.upper(), f"{other} on 31.12.1999", "4539148803436468 is no card, 2023-02-30 no day, 300.1.1.1 no address", None, ""]
    rows = pseudonyms.pseudonymise(docs_of(spark, texts), "k").orderBy("doc_id").collect()
    new = rows[0].text
    found = re.search(r"pay (\d{4} \d{4} \d{4} \d{4}) or (\d{16}), born (\d{4}-\d\d-\d\d), ip ([\d.]+), mail (\S+), iban (.*)", new)
    assert found and found[1].replace(" ", "") == found[2] != card.replace(" ", "") and pseudonyms.luhn(found[2]) == 0
    assert rows[0].n_pseudonyms == 6 and new.upper() == rows[1].text
    assert rows[3].text == texts[3] and rows[4].text is None and rows[5].text == ""
    assert rows[2].text != texts[2] and re.fullmatch(r"\d{16} on \d\d\.\d\d\.\d{4}", rows[2].text)
    permute = pseudonyms.Feistel(b"k").permute
    assert sorted(permute(i, 1000, "n") for i in range(1000)) == list(range(1000))


def test_pseudonyms_need_no_other_number_in_the_text():
    # Personal values and credentials here are made up for the test.
    secret = "a1b2c3d4e5f6a7b8c9d0" * 2
    tool = pseudonyms.Pseudonymiser(b"k")
    for value in (secret, "31/12/1999", "XX90A1B2C3D4"):
        alone, beside = tool.text(f"it is {value}"), tool.text(f"it is {value}, not 123456")
        assert value not in alone and beside == f"{alone}, not 123456"
    assert tool.found == 6


def test_main_text():
    body = "<h1>Title</h1><p>First <b>par</b>agraph, with enough words to be one &amp; more.<p>Short.<br>And a last line of the article with many words in it."
    text = "Title First paragraph, with enough words to be one & more. Short. And a last line of the article with many words in it."
    around = "<nav><ul><li><a>Home</a></ul></nav>{}<aside>Also read</aside><div class='comments'><p>I liked this article very much, thanks for it.</div><footer>(c)</footer>"
    for holder in ("<article>{}</article>", "<div id=content>{}</div>", "<main><div>{}</div></main>"):
        page = "<html><head><title>T</title><script>var a='</p>'</script></head><body><header>Site</header>" + around.format(holder.format(body))
        assert content.main_text(page) == text
    assert content.main_text("") == "" and content.main_text("<p></p><!-- x -->") == "" and content.main_text("plain") == "plain"


def test_contamination_with_changed_slots(spark):
    item = "If Tom buys 12 apples for 3 dollars and sells them for 5 dollars how much money does he make with all 12 apples in the end"
    changed = item.replace("12", "40").replace("3", "7").replace("5", "9")
    mixed = item.replace("all 12", "all 13")
    rng = random.Random(8)
    texts = [f"{prose(rng, 40)} {item} {prose(rng, 40)}", f"{prose(rng, 30)}, {changed}.", f"{prose(rng, 30)} {mixed}", prose(rng, 200), None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, prose(rng, 30)), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.find_contamination(docs_of(spark, texts), benchmark).collect()}
    assert found == {(0, 1): True, (1, 1): False}
    assert decontamination.drop_contaminated(docs_of(spark, texts), benchmark).count() == 4
    assert decontamination.find_contamination(docs_of(spark, []), benchmark).count() == 0


def test_contamination_of_items_full_of_values(spark):
    few = "Anna has 12 apples, Ben has 7 pears, Carl has 9 plums, Dora has 4 figs."
    none = "Add 12, 7, 15, 22, 9, 31, 4, 18 and 5, 16, 3, 11."
    rng = random.Random(9)
    around = lambda text: f"{prose(rng, 30)}. {text} {prose(rng, 30)}"
    changed = few.replace("12", "30").replace("Ben", "Bob").replace("9", "8")
    texts = [around(few), around(changed), around(none), around("Anna has 3 apples, Ben has 2 pears."), around("1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13")]
    benchmark = spark.createDataFrame([(1, few), (2, none)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.share, r.verbatim) for r in decontamination.find_contamination(docs_of(spark, texts), benchmark).collect()}
    assert found == {(0, 1): (1, True), (1, 1): (1, False), (2, 2): (1, True)}


def test_contamination_by_items_held_twice(spark):
    item = "If Tom buys 12 apples for 3 dollars and sells them for 5 dollars how much money does Tom make with all 12 apples"
    others = [item.replace("12", a).replace("3", b).replace("Tom", c) for a, b, c in (("40", "7", "Tim"), ("60", "8", "Joe"))]
    others[1] = others[1].replace("for 5", "for about 5")
    twin = "Then Ann has 12 red apples in her bag, then Ben has 7 red apples in his bag, then Cid has 9 red apples in his bag"
    texts = [f"{item}. {others[0]}.", ". ".join(others), f"{others[1]}. {others[1].replace('60', '61')}.", twin, item.replace("all 12", "all 13")]
    benchmark = spark.createDataFrame([(1, item), (2, twin)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.find_contamination(docs_of(spark, texts), benchmark).collect()}
    assert found == {(0, 1): True, (1, 1): False, (2, 1): False, (3, 2): True}


def test_contamination_by_short_items(spark):
    items = ["What is the capital of France?", "Name 3 rivers.", "How far is the moon from here?"]
    rng = random.Random(10)
    texts = [f"{prose(rng, 20)} {items[0]} {prose(rng, 20)}", f"{prose(rng, 20)}. {items[1]}", items[2], "Now name 4 rivers. What is the capital of Spain?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.share, r.verbatim) for r in decontamination.find_contamination(docs_of(spark, texts), benchmark).collect()}
    assert found == {(i, i): (1, True) for i in range(3)}


def test_language_held_out(spark):
    rng = random.Random(2)
    speak = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(40))
    rows = [(i, speak("abcdefg" if i % 2 else "eghijkü"), "x" if i % 2 else "y") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "12 34", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id < 120"))
    got = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and got[900].lang_pred == got[901].lang_pred == "und"
    assert {r.lang_pred for r in language.identify_language(docs, None).collect()} == {"und"}


def test_quality_held_out(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 120) if i % 3 else " ".join(w.upper() + "!!" for w in prose(rng, 60).split()), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = quality.train_quality_model(docs.where("doc_id < 150"))
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((got[i] >= 0.3) == bool(q) for i, _, q in rows) and got[900] == got[901] > 0.3


def test_quality_learns_from_all_of_each_text():
    rng = random.Random(7)
    rows = [(f"start{i:03} {prose(rng, 400)} end{i:03}", i % 2) for i in range(80)]
    model = quality.fit(pd.DataFrame(rows, columns=["text", "quality"]), dictionary_bytes=2000)
    for held in (model.good, model.bad):
        starts, ends = (re.findall(rb"%s(\d{3})" % mark, held) for mark in (b"start", b"end"))
        assert starts == ends and len(ends) == 20


def test_language_model_probabilities(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FREQUENT", 30)
    rng = random.Random(7)
    texts = [None, "", "Ab ab", *(prose(rng, rng.randrange(1, 300)) for _ in range(60)), "unseen wordz"]
    docs = docs_of(spark, texts)
    got = {r.doc_id: r for r in mixing.score_documents(docs, docs.where("doc_id < 50")).collect()}
    tokens = {i: [*re.findall(r"\S+", (t or "").lower()), None] for i, t in enumerate(texts)}
    counts = Counter(w for i in range(50) for w in tokens[i])
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].score < 0


def test_repeated_rows_and_order_of_words(spark):
    rng = random.Random(9)
    training = docs_of(spark, [" ".join([prose(rng, 60)] * rng.randint(1, 3)) for _ in range(60)])
    text = prose(rng, 80)
    words = (text + " " + text).split()
    rows = [(1, text), (1, text), (1, text + " " + text), (None, " ".join(rng.sample(words, len(words)))), (2, "rare1 rare2")]
    got = mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), training).collect()
    once, again, twice, mixed = sorted((r for r in got if r.doc_id != 2), key=lambda r: -r.score)
    assert once[1:] == again[1:] and (once.n_tokens, twice.n_tokens, mixed.n_tokens) == (81, 161, 161)
    assert twice.score > 1.3 * once.score and mixed.score < 1.6 * once.score  # scores are negative
    assert math.isclose(twice.base_score, mixed.base_score) and twice.n_known == mixed.n_known


def test_guesses_equal_a_search():
    rng = random.Random(4)
    texts = [[rng.randrange(4) for _ in range(rng.choice([0, 1, 2, 90]))] for _ in range(40)]
    first = np.cumsum([0, *map(len, texts)])
    found = mixing.guesses(np.array([w for t in texts for w in t], np.uint64) + np.uint64(7), first)
    told = set()
    for order, (at, kind, right) in zip(mixing.BEFORE, found, strict=True):
        expected, hits = {}, set()
        for start, text in zip(first.tolist(), texts):
            streak = 0
            for i in range(len(text)):
                earlier = [j for j in range(order, i) if i >= order and text[j - order : j] == text[i - order : i]]
                hit = bool(earlier) and text[earlier[-1]] == text[i]
                if earlier and start + i not in told:
                    row = min(math.ceil(math.log2(streak + 1)), mixing.STREAKS - 1)
                    expected[start + i] = ((min(len(earlier), mixing.TIMES) - 1) * mixing.STREAKS + row, hit)
                streak = streak + 1 if hit else 0
                hits |= {start + i} if hit else set()
        told |= hits
        assert dict(zip(at.tolist(), zip(kind.tolist(), right.tolist()))) == expected


def test_styles_come_from_all_texts(spark):
    texts = [f"aaa{chr(99 + i % 20)}aabb" for i in range(4500)]
    again, centres = mixing.learn_texts(docs_of(spark, [*texts, None, ""]))
    assert again.shape == (2, 18) and len(centres) == 1
    assert np.allclose(centres[0], mixing.letter_shares(pa.array(texts)).mean(axis=0), atol=1e-5)


def test_a_frequent_word_counts_in_full():
    """The correcting map sees every bit of a word as often as the word comes."""
    counts = np.ones((len(mixing.ORDERS), 1 << mixing.TABLE_BITS, 2), np.float32)
    model = mixing.Model(np.zeros((1, 256)), mixing.letter_code(np.ones(256)), counts, mixing.new_mixer(), 0.01, np.zeros((2, 18)))
    one = np.array([0])
    word, mixer = mixing.Spelling(np.frombuffer(b"a", np.uint8), one, one + 1, one, one), mixing.new_mixer()
    mixing.learn(mixer, model, word, np.array([1_000_000]))
    assert mixer.seen.sum() == 1_000_000 * len(mixing._bits(word, model.code)[1])


def test_spellings_share_one_probability():
    """All words of two letters, and those that go on, have no more than probability 1 together."""
    letters = np.ones(256)
    code = mixing.letter_code(letters * 1e-9 + np.isin(np.arange(256), [0, 97, 98]) * 1.0)
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 9, (len(mixing.ORDERS), 1 << mixing.TABLE_BITS, 2)).astype(np.float32)
    model = mixing.for_scoring(mixing.Model(np.zeros((1, 256)), code, counts, mixing.new_mixer(), 0.01, np.zeros((2, 18))))
    words = ["".join(w) for n in range(9) for w in itertools.product("ab", repeat=n)]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    end = np.cumsum([len(w) for w in words])
    start = end - [len(w) for w in words]
    spelled = mixing.Spelling(data, start, end, np.zeros(len(words), int), end)
    assert 0.5 < (10 ** mixing.word_scores(model, spelled)).sum() <= 1 + 1e-9


def test_word_hashes_ignore_position_and_case():
    from drivelog.llm.text import words_of

    found = words_of(pa.array(["one Two", None, "", "two\x0bONE two"]))
    a, b = found.hash[:2]
    assert found.hash.tolist() == [a, b, b, a, b] and found.first.tolist() == [0, 2, 2, 2, 5]


def test_remembered_scores_are_the_same(monkeypatch):
    rng = random.Random(9)
    centres = np.zeros((1, 256))
    counts = np.random.default_rng(1).integers(0, 9, (len(mixing.ORDERS), 1 << mixing.TABLE_BITS, 2)).astype(np.float32)
    model = mixing.for_scoring(mixing.Model(centres, mixing.letter_code(np.ones(256)), counts, mixing.new_mixer(), 0.01, np.zeros((2, 18))))
    for most in (10**6, 20):
        monkeypatch.setattr(mixing, "REMEMBERED", most)
        memory = {}
        for _ in range(4):
            words = mixing._distinct(pa.array([prose(rng, 30), None]), centres)[0]
            assert np.allclose(mixing.remembered_scores(model, words, memory), mixing.word_scores(model, words))


LONG = "This sentence of the article is long and says, in many words, what happened there. " * 6


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'><article>{}</article><div class='sidebar'>Also read this.</div></div>",
    "<div class='post no-comments'>{}</div>",
    "<form action='/'>{}<div class='share'>Share this</div></form>",
    "<div class='comments-open page'><main>{}</main><div id='comments'><p>Nice.</p></div></div>",
    "<div><a href='/'>Home</a> <a href='/n'>News</a></div><div id='post'>{}</div>",
])
def test_main_text_whatever_the_elements_are_called(page):
    parts = f"<h1>Title</h1><div class='lead'>A short start.</div><div class='body'><p>{LONG}</p><p>x <math><mi>y</mi></math></p><section id='related-work'><p>{LONG}</p></section></div>"
    expected = " ".join(f"Title A short start. {LONG} x y {LONG}".split())
    assert content.main_text(f"<html><body>{page.format(parts)}</body></html>") == expected


def test_text_ratios_choose_the_article(monkeypatch):
    boxes = "".join(f"<div><b>Box</b> <i>{i}</i> <b>of</b> <i>tags</i></div>" for i in range(12))
    page = f"<body><div>{boxes}</div><div><p>{LONG}</p><p>{LONG}</p></div><div>{boxes}</div></body>"
    assert content.main_text(page) == " ".join((LONG * 2).split())
    for wrong in (0.0, 1e9):
        monkeypatch.setattr(content, "threshold", lambda ratio, value=wrong: value)
        assert content.main_text(page) != " ".join((LONG * 2).split())


def test_a_value_has_one_pseudonym_in_every_spelling():
    # Personal values and credentials here are made up for the test.
    tool = pseudonyms.Pseudonymiser(b"k")
    signs = lambda text: re.sub(r"[^0-9a-z]", "", text.lower())
    same = [
        ("+15551234567", "+1 555 123 4567", "+1-555-123-4567", "+1 (555) 123-4567"),
        ("+4930123456789", "+49 30 1234 56789"[:17], "+49-30-1234-56789"[:17]),
        ("4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"),
        ("1999-12-31", "1999/12/31"), ("1850-01-02", "1850/01/02"), ("31/12/1999", "31.12.1999"),
        ("ab12" * 40, "AB12" * 40), ("ann.ö@site.org", "Ann.Ö@site.org"),
    ]
    for spellings in same:
        new = [tool.text(f"so {value} it is")[3:-6] for value in spellings]
        assert len({signs(n) for n in new}) == 1 and not set(new) & set(spellings), (spellings, new)
        assert [re.sub(r"\w", "x", n) for n in new] == [re.sub(r"\w", "x", v) for v in spellings]
    assert tool.text("call 555-123-4567.")[5:-1].replace("-", "") == tool.text("+15551234567")[2:]
    for value in ("AKIA" + "ABCD1234" * 2, "2001:db8::8a2e:370:7334"):
        assert value not in tool.text(f"key {value}.")
    assert tool.text("2001:db8:0:0:0:8a2e:370:7334") == tool.text("2001:DB8::8a2e:370:7334")
    for kept in ("at 12:30:45 or ::1", "std::vector", "a::b", "1.2.3", "sk-learn-is-a-library-of-its-own"):
        assert tool.text(kept) == kept
    assert len({tool.text(f"{c}a@x.org") for c in "aäâöüé"}) == 6
