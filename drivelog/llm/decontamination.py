"""Benchmark items found in documents, also when their numbers, names or units were changed.

Numbers, units and names become typed placeholders; what is left of a text is its template. Hashes
of template windows of documents are joined with those of benchmark items. Where one is found, the
whole item is compared with the document's words. The words behind the placeholders then have to
agree: each value of the item must stand for one value of the document, and the other way round.
That is asked of each occurrence, as a document may hold an item several times with other values.
Everything is DataFrame functions.

Defined cases: null and empty texts match nothing; an item shorter than a window is one shorter
window and is found only with its own words; equal items are reported each; empty tables give no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelog.session import stored

WINDOW = 8
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.5
#: Words by which one occurrence may shift against the item at once, where a value has more or fewer words.
SHIFT = 3
#: Benchmark windows that are sent to every executor; beyond, both sides are shuffled.
BROADCAST_WINDOWS = 1_000_000

#: Units that follow a number.
UNITS = (
    "%|°c|°f|cm|mm|km|m|kg|g|mg|lb|lbs|oz|l|ml|s|ms|h|min|kb|mb|gb|tb|hz|w|kw|kwh|v|usd|eur|gbp|cents?|dollars?|euros?|pounds?|"
    "percent|met(?:er|re)s?|miles?|feet|foot|inch(?:es)?|yards?|grams?|kilos?|kilograms?|tons?|lit(?:er|re)s?|gallons?|"
    "seconds?|minutes?|hours?|days?|weeks?|months?|years?|degrees?"
)
#: Marks put before a word that fills a slot; below all printable characters.
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"


def template_words(text: Column) -> Column:
    """Lower-case words without punctuation; a word that fills a slot has the slot's mark before it.

    A name is a capitalised word inside a sentence. Each pattern starts with what fails at most letters.
    """
    marked = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;] )", NAME)
    marked = F.regexp_replace(marked, r"(?=[$€£]?\p{N})(?<![\p{L}\p{N}.,])[$€£]?", NUMBER)
    marked = F.regexp_replace(marked, rf"(?i)(?<=\p{{N}} )(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", UNIT)
    plain = F.regexp_replace(F.lower(marked), r"(?![a-z ])[^\p{L}\p{N}\s\x01-\x03]+", "")
    return F.split(F.trim(F.regexp_replace(plain, r"\s+", " ")), " ")


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once for a row.

    The optimiser would otherwise copy an expression into the functions that run for every element
    of an array, and evaluate it anew each time; it does not look through ``inline``.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _worded(df: DataFrame, key: str) -> DataFrame:
    """``key`` and the template ``words`` of each text that has any."""
    df = df.where(F.length(F.trim("text")) > 0).select(key, "text")
    return _computed(df, words=template_words(F.col("text"))).drop("text")


def _own(word: Column) -> Column:
    """A template word without the mark of its slot."""
    return F.translate(word, NUMBER + UNIT + NAME, "")


def _windows(df: DataFrame, size: int, literal: bool = False) -> DataFrame:
    """``df`` with the place ``at`` and the hash of every window of ``size`` words.

    The hash is that of the template, or of the window's own words if ``literal``.
    """
    template = lambda w: F.when(w < "\x04", F.substring(w, 1, 1)).otherwise(w)
    hashed = _computed(df, hashes=F.transform("words", lambda w: F.xxhash64(_own(w) if literal else template(w))))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, size)))
    return hashed.select(*df.columns, F.posexplode(windows).alias("at", "window"))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_WINDOWS else df


def _places(docs: DataFrame, items: DataFrame, size: int, least_share: float) -> DataFrame:
    """Where items may lie: ``doc_id``, ``item_id``, its length ``n`` and ``first``, the place of its first word.

    Windows that are mostly slots would match any list of numbers, so they are looked up by their own
    words. That is only needed for items that have so many of them that a copy may hold no others.
    Items shorter than a window are looked up by their own words too, in windows of their length.
    """
    short = items.where(F.size("words") < size)
    items = items.where(F.size("words") >= size)
    words = F.slice("words", F.col("at") + 1, size)
    plain = F.size(F.filter(words, lambda w: w >= "\x04")) * 2 > F.size(words)
    windows = _windows(items, size).withColumn("plain", plain)
    slotted = windows.groupBy("item_id").agg(F.avg(F.when(F.col("plain"), 0).otherwise(1)).alias("part"))
    slotted = items.join(slotted.where(F.col("part") >= least_share).select("item_id"), "item_id")
    anchors = [(size, False, windows.where("plain")), (size, True, _windows(slotted, size, literal=True).where(~plain))]
    for (length,) in short.select(F.size("words")).distinct().collect():
        anchors.append((length, True, _windows(short.where(F.size("words") == length), length, literal=True)))
    found = []
    for length, literal, own in anchors:
        own = stored(own.select("item_id", F.size("words").alias("n"), F.col("at").alias("item_at"), "window"), "windows")
        if (rows := own.count()) or not literal:
            at = _windows(_worded(docs, "doc_id"), length, literal).select("doc_id", "at", "window")
            found.append(at.join(_small(own, rows), "window").select("doc_id", "item_id", "n", (F.col("at") - F.col("item_at")).alias("first")))
    return reduce(DataFrame.union, found).distinct()


def _compared(docs: DataFrame, items: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """Each place with ``found``, the item's windows that the document holds there, and the values in their ``slots``."""
    by_doc = stored(places.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "n", "first")).alias("places")), "places")
    docs = docs.select("doc_id", "text").join(_small(by_doc, by_doc.count()), "doc_id")
    docs = _computed(docs, words=template_words(F.col("text"))).select("doc_id", "words", F.inline("places"))
    # A document may begin inside the item.
    docs = docs.withColumn("skipped", F.greatest(-F.col("first"), F.lit(0)))
    part = lambda words, start: F.slice(words, start + F.col("skipped") + 1, F.col("n") - F.col("skipped"))
    docs = docs.select("doc_id", "item_id", "n", "first", "skipped", part("words", F.col("first")).alias("doc"))
    both = docs.join(_small(items, items.count()), "item_id").withColumn("item", part("words", F.lit(0))).drop("words")
    both = _computed(both, pairs=F.arrays_zip("item", "doc")).drop("item", "doc")
    filled = lambda p: (p["item"] < "\x04") & (F.substring(p["item"], 1, 1) == F.substring(p["doc"], 1, 1))
    alike = lambda p: (_own(p["item"]) == _own(p["doc"])) | (F.col("n") >= size) & filled(p)
    both = _computed(both, same=F.transform("pairs", lambda p: F.coalesce(alike(p), F.lit(False))))
    starts = F.sequence(F.lit(1), F.greatest(F.size("same") - size + 1, F.lit(1)))
    whole = F.size("same") >= F.least(F.lit(size), "n")
    both = _computed(both, starts=F.filter(starts, lambda i: whole & ~F.array_contains(F.slice("same", i, size), False)))
    slots = F.flatten(F.transform("starts", lambda i: F.filter(F.slice("pairs", i, size), lambda p: p["item"] < "\x04")))
    slots = F.transform(slots, lambda p: F.struct(_own(p["item"]).alias("item"), _own(p["doc"]).alias("doc")))
    return both.select(
        "doc_id",
        "item_id",
        "first",
        F.greatest(F.col("n") - size + 1, F.lit(1)).alias("windows"),
        F.transform("starts", lambda i: i + F.col("skipped")).alias("found"),
        F.array_distinct(slots).alias("slots"),
    )


def _occurrences(places: DataFrame) -> DataFrame:
    """Each place once for every ``occurrence`` that it may be part of.

    That is the place alone, as an item may resemble itself some words on; places near each other,
    where values have more or fewer words than the item's; and all of the document, where other
    text comes between the parts of the item.
    """
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("first").over(in_order) > SHIFT, F.lit(True)).cast("int")
    run = places.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order))
    kinds = [("place", F.col("first")), ("run", F.col("run")), ("document", F.lit(0))]
    each = F.array(*[F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in kinds])
    return run.withColumn("occurrence", F.explode(each)).drop("apart", "run")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the item or a variant of it.

    ``share`` is the part of the item's windows found, in the fullest occurrence; ``verbatim`` says
    that all slots hold the item's own values there.
    """
    items = stored(_worded(benchmark, "item_id"), "benchmark")
    places = _compared(docs, items, _places(docs, items, size, least_share), size)
    union = lambda c: F.array_distinct(F.flatten(F.collect_list(c)))
    values = lambda side: F.size(F.array_distinct(F.transform("slots", lambda p: p[side])))
    verbatim = F.forall("slots", lambda p: p["item"] == p["doc"])
    return (
        _occurrences(places)
        .groupBy("doc_id", "item_id", "occurrence")
        .agg(F.size(union("found")).cast("long").alias("matched"), F.first("windows").alias("windows"), union("slots").alias("slots"))
        .withColumn("share", F.col("matched") / F.col("windows"))
        .where((F.col("share") >= least_share) & (values("item") == F.size("slots")) & (values("doc") == F.size("slots")))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("matched", "share", verbatim.alias("verbatim"))).alias("fullest"))
        .select("doc_id", "item_id", "fullest.*")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item or a variant of it."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
