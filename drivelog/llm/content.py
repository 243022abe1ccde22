"""Main text of web pages from the text-to-tag ratio of their lines.

The standard library's parser streams a page's events. Block elements end a line; a line's ratio
is its text length by its number of tags. The ratios are smoothed with a Gaussian, two clusters of
them give a threshold, and the lines above it vote, by text length, for the element that holds the
article. Elements around it join as long as they add headings or more such lines. All lines count then, short
ones too, except those of menus, page headers, footers, sidebars, notices, adverts, forms and reader comments.

Class names that speak of such things are only a hint: an element with most of the page's text is no sidebar,
whatever it is called.

Defined cases: null or empty pages, and pages without text, give the empty text. Unclosed and
crossed tags are tolerated. Very long pages are read whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements whose text is never part of an article.
SILENT = frozenset(
    "nav footer aside head title script style noscript template iframe object svg button select textarea "
    "datalist dialog menu canvas audio video".split()
)
#: Elements that can hold an article.
HOLDERS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that name something other than the article.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary|contentinfo|"
    r"cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|"
    r"related(?=$|\s|[_-](?:articles?|links?|posts?|stories))|replies|respond|search|share|sharing|sidebar|signup|skip|social|sponsor(?:ed)?|subscribe|toolbar|"
    r"widgets?)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Starts of class names that say what a page has or lacks, not what the element is.
ABOUT_PAGE = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without|hide|show)[_-]\S+", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Share of a page's text that shows an element to be more than an aside.
MOST = 0.7
#: Lines on either side that the smoothing reaches.
REACH = 2
BELL = np.exp(-0.5 * np.arange(-REACH, REACH + 1) ** 2)
BELL /= BELL.sum()


class Line(NamedTuple):
    text: str
    tags: int
    holder: int
    hint: int
    heading: bool
    linked: int


class Open(NamedTuple):
    """An open element: whether its text counts, its holder, and the innermost element that a hint calls an aside."""

    tag: str
    silent: bool
    holder: int
    hint: int


class Lines(HTMLParser):
    """The lines of a page with the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Open("", False, 0, 0)]
        self.holders: list[int] = [-1]  # the holder around each holder
        self.hints: list[int] = [-1]  # likewise for elements with a hint; 0 stands for the page
        self.articles: set[int] = set()
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = self.linked = self.links = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            top = self.stack[-1]
            self.lines.append(Line(text, self.tags, top.holder, top.hint, top.tag in HEADINGS, self.linked))
            self.tags = 0
        self.text.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        self.links += tag == "a"
        _, silent, holder, hint = self.stack[-1]
        inside_article = holder in self.articles
        silent = silent or tag in SILENT
        hinted = tag == "form" or tag == "header" and not inside_article
        if not silent and attrs and tag not in ("html", "body", "article", "main"):
            hinted = hinted or any(k in ("class", "id", "role") and v and ASIDE_WORDS.search(ABOUT_PAGE.sub("", v)) for k, v in attrs)
            silent = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs) or hinted and tag not in BLOCKS
        if hinted and not silent:
            self.hints.append(hint)
            hint = len(self.hints) - 1
        if tag in HOLDERS:
            self.holders.append(holder)
            holder = len(self.holders) - 1
            if tag in ("article", "main") or inside_article:
                self.articles.add(holder)
        if tag in BLOCKS or tag in SILENT or silent:
            self.stack.append(Open(tag, silent, holder, hint))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        self.links -= tag == "a" and self.links > 0
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag in ("article", "main", "body") and tag in ("p", "li", "dd", "dt", "td", "tr"):
                return

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].silent:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def without_asides(self) -> list[Line]:
        """The lines outside elements that are called asides and do not hold most of the page's text."""
        size = [0] * len(self.hints)
        for line in self.lines:
            size[line.hint] += len(line.text)
        for hint in range(len(size) - 1, 0, -1):
            size[self.hints[hint]] += size[hint]
        counts = [True] * len(size)
        for hint in range(1, len(size)):
            counts[hint] = counts[self.hints[hint]] and size[hint] >= MOST * size[0]
        found, tags = [], 0
        for line in self.lines:
            tags += line.tags
            if counts[line.hint]:
                found.append(line._replace(tags=tags))
                tags = 0
        return found


def threshold(ratio: list[float]) -> float:
    """The value halfway between the centres of two clusters of ``ratio``."""
    middle = (min(ratio) + max(ratio)) / 2
    for _ in range(20):
        upper = [x for x in ratio if x > middle]
        if not upper or len(upper) == len(ratio):
            return middle
        above = sum(upper)
        before, middle = middle, (above / len(upper) + (sum(ratio) - above) / (len(ratio) - len(upper))) / 2
        if abs(middle - before) < 1e-6:
            return middle
    return middle


def main_text(html: str) -> str:
    """The article's text: lines joined by single spaces."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.without_asides()
    if not lines:
        return ""
    ratio = [len(line.text) / max(1, line.tags) for line in lines]
    smooth = np.convolve([ratio[0]] * REACH + ratio + [ratio[-1]] * REACH, BELL, mode="valid").tolist()
    least = threshold(smooth)
    votes: Counter[int] = Counter()
    speaks: set[int] = set()  # holders with lines above the threshold or headings
    for line, own, value in zip(lines, ratio, smooth, strict=True):
        if value >= least:
            votes[line.holder] += len(line.text)
        if min(own, value) >= least or line.heading:
            speaks.add(line.holder)
    enough = 0.8 * votes.total()
    for holder in range(len(page.holders) - 1, 0, -1):  # holders come after those around them
        votes[page.holders[holder]] += votes[holder]
    # The innermost element with nearly all of the chosen text, or the whole article around it.
    best = core = max((h for h in votes if votes[h] >= enough), default=0)
    around = _up(page, best)
    best = next((h for h in around if h in page.articles and page.holders[h] not in page.articles), best)
    if best not in page.articles:
        inside = _inside(page, core)
        for holder in around[1:]:
            wider = _inside(page, holder)
            if speaks & (wider - inside):
                best = holder
            inside = wider
    core, inside = _inside(page, best if best in page.articles else core), _inside(page, best)
    return " ".join(x.text for x in lines if x.holder in core or x.holder in inside and 2 * x.linked < len(x.text))


def _inside(page: Lines, holder: int) -> set[int]:
    found = {holder}
    for other in range(holder + 1, len(page.holders)):
        if page.holders[other] in found:
            found.add(other)
    return found


def _up(page: Lines, holder: int) -> list[int]:
    found = []
    while holder >= 0:
        found.append(holder)
        holder = page.holders[holder]
    return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html`` (replacing a column of that name)."""
    pages = pages.drop("text")
    names = pages.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(x.as_py() or "") for x in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*names, "text"])

    return pages.mapInArrow(run, pages.withColumn("text", F.lit("")).schema)
