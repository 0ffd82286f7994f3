"""Main text of web pages by a maximum-scoring region.

A page is read as a row of events: words and tags.  Words score positive and
tags negative, each with a weight learned from pages whose markup already
names the article; the contiguous run with the greatest sum is the content
region.  Inside it, elements that never hold article text (menus, adverts,
forms, comments, scripts) are left out and the rest is joined block by block.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import append_columns, text_of

# Elements whose whole content is left out.
SKIPPED = frozenset("""script style noscript template svg math canvas iframe object audio video head title
nav header footer aside form button select option textarea input label dialog menu""".split())
# Skipped elements whose content is raw text, in which nothing but the end tag is markup.
RAW = frozenset("script style textarea title iframe noscript".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
# Elements that run within a line of text; every other tag ends a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q
ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements that stand in a paragraph without ending it.
WITHIN_TEXT = RAW | frozenset("noscript template svg math canvas object audio video button select option input label".split())
# What class, id and role attributes call an element that is never article text.
BOILERPLATE_NAMES = frozenset("""ad ads advert adverts advertisement advertisements sponsor sponsored promo banner
cookie cookies consent notice disclaimer popup modal overlay nav navbar breadcrumb breadcrumbs sidebar footer masthead
comment comments respond disqus newsletter subscribe signup pagination pager toolbar widget complementary
contentinfo""".split())
# Names that a section of an article may have as well: left out unless the element reads as prose.
TOPIC_NAMES = frozenset("""header menu navigation search related recommended share sharing social subscription
advertising""".split())
# Parts of a name that say how an element is laid out, not what it holds.
LAYOUT_PARTS = frozenset("""area bar block bottom box button buttons container group inner item items left link links list
outer panel posts right row section slot stories thread top unit wrap wrapper""".split())
# Names that tell of something beside or inside the element: "with-sidebar".
STATE_PARTS = frozenset("has with no without is".split())
# With these, a header is the title of an article: "entry-header".
TITLE_PARTS = frozenset("entry post article story page content".split())
# Unlinked words from which on an element reads as prose, if they outnumber the linked ones.
PROSE_WORDS = 20

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are never left out by their name.
ALWAYS_KEPT = HEADINGS | {"html", "body", "article", "main"}
# Elements that end where one of the second group starts, unless one of the third lies between.
IMPLIED_ENDS = [({"li"}, {"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dt", "dd"}, {"dl"}), ({"tr"}, {"tr"}, {"table"}),
                ({"td", "th"}, {"td", "th", "tr"}, {"table"}), ({"option"}, {"option"}, {"select"})]

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[A-Za-z/!?][^>]*(?:>|\Z)"
    r"|<", re.S)
ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")

# Blocks that text is made of; with inline tags, they cost a region next to nothing.
TEXT_BLOCKS = frozenset("block p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table tbody tr td th figure figcaption".split())

# Weights of events that no labelled page showed, and of those inside elements
# that are left out anyway.
DEFAULT_WORD, DEFAULT_TAG, TEXT_TAG, SKIPPED_EVENT = 1.0, -3.0, -0.1, -0.1
# The most a word may weigh, so that a short notice does not outweigh the tags around it.
MOST_WORD = 1.0


def boilerplate_name(attributes: str) -> str:
    """What the attributes call the element, if that is boilerplate, else an empty text.

    The last part of a name that is not mere layout says what the element is:
    "cookie-notice" is a notice and "ad-slot" an ad, but "related-work" is work.
    """
    found = ""
    for match in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        for name in "".join(match).split():
            parts = [part.lower() for part in NAME_PARTS.findall(name)]
            while len(parts) > 1 and parts[-1] in LAYOUT_PARTS:
                parts.pop()
            if not parts or not STATE_PARTS.isdisjoint(parts) or parts[-1] == "header" and not TITLE_PARTS.isdisjoint(parts):
                continue
            if parts[-1] in BOILERPLATE_NAMES:
                return parts[-1]
            if parts[-1] in TOPIC_NAMES:
                found = parts[-1]
    return found


class Element(NamedTuple):
    """An open element: its name, what its attributes call it, and the first event,
    words and linked words that were counted when it started."""

    name: str
    called: str
    event: int
    words: int
    linked: int


class OpenElements:
    """The open elements of a page, with the places of each name among them, so
    that no tag costs more time in a deeply nested page."""

    def __init__(self):
        self.stack: list[Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks = [-1]

    def last(self, names: Iterable[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def start(self, element: Element) -> None:
        self.places[element.name].append(len(self.stack))
        if element.name not in INLINE:
            self.blocks.append(len(self.stack))
        self.stack.append(element)

    def end_from(self, place: int) -> list[Element]:
        """Ends the element at ``place`` (none if negative) and all within it."""
        ended = self.stack[place:] if place >= 0 else []
        for element in reversed(ended):
            self.places[element.name].pop()
            if element.name not in INLINE:
                self.blocks.pop()
            self.stack.pop()
        return ended

    def ended_by_start(self, name: str) -> int:
        """Place of the element that the start of ``name`` ends, as a paragraph ends at the next block."""
        if name not in INLINE and name not in WITHIN_TEXT and self.last(["p"]) == self.blocks[-1]:
            return self.blocks[-1]
        for ended, starts, between in IMPLIED_ENDS:
            if name in starts and (place := self.last(ended)) > self.last(between):
                return place
        return -1

    def ended_by_end(self, name: str) -> int:
        """Place of the element that an end tag closes; inline ones do not reach out of their block."""
        place = self.last([name])
        return place if name not in INLINE or place > self.blocks[-1] else -1


def events(page: str) -> list[tuple[str, str, bool]]:
    """The page as (kind, text, kept): kind is ``word`` for a piece of text and
    the tag's name (with a leading / for an end tag) for markup, or ``block`` for
    a container within an ``article``, which is no sign of the article's end.
    ``kept`` is false inside elements that never hold article text.

    An element that holds the page's ``main`` or an ``article`` with a title is
    kept whatever it is called, and so is a header with a heading in an article.
    """
    found: list[tuple[str, str]] = []
    changes: Counter[int] = Counter()  # of the number of left-out elements around an event
    tree = OpenElements()
    words = linked = 0
    content = heading = -1  # last event that started main or a titled article, and a heading

    def add_text(text: str) -> None:
        nonlocal words, linked
        found.append(("word", text))
        n = len(text.split())
        words += n
        linked += n if tree.places["a"] else 0

    def add_tag(name: str, slash: str = "") -> None:
        inner = tree.places["article"] and name not in INLINE and name not in TEXT_BLOCKS and name != "article"
        found.append((slash + ("block" if inner else name), ""))

    def left_out(element: Element, in_article: bool) -> bool:
        if content > element.event:
            return False
        if "header" in (element.name, element.called) and in_article and heading > element.event:
            return False
        if element.name in SKIPPED or element.called in BOILERPLATE_NAMES:
            return True
        own_links = linked - element.linked
        unlinked = words - element.words - own_links
        return bool(element.called) and not (unlinked >= PROSE_WORDS and unlinked > own_links)

    def end_from(place: int) -> None:
        article = tree.last(["article", "main"])
        for at, element in enumerate(tree.end_from(place), place):
            if (element.called or element.name in SKIPPED) and left_out(element, 0 <= article < at):
                changes[element.event] += 1
                changes[len(found)] -= 1

    at = 0
    while match := TOKEN.search(page, at):
        if match.group(0) == "<":  # a bare sign, not markup
            add_text(page[at:match.end()])
            at = match.end()
            continue
        if match.start() > at:
            add_text(page[at:match.start()])
        at = match.end()
        name = (match.group(2) or "").lower()
        if not name:
            continue
        if match.group(1):
            add_tag(name, "/")
            end_from(tree.ended_by_end(name))
            continue
        end_from(tree.ended_by_start(name))
        if name in HEADINGS:
            heading = len(found)
        if name == "main":
            content = len(found)
        elif name == "h1" and tree.places["article"]:
            content = max(content, tree.stack[tree.places["article"][-1]].event)
        add_tag(name)
        if name not in VOID and not match.group(3).endswith("/"):
            called = "" if name in ALWAYS_KEPT else boilerplate_name(match.group(3))
            tree.start(Element(name, called, len(found) - 1, words, linked))
            if name in RAW:
                end = re.compile(rf"</{name}\b", re.I).search(page, at)
                at = end.start() if end else len(page)
    if at < len(page):
        add_text(page[at:])
    end_from(0 if tree.stack else -1)
    around = accumulate(changes.get(i, 0) for i in range(len(found)))
    return [(kind, text, not n) for (kind, text), n in zip(found, around)]


def event_words(kind: str, text: str) -> int:
    return len(text.split()) if kind == "word" else 1


def best_region(scores: np.ndarray) -> tuple[int, int]:
    """First and end event of the contiguous run with the greatest sum
    (the earliest, longest one on ties); an empty run if no score is positive."""
    if not len(scores) or scores.max() <= 0:
        return 0, 0
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    gain = sums[1:] - np.minimum.accumulate(sums)[:-1]
    best = gain.max()
    end = int(np.flatnonzero(gain >= best - 1e-9)[-1]) + 1
    start = int(np.flatnonzero(sums[:end] <= sums[:end].min() + 1e-9)[0])
    return start, end


def region_text(page_events: list[tuple[str, str, bool]]) -> str:
    """Kept text, one line per block, white space within a block as one blank."""
    blocks, block = [], []
    for kind, text, kept in page_events:
        if kind == "word":
            if kept:
                block.append(text)
        elif kind.lstrip("/") == "br":
            block.append(" ")
        elif kind.lstrip("/") not in INLINE:
            blocks.append(block)
            block = []
    blocks.append(block)
    lines = (SPACE.sub(" ", html.unescape("".join(b))).strip() for b in blocks if b)
    return "\n".join(line for line in lines if line)


def tag_weight(kind: str, weights: dict[str, float]) -> float:
    name = kind.lstrip("/")
    return weights.get(kind, TEXT_TAG if name in INLINE or name in TEXT_BLOCKS else DEFAULT_TAG)


def event_scores(page_events: list[tuple[str, str, bool]], weights: dict[str, float]) -> np.ndarray:
    """A score per event.  What is left out within an article costs nothing, so
    that the text behind a long insert stays in the region."""
    word = weights.get("word", DEFAULT_WORD)
    scores, articles = [], 0
    for kind, text, kept in page_events:
        articles += (kind == "article") - (kind == "/article")
        if not kept:
            scores.append(0.0 if articles > 0 else SKIPPED_EVENT)
        else:
            scores.append(word * len(text.split()) if kind == "word" else tag_weight(kind, weights))
    return np.array(scores)


def extract(page: str, weights: dict[str, float]) -> str:
    page_events = events(page)
    start, end = best_region(event_scores(page_events, weights))
    return region_text(page_events[start:end])


def fit_weights(pages: DataFrame, html_column: str = "html", page_id: str = "page_id",
                sample_pages: int = 2000) -> dict[str, float]:
    """Event weights from labelled pages: those with exactly one ``article``.

    Counts, over about ``sample_pages`` pages (chosen by a hash of their id),
    how often each event stands inside and outside the article and takes the
    smoothed log odds.  Text outside scores against a region, so words are
    kept positive and tags negative; without labelled pages the result is
    empty and the defaults hold.
    """
    def count(batches):
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                within = False
                for kind, text, kept in events(page):
                    if kind == "/article":
                        within = False
                    if kept:
                        (inside if within else outside)[kind] += event_words(kind, text)
                    if kind == "article":
                        within = True
        names = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
                                          pa.array([outside[n] for n in names], pa.int64())], names=["event", "inside", "outside"])

    share = min(1.0, sample_pages / max(1, pages.count()))
    one_article = F.length(html_column) - F.length(F.replace(F.lower(html_column), F.lit("<article"), F.lit(""))) == len("<article")
    labelled = (pages.where(F.pmod(F.xxhash64(page_id), F.lit(1 << 62)) < int(share * (1 << 62)))
                .where(one_article).select(html_column))
    counts = (labelled.mapInArrow(count, "event string, inside long, outside long")
              .groupBy("event").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .orderBy(F.desc(F.col("inside") + F.col("outside"))).limit(1000).collect())
    total_in = sum(r["inside"] for r in counts) + 1
    total_out = sum(r["outside"] for r in counts) + 1
    odds = {r["event"]: float(np.log((r["inside"] + 1) / total_in) - np.log((r["outside"] + 1) / total_out)) for r in counts}
    return {k: min(max(v, 0.5), MOST_WORD) if k == "word" else max(min(v, -0.05), DEFAULT_TAG) for k, v in odds.items()}


def extract_text(pages: DataFrame, weights: dict[str, float], html_column: str = "html",
                 output: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page in ``output`` (replaced if present).

    Null or empty html, and pages without a word outside boilerplate, give an
    empty text.  Cut-off pages are read to their end.
    """
    pages = pages.drop(output)
    at = pages.columns.index(html_column)

    def start():
        return lambda batch: [[extract(text_of(x), weights) for x in batch.column(at).to_pylist()]]

    return append_columns(pages, [T.StructField(output, T.StringType())], start)
