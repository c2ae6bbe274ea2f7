"""The main text of web pages from flat text blocks.

A page is read as a flat list of text blocks. Each has its number of words, its
link density, those of its neighbours, and what its surroundings are marked as.
A decision tree trained on a small labelled table tells content from the rest;
it is compiled into a Spark expression that filters the blocks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelrank.session import ship_package

# Elements that end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section
summary table tbody td tfoot th thead title tr ul""".split())
# Elements whose text is never shown as text.
HIDDEN = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
# Elements around text that is not the page's own.
ASIDES = frozenset("aside dialog footer form menu nav search".split())
# Words in classes, ids and roles that say the same.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo
related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
# How classes begin that say what an element has or lacks, such as "has-sidebar" or "no-comments".
LAYOUT_STARTS = frozenset("has no with without".split())
# What the words of an element say: nothing, what it has or lacks, that it is an aside, or readers' comments.
UNMARKED, LAYOUT, ASIDE, COMMENTS = range(4)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# What an open element that needs no end tag is ended by.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option"}}

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "aside", "article"]
BLOCK_TYPE = "array<struct<text string, " + ", ".join(f"{name} double" for name in FEATURES) + ">>"

# Labelled blocks: FEATURES, then 1 for content. Link density is the share of words in links; aside and
# article say whether the block lies in an element marked as such.
LABELLED_BLOCKS = [
    # Paragraphs, headings and short lines of articles.
    (60, 0.0, 45, 0.0, 80, 0.0, 0, 1, 1), (8, 0.0, 0, 0.0, 60, 0.0, 0, 1, 1), (1, 0.0, 70, 0.0, 55, 0.0, 0, 1, 1),
    (2, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1), (45, 0.2, 30, 0.0, 3, 0.9, 0, 1, 1), (3, 1.0, 40, 0.0, 25, 0.0, 0, 1, 1),
    (12, 0.0, 6, 1.0, 30, 0.0, 0, 1, 1), (1, 0.0, 6, 0.0, 9, 0.1, 0, 1, 1), (25, 0.5, 12, 0.3, 14, 0.6, 0, 1, 1),
    # The same on pages that mark no article.
    (70, 0.0, 50, 0.0, 65, 0.0, 0, 0, 1), (35, 0.1, 8, 0.0, 40, 0.0, 0, 0, 1), (9, 0.0, 4, 1.0, 52, 0.0, 0, 0, 1),
    (22, 0.0, 60, 0.0, 7, 0.8, 0, 0, 1), (5, 0.0, 48, 0.0, 66, 0.0, 0, 0, 1), (16, 0.05, 25, 0.0, 31, 0.1, 0, 0, 1),
    (28, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (14, 0.0, 33, 0.0, 2, 1.0, 0, 0, 1),
    # Headings and short lines beside paragraphs on such pages.
    (2, 0.0, 60, 0.0, 70, 0.0, 0, 0, 1), (1, 0.0, 45, 0.0, 52, 0.0, 0, 0, 1), (3, 0.0, 12, 0.0, 9, 0.0, 0, 0, 1), (4, 0.0, 55, 0.0, 3, 0.0, 0, 0, 1),
    (2, 0.0, 3, 1.0, 64, 0.0, 0, 0, 1), (3, 0.0, 2, 1.0, 11, 0.0, 0, 0, 1), (4, 0.0, 0, 0.0, 75, 0.0, 0, 0, 1), (2, 0.0, 58, 0.0, 2, 1.0, 0, 0, 1),
    (1, 0.0, 10, 0.0, 4, 1.0, 0, 0, 1), (3, 0.0, 66, 0.0, 0, 0.0, 0, 0, 1), (1, 0.0, 2, 0.0, 57, 0.0, 0, 0, 1), (4, 0.0, 1, 1.0, 24, 0.0, 0, 0, 1),
    # Short lines between menus and other short lines.
    (1, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (4, 0.0, 1, 1.0, 1, 1.0, 0, 0, 0), (2, 0.0, 0, 0.0, 3, 1.0, 0, 0, 0), (3, 0.0, 4, 1.0, 0, 0.0, 0, 0, 0),
    (1, 0.0, 3, 0.0, 2, 0.0, 0, 0, 0), (4, 0.0, 2, 0.0, 3, 1.0, 0, 0, 0), (2, 0.0, 1, 1.0, 4, 0.0, 0, 0, 0), (3, 0.0, 2, 0.0, 0, 0.0, 0, 0, 0),
    (1, 0.0, 0, 0.0, 2, 0.0, 0, 0, 0), (4, 0.0, 3, 0.0, 4, 0.0, 0, 0, 0),
    # Menus, link lists and stray lines on such pages.
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (2, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0), (4, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0),
    (3, 1.0, 40, 0.0, 2, 1.0, 0, 0, 0), (6, 0.8, 3, 1.0, 5, 1.0, 0, 0, 0), (12, 0.9, 14, 0.9, 11, 0.8, 0, 0, 0),
    (30, 0.9, 2, 1.0, 4, 1.0, 0, 0, 0), (3, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0), (2, 0.0, 3, 0.0, 1, 1.0, 0, 0, 0),
    (4, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0), (7, 0.6, 45, 0.0, 0, 0.0, 0, 0, 0),
    (2, 1.0, 1, 1.0, 60, 0.0, 0, 0, 0), (3, 1.0, 2, 1.0, 44, 0.1, 0, 0, 0), (1, 1.0, 0, 0.0, 75, 0.0, 0, 0, 0), (5, 0.9, 58, 0.0, 61, 0.0, 0, 0, 0),
    # Adverts, notices, forms, footers, sidebars and readers' comments, wherever they stand.
    (9, 0.0, 1, 1.0, 12, 0.0, 1, 0, 0), (55, 0.0, 60, 0.0, 42, 0.0, 1, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0),
    (14, 0.1, 70, 0.0, 0, 0.0, 1, 0, 0), (33, 0.0, 5, 0.0, 40, 0.0, 1, 1, 0), (80, 0.0, 90, 0.0, 75, 0.0, 1, 1, 0),
    (6, 0.0, 50, 0.0, 45, 0.0, 1, 1, 0), (2, 0.5, 66, 0.0, 58, 0.0, 1, 1, 0), (21, 0.0, 20, 0.0, 22, 0.0, 1, 0, 0),
]


def marked_as(attributes: list[tuple[str, str | None]]) -> int:
    """What the classes, id and role of an element say."""
    found = UNMARKED
    for mark in " ".join(value for name, value in attributes if name in ("class", "id", "role") and value).lower().split():
        words = re.findall(r"[a-z]+", mark)
        if not ASIDE_WORDS.isdisjoint(words):
            found = max(found, LAYOUT if words[0] in LAYOUT_STARTS else ASIDE if COMMENT_WORDS.isdisjoint(words) else COMMENTS)
    return found


@dataclass(slots=True)
class Region:
    """An element that can decide whether text is the page's own."""

    parent: int
    tag: str
    aside: bool
    marks: int
    # Words outside links.
    words: int = 0


def aside_regions(regions: list[Region]) -> list[bool]:
    """Whether each region is aside, by its element, its words or what it lies in.

    Words do not count for regions around the page's own text: those that are or
    hold its longest article or main element, its first heading, or most of its
    words. Comments can be longer than the text, so they need the last two
    together. Words for what an element has or lacks count for none with an article.
    """
    numbers = range(1, len(regions))
    words, articles = [region.words for region in regions], [region.tag == "article" for region in regions]
    for i in reversed(numbers):
        words[regions[i].parent] += words[i]
        articles[regions[i].parent] |= articles[i]
    by_element, in_comments = [False] * len(regions), [False] * len(regions)
    for i in numbers:
        by_element[i] = by_element[regions[i].parent] or regions[i].aside
        in_comments[i] = in_comments[regions[i].parent] or regions[i].marks == COMMENTS

    def longest(tag: str) -> int:
        # Readers' comments are often articles too, but each is a small part of the page.
        return max((i for i in numbers if regions[i].tag == tag and not by_element[i] and (not in_comments[i] or 2 * words[i] > words[0])),
                   key=lambda i: (not in_comments[i], words[i]), default=0)

    def around(i: int) -> set[int]:
        found = {i}
        while i:
            i = regions[i].parent
            found.add(i)
        return found

    article, main = longest("article"), longest("main")
    own, kept = article or main, around(article) | around(main)
    inside = [own == 0] * len(regions)
    for i in numbers:
        inside[i] = i == own or inside[regions[i].parent]
    heading = around(min((i for i in numbers if regions[i].tag == "h1" and inside[i] and not by_element[i]), key=lambda i: (in_comments[i], i), default=0))
    aside = [False] * len(regions)
    for i in numbers:
        marks = regions[i].marks
        signs = (i in heading) + (inside[i] and 2 * words[i] > words[own])
        own_text = i in kept or signs >= (2 if marks == COMMENTS else 1) or marks == LAYOUT and articles[i]
        aside[i] = aside[regions[i].parent] or regions[i].aside or marks != UNMARKED and not own_text
    return aside


class BlockReader(HTMLParser):
    """Collects ``(text, words, link density, region, article)`` of each block, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, float, int, bool]] = []
        self.regions = [Region(0, "", False, UNMARKED)]
        # Open elements: (name, hidden, region, article).
        self.open: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
        self.text: list[str] = []
        self.linked, self.links = 0, 0

    def flush(self) -> None:
        words = "".join(self.text).split()
        if words:
            _, _, region, article = self.open[-1]
            self.blocks.append((" ".join(words), len(words), min(1.0, self.linked / len(words)), region, article))
            self.regions[region].words += max(0, len(words) - self.linked)
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.flush()
            self.links = 0
            while tag in ENDED_BY.get(self.open[-1][0], ()):
                self.open.pop()
        if tag in VOID or tag not in BLOCKS and tag not in HIDDEN:
            return
        _, hidden, region, article = self.open[-1]
        article = article or tag in ("article", "main")
        marks = marked_as(attributes) if attributes and tag not in ("html", "body", "main") else UNMARKED
        aside = tag in ASIDES or tag == "header" and not article
        if aside or marks or tag in ("article", "main", "h1"):
            self.regions.append(Region(region, tag, aside, marks))
            region = len(self.regions) - 1
        self.open.append((tag, hidden or tag in HIDDEN, region, article))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        # A slash at the end of a start tag means nothing in HTML.
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.flush()
        if any(tag == name for name, *_ in self.open[1:]):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            if self.links:
                self.linked += len(data.split())


def page_blocks(html: str | None) -> list[dict[str, object]]:
    """The text blocks of a page with their features; none for null and empty pages."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    edge, aside = ("", 0, 0.0, 0, False), aside_regions(reader.regions)
    return [{"text": now[0], "words": float(now[1]), "links": now[2], "words_before": float(before[1]), "links_before": before[2],
             "words_after": float(after[1]), "links_after": after[2], "aside": float(aside[now[3]]), "article": float(now[4])}
            for before, now, after in zip([edge, *reader.blocks], reader.blocks, [*reader.blocks[1:], edge])]


def compiled(tree: str, block: Column) -> Column:
    """A printed decision tree as a boolean expression over the fields of ``block``."""
    lines = iter(tree.splitlines()[1:])

    def node() -> Column:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return F.lit(float(line.split()[-1]) > 0.5)
        feature, bound = re.match(r"If \(feature (\d+) <= (.+)\)", line).groups()
        low = node()
        next(lines)
        return F.when(block[FEATURES[int(feature)]] <= float(bound), low).otherwise(node())

    return node()


def learn(spark: SparkSession, labelled: list[tuple[float, ...]] | None = None) -> str:
    """Train the tree on labelled blocks; returns it in printed form, for :func:`compiled`."""
    rows = spark.createDataFrame([tuple(map(float, row)) for row in labelled or LABELLED_BLOCKS], [*FEATURES, "label"])
    return DecisionTreeClassifier(maxDepth=6, maxBins=64).fit(
        rows.select("label", array_to_vector(F.array(*FEATURES)).alias("features"))).toDebugString


def main_text(pages: DataFrame, tree: str, html_col: str = "html", *keep: str) -> DataFrame:
    """The ``keep`` columns and ``text`` of every page: its content blocks in page order, one to a line.

    Character references are decoded and white space in a block becomes one
    space. Pages that are null, empty or without content have an empty text.
    Repeated rows are each returned.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf(BLOCK_TYPE)
    def blocks(pages: pd.Series) -> pd.Series:
        return pages.map(page_blocks)

    content = F.filter(blocks(F.coalesce(F.col(html_col), F.lit(""))), lambda block: compiled(tree, block))
    return pages.select(*keep, F.array_join(F.transform(content, lambda block: block["text"]), "\n").alias("text"))
