"""Extract the main text of web pages by the density of text among tags.

The standard library's parser streams a page's events into blocks, the lines
that a reader sees. Each block's ratio of text to tags is smoothed with a
Gaussian over its neighbours, and a threshold between the two clusters of
ratios marks the dense blocks. The articles of the page are the content if they
hold most of the dense text, else the innermost part outside them that holds it.
Its blocks are returned whole, short paragraphs too, after the headline that
stands before it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.storage import bound_batches

#: Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose inside can't end a paragraph around them.
SCOPES = frozenset("button caption html object table td template th".split())
#: Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold an article's text.
ASIDE = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Elements that may hold an article.
HOLDERS = frozenset("article body div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in an element's class, id or role that mark menus, notices, adverts, sidebars and comments.
MARKS = frozenset(
    "ad ads advert advertisement advertisements advertising adverts alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination paywall popup promo promoted promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets".split()
)
#: Marks of what stands below an article and may be longer than it.
BELOW = frozenset("comment comments discussion disqus related replies reply respond".split())
#: Words beside a mark that tell what an element has, not what it is, as in "has-sidebar" or "comments-open".
TRAITS = frozenset("closed disabled enabled has no open with without".split())
_names = re.compile("[A-Za-z][a-z]*|[A-Z]+").findall


@dataclass
class Block:
    """One line of text, the tags since the line before, the heading it is part of, and its characters in links."""

    text: str
    tags: int
    heading: str | None
    linked: int


class Open(NamedTuple):
    """An open element, with what it and the elements around it say about the text inside."""

    tag: str
    number: int
    left_out: bool
    in_article: bool
    in_link: bool
    heading: str | None
    #: Where the innermost open p stands that a block would end; -1 if there is none.
    paragraph: int


OUTSIDE = Open("", 0, False, False, False, None, -1)


class PageReader(HTMLParser):
    """Collects the blocks of a page outside the parts that never hold an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.holders: list[int] = []
        self.articles: list[int] = []
        self.mains: list[int] = []
        #: Elements with marks, and whether these are of BELOW.
        self.marks: dict[int, bool] = {}
        #: The first block inside an element, and the first after it, by the element's number.
        self.starts: list[int] = [0]
        self.ends: dict[int, int] = {}
        self.pieces: list[str] = []
        self.tags = self.linked = 0
        self.open: list[Open] = []
        self.names: Counter[str] = Counter()

    def _marks(self, tag: str, attributes: list[tuple[str, str | None]], around: Open) -> set[str]:
        """The marks in an element's class, id and role; a form is marked by being one."""
        in_article = around.in_article
        # Blogs describe a whole article in its class, as in "post comments-open".
        if tag in ("html", "body", "main") or tag == "article" and not in_article:
            return set()
        values = {name: value for name, value in attributes if name in ("class", "id", "role") and value}
        # Headings and sections of an article have ids made from their titles; only readers' comments are named so too.
        if in_article and (tag in HEADINGS or tag == "section" and values.get("id") != "comments"):
            values.pop("id", None)
        named = [{word.lower() for word in _names(name)} for value in values.values() for name in value.split()]
        words = set().union(*(name for name in named if TRAITS.isdisjoint(name)))
        # The page's own header stands right below its body; deeper ones may be an article's.
        return words & (MARKS | {"header"} if around.tag == "body" else MARKS) | ({tag} & {"form"})

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.tags, self.open[-1].heading if self.open else None, self.linked))
            self.tags = 0
        self.pieces, self.linked = [], 0

    def end_elements(self, first: int) -> None:
        """Close the open elements from a place on."""
        for element in self.open[first:]:
            self.ends[element.number] = len(self.blocks)
            self.names[element.tag] -= 1
        del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
            if self.open and self.open[-1].paragraph >= 0:
                # The start of any block ends an open p and what is open inside it.
                self.end_elements(self.open[-1].paragraph)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        if tag == "body":
            # Its start ends a head that has no end tag.
            self.end_elements(1 if self.open and self.open[0].tag == "html" else 0)
        around, number = self.open[-1] if self.open else OUTSIDE, len(self.starts)
        self.starts.append(len(self.blocks))
        left_out = around.left_out or tag in ASIDE or tag == "header" and not around.in_article or any(name == "hidden" for name, _ in attrs)
        if marks := self._marks(tag, attrs, around):
            self.marks[number] = not marks.isdisjoint(BELOW)
        if tag in HOLDERS:
            self.holders.append(number)
        if tag in ("article", "main") and not left_out:
            self.articles.append(number)
            if tag == "main" or not around.in_article:
                self.mains.append(number)
        link = around.in_link or tag == "a" and any(name == "href" for name, _ in attrs)
        paragraph = len(self.open) if tag == "p" else -1 if tag in SCOPES else around.paragraph
        in_article = around.in_article or tag in ("article", "main")
        self.open.append(Open(tag, number, left_out, in_article, link, tag if tag in HEADINGS else around.heading, paragraph))
        self.names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only void elements close themselves; a slash in other tags means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1) if self.names[tag] else ():
            if self.open[i].tag == tag:
                self.end_elements(i)
                break
            # A stray end tag doesn't close the elements around its own block.
            if self.open[i].tag in BLOCKS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].left_out):
            self.pieces.append(data)
            if self.open and self.open[-1].in_link:
                self.linked += len(data.strip())

    def read(self, html: str) -> PageReader:
        self.feed(html)
        self.close()
        self.end_block()
        self.end_elements(0)
        return self

    def reach(self, number: int) -> tuple[int, int]:
        """The blocks inside an element, as the first one and the first after them."""
        return self.starts[number], self.ends[number]


def _inside(reaches: list[tuple[int, int]], n: int) -> np.ndarray:
    """Which of n blocks any of the reaches holds."""
    turns = np.zeros(n + 1, int)
    for first, end in reaches:
        turns[first] += 1
        turns[end] -= 1
    return np.cumsum(turns[:n]) > 0


def dense_blocks(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Which of a page's text-to-tag ratios belong to the upper of two clusters after smoothing."""
    reach = int(3 * width)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), "valid")
    logs = np.log1p(smooth)
    threshold = (logs.min() + logs.max()) / 2
    for _ in range(20):
        upper = logs >= threshold
        if upper.all():
            break
        moved = (logs[upper].mean() + logs[~upper].mean()) / 2
        if abs(moved - threshold) < 1e-9:
            break
        threshold = moved
    return logs >= threshold


def _standing(reader: PageReader, marks: list[int], sizes: np.ndarray, most: float) -> list[tuple[int, int]]:
    """The reaches of the outermost marked elements that hold at most `most` of the text; larger ones are looked into instead."""
    before, found = [0, *accumulate(sizes.tolist())], []
    for mark in marks:
        first, end = reader.reach(mark)
        if first < end and not (found and first < found[-1][1]) and before[end] - before[first] <= most:
            found.append((first, end))
    return found


def unmarked(reader: PageReader) -> np.ndarray:
    """Which blocks are outside marked elements, other than those that hold the page's article or most of its text.

    What stands below an article may be longer than it, so such elements need nearly all of the text.
    """
    blocks = reader.blocks
    # Long replies would make the article's own text look thin, so all text outside links counts.
    sizes = np.array([max(len(block.text) - block.linked, 0) for block in blocks])
    marks = reader.marks
    # Several articles may be teasers or comments; a lone one, or the main element, is the page's.
    mains = [number for number in reader.mains if reader.starts[number] < reader.ends[number]]
    if len(mains) == 1:
        first, end = reader.reach(mains[0])
        marks = {k: below for k, below in marks.items() if k > mains[0] or reader.starts[k] > first or reader.ends[k] < end}
    below = _inside(_standing(reader, [k for k, own in marks.items() if own], sizes, 0.9 * sizes.sum()), len(blocks))
    sizes[below] = 0
    return ~(below | _inside(_standing(reader, [k for k, own in marks.items() if not own], sizes, 0.5 * sizes.sum()), len(blocks)))


def dense_part(reader: PageReader, chosen: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """The chosen blocks of the innermost element that holds all dense ones, after the headings that belong to it."""
    blocks = reader.blocks
    # A menu beside the text is dense only by its neighbours.
    found = [i for i in np.flatnonzero(dense) if 2 * blocks[i].linked < len(blocks[i].text)] or np.flatnonzero(dense)
    around = [number for number in reader.holders if reader.starts[number] <= found[0] and found[-1] < reader.ends[number]]
    if not around:
        return chosen
    # Elements are numbered as they open, so the innermost comes last.
    first, end = reader.reach(around[-1])
    part = chosen & _inside([(first, end)], len(blocks))
    if any(blocks[i].heading == "h1" for i in np.flatnonzero(part)):
        return part
    before = [i for i in np.flatnonzero(chosen[:first]) if blocks[i].heading]
    # Headings beside the part lie in none of the smaller elements before it.
    apart = _inside([reader.reach(number) for number in reader.holders if reader.ends[number] <= first], len(blocks)) if before else chosen
    part[[i for i in before if not apart[i]] or [i for i in before if blocks[i].heading == "h1"][-1:]] = True
    return part


def main_text(html: str | None) -> str:
    """The blocks of a page's content, in order, one a line; empty if it has none."""
    reader = PageReader().read(html or "")
    blocks = reader.blocks
    if not blocks:
        return ""
    chosen = unmarked(reader)
    if not chosen.any():
        return ""
    # Tags of the blocks left out count for the next one.
    tags = np.diff(np.cumsum([block.tags for block in blocks])[chosen], prepend=0)
    sizes = np.array([len(block.text) for block in blocks])
    dense = np.zeros(len(blocks), bool)
    dense[chosen] = dense_blocks(sizes[chosen] / np.maximum(tags, 1))
    # Articles are the content if most of the dense text stands in them; else they are teasers beside it.
    reaches = [reader.reach(number) for number in reader.articles]
    inside = _inside(reaches, len(blocks))
    if 2 * sizes[dense & inside].sum() >= sizes[dense].sum():
        found = np.concatenate([[0], np.cumsum(dense)])
        part = chosen & _inside([(first, end) for first, end in reaches if found[end] > found[first]], len(blocks))
    else:
        part = dense_part(reader, chosen & ~inside, dense & ~inside)
    return "\n".join(blocks[i].text for i in np.flatnonzero(part))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Every row of `pages` with `text`, the main text of its whole `html`, and `n_chars`, its code points.

    White space within a block becomes one space and character references are
    decoded. Null, empty and text-free pages have an empty text. Same-named
    columns are replaced.
    """
    bound_batches(pages.sparkSession)
    extract = F.pandas_udf(lambda pages: pd.Series([main_text(html) for html in pages], dtype=object), "string")
    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.char_length("text").cast("long"))
