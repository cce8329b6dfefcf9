"""Main text of web pages, from parser events and the density of text per tag.

The standard library's streaming parser turns a page into blocks.  Each block's ratio of text to
tags is smoothed over its neighbours with a Gaussian, and a threshold between the dense and the
sparse cluster picks content blocks.  The innermost element that holds most of their text shows where
the article is.  The region is the whole article or main element around it, or on pages without one the
innermost element that holds all content blocks.  All its blocks belong to the article, short ones too,
save those in menus, headers, footers, asides, forms, notices, adverts and comments, which are known by
element, role or class name.  A class name or id alone does not rule out an element that holds the page's
main element or most of its dense text: such names often tell what lies beside the article in a wrapper.

Defined cases: null, empty or tag-only pages have an empty text; unclosed elements end with their
parent; a page without markup is one block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callsift.llm import frames

#: Elements that are never article text.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside form button select option textarea svg math iframe object "
    "canvas audio video dialog menu".split()
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption header hr address fieldset details summary center hgroup".split()
)
#: Elements of the head; any other one ends it, as its end tag may be left out.
IN_HEAD = frozenset("title meta link style script base noscript template".split())
#: Block elements that a new paragraph does not close, and so can be the region of an article.
CONTAINERS = frozenset("html body article main section div table tbody tr td ul ol dl blockquote figure header".split())
#: Elements that a new one of their kind ends.
ENDED_BY = {
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "td": frozenset({"td", "th"}),
    "th": frozenset({"td", "th"}),
    "tr": frozenset({"tr", "td", "th"}),
}
#: Elements of running text.  Only a name made up of nothing but furniture words rules them out.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre span a b i em strong u small mark code abbr cite q time font".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class names and ids of page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices alert newsletter subscribe subscription signup login comment comments disqus respond "
    "replies sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager share sharing social related "
    "recommended footer masthead topbar toolbar popup modal overlay widget widgets skip".split()
)
#: Those of furniture that can have more text than the article.
WORDY = frozenset("ad ads advert adverts advertisement advertising adsense comment comments disqus respond replies cookie cookies consent gdpr".split())
#: Roles of page furniture.
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
_NAME_PARTS = re.compile(r"[a-z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_BESIDE = re.compile(r"(?<![a-z])(has|with|without|no)[-_][\w-]*")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
SMOOTHING = np.exp(-0.5 * np.arange(-3, 4) ** 2 / 1.5**2)
REGION_SHARE = 0.7


def is_furniture(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element's tag, role or style says that it holds something other than article text."""
    if tag in SKIPPED or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    for name, value in attributes:
        if name == "role" and value and value.lower() in FURNITURE_ROLES:
            return True
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        elif name == "style" and value and _HIDDEN.search(value):
            return True
    return False


def furniture_names(tag: str, attributes: list[tuple[str, str | None]]) -> set[str]:
    """Words for page furniture in an element's class names and id, save those after has-, with- or no-."""
    if tag in ("html", "body", "article", "main"):
        return set()
    found: set[str] = set()
    for name, value in attributes:
        if name in ("class", "id") and value:
            for word in _BESIDE.sub(" ", _CAMEL.sub("-", value).lower()).split():
                parts = set(_NAME_PARTS.findall(word))
                if tag not in RUNNING or parts <= FURNITURE:
                    found |= parts & FURNITURE
    return found


class Element(NamedTuple):
    """An open element: its tag and number, and what follows from the elements around it."""

    tag: str
    number: int
    furniture: bool  # is or lies in furniture
    in_article: bool
    region: int  # the innermost element, itself included, that can be a region; 0 for the page


PAGE = Element("", 0, False, False, 0)


class BlockParser(HTMLParser):
    """Collects blocks of text: the text, how many tags it has, and the innermost region around it.

    Regions are known by number, and each knows the one around it, which has a lower number.  So a page of
    deeply nested elements takes no more time than a flat one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.open: list[Element] = []
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.tags = self.number = 0
        self.around: dict[int, int] = {}  # the region around each region
        self.articles: dict[int, str] = {}  # tags of the article and main elements by number
        self.named: dict[int, set[str]] = {}  # furniture words of the elements that have any
        self.around_main: set[int] = set()  # regions around a main element
        self.wrappers: set[int] = set()  # those of them with a furniture name

    def top(self) -> Element:
        return self.open[-1] if self.open else PAGE

    def close_from(self, place: int) -> None:
        self.open_tags.subtract(element.tag for element in self.open[place:])
        del self.open[place:]

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.tags, self.top().region))
        self.pieces, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.top().tag == "head" and tag not in IN_HEAD:
            self.close_from(-1)
        if tag in BLOCKS:
            self.end_block()
        self.tags += 1
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS:
            self.close_implied(tag)
        if tag in BLOCKS or tag in SKIPPED or attrs:
            parent = self.top()
            inside = parent.furniture or is_furniture(tag, attrs, parent.in_article)
            names = set() if inside else furniture_names(tag, attrs)
            if names or (inside and not parent.furniture):
                self.end_block()
            self.number += 1
            region = parent.region
            if names:
                self.named[self.number] = names
            if names or tag in CONTAINERS:
                self.around[self.number] = region
                region = self.number
            if tag == "main" and not inside:
                self.wrap(parent.region)
            if tag in ("article", "main"):
                self.articles[self.number] = tag
            self.open.append(Element(tag, self.number, inside, parent.in_article or tag in ("article", "main"), region))
            self.open_tags[tag] += 1

    def wrap(self, region: int) -> None:
        """Note the elements with furniture names around a main element."""
        while region and region not in self.around_main:
            self.around_main.add(region)
            if region in self.named:
                self.wrappers.add(region)
            region = self.around[region]

    def close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and a list item or cell ends the one before it."""
        ended = ENDED_BY.get(tag, frozenset()) | {"p"}
        if not any(self.open_tags[t] for t in ended):
            return
        for i in range(len(self.open) - 1, -1, -1):
            open_tag = self.open[i].tag
            if open_tag in ended:
                self.close_from(i)
            elif open_tag in CONTAINERS or open_tag in SKIPPED:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if (tag in BLOCKS or tag in SKIPPED) and not self.top().furniture:
            self.end_block()
        self.tags += 1
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            open_tag = self.open[i].tag
            if open_tag == tag:
                if any(element.number in self.named for element in self.open[i:]):
                    self.end_block()
                self.close_from(i)
                return
            if open_tag in CONTAINERS and tag not in CONTAINERS and tag not in SKIPPED:
                return

    def handle_data(self, data: str) -> None:
        if not self.top().furniture:
            self.pieces.append(data)


def dense_blocks(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Blocks in the denser of two clusters of smoothed text-to-tag ratios."""
    ratio = np.log1p(lengths / np.maximum(tags, 1))
    weight = np.convolve(np.ones(len(ratio)), SMOOTHING, "full")[3:-3]
    smooth = np.convolve(ratio, SMOOTHING, "full")[3:-3] / weight
    threshold = smooth.mean()
    for _ in range(20):
        high, low = smooth[smooth >= threshold], smooth[smooth < threshold]
        if not len(low):
            break
        moved = (high.mean() + low.mean()) / 2
        if abs(moved - threshold) < 1e-6:
            break
        threshold = moved
    return smooth >= threshold


def held_by_region(around: dict[int, int], regions: list[int], lengths: list[int]) -> dict[int, int]:
    """Length of the text in each region, inner regions included, from the blocks' own regions."""
    held = dict.fromkeys(around, 0)
    for region, length in zip(regions, lengths, strict=True):
        if region:
            held[region] += length
    for region in reversed(around):
        if around[region]:
            held[around[region]] += held[region]
    return held


def without_furniture(parser: BlockParser, lengths: list[int]) -> list[bool]:
    """Which blocks lie outside the elements whose names mark them as furniture, wrappers of the article excepted.

    `lengths` tells each block's dense text.  From the element with the most dense text on, one is a wrapper
    if it has more of it than all that is kept outside.  Adverts, comments and notices can be long, so they
    have to hold all text there is, or an article with more dense text than the rest; so does any element
    beside an article."""
    around, named, articles = parser.around, parser.named, parser.articles
    held = held_by_region(around, [region for _, _, region in parser.blocks], lengths)
    inner = dict.fromkeys(around, 0)  # dense text of the largest article in each region
    for region in reversed(around):
        if around[region]:
            own = held[region] if region in articles else 0
            inner[around[region]] = max(inner[around[region]], inner[region], own)
    # The innermost named element and article around each region, and what lies right in a named element.
    owner, article = {0: 0}, {0: 0}
    children: dict[int, list[int]] = {}
    for region, outer in around.items():
        owner[region] = region if region in named else owner[outer]
        article[region] = region if region in articles else article[outer]
        if region in named:
            children.setdefault(owner[outer], []).append(region)
    texts: dict[int, list[tuple[int, int]]] = {}
    for (_, _, region), length in zip(parser.blocks, lengths, strict=True):
        texts.setdefault(owner[region], []).append((article[region], length))

    wrappers, kept, with_text = set(parser.wrappers), {0}, set()
    outside = blocks_outside = 0

    def keep(element: int) -> None:
        """Count the text right in an element and in the wrappers directly below it as kept."""
        nonlocal outside, blocks_outside
        found = [element]
        while found:
            element = found.pop()
            kept.add(element)
            for inside, length in texts.get(element, ()):
                outside, blocks_outside = outside + length, blocks_outside + 1
                while inside and inside not in with_text:
                    with_text.add(inside)
                    inside = article[around[inside]]
            found += wrappers.intersection(children.get(element, ()))

    def beside_article(element: int) -> bool:
        """Whether kept text lies in an article that is not around the element."""
        shared, outer = 0, article[around[element]]
        while outer:
            shared, outer = shared + (outer in with_text), article[around[outer]]
        return len(with_text) > shared

    keep(0)
    for element in sorted(named, key=lambda e: (-held[e], e)):
        if element in wrappers:
            continue
        if held[element] <= outside:
            break
        if not blocks_outside or inner[element] > outside or not (named[element] & WORDY or beside_article(element)):
            wrappers.add(element)
            if owner[around[element]] in kept:
                keep(element)
    return [owner[region] in kept for _, _, region in parser.blocks]


def main_text(html: str) -> str:
    """Article text of a page, one line per block."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    if parser.named and parser.blocks:
        kept = without_furniture(parser, dense_lengths(parser.blocks))
        parser.blocks = [block for block, keep in zip(parser.blocks, kept, strict=True) if keep]
    if not parser.blocks:
        return ""
    region = article_region(parser)
    inside = {0: region == 0}
    for element, outer in parser.around.items():
        inside[element] = element == region or inside[outer]
    return "\n".join(text for text, _, element in parser.blocks if inside[element])


def dense_lengths(blocks: list[tuple[str, int, int]]) -> list[int]:
    """Length of each block's text, 0 for those in the sparse cluster."""
    lengths = np.array([len(text) for text, _, _ in blocks])
    return np.where(dense_blocks(lengths, np.array([tags for _, tags, _ in blocks])), lengths, 0).tolist()


def article_region(parser: BlockParser) -> int:
    """Region that holds the article, from where the dense text is; 0 for the whole page."""
    lengths = dense_lengths(parser.blocks)
    total = sum(lengths)
    held = held_by_region(parser.around, [region for _, _, region in parser.blocks], lengths)
    centre = max((element for element, length in held.items() if length >= REGION_SHARE * total), default=0)
    path = []
    while centre:
        path.append(centre)
        centre = parser.around[centre]
    for tag in ("article", "main"):
        for element in reversed(path):
            if parser.articles.get(element) == tag:
                return element
    return next((element for element in path if held[element] == total), 0)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length for every row of pages (page_id, url, html)."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_pages(frames.read_table(spark, root, "pages"))
