"""Main text of web pages from the share of text to tags, block by block.

The standard library's parser streams a page's events. Text between two block
tags is one line. Each line has a ratio of text to tags; the ratios are
smoothed by a Gaussian over neighbouring lines and split in two clusters by a
threshold. The lines above it, titles and paragraphs mark where the content is. The content region is
all article elements or, on pages without one, the smallest block that holds
all of these lines. All lines of the region are
returned, short ones too. Parts that are never the article (menus, headers and
footers of the page, sidebars, notices, adverts, forms, reader comments) are
left out by their tags, roles and class names, lists of links by their share of
linked text, and articles that only announce other pages by their linked titles.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg math head title iframe object canvas audio video".split())
# Elements that can stand in a head; any other one begins the body.
HEAD = frozenset("base basefont bgsound head html link meta noscript script style template title".split())
# Elements that are never part of the article.
ASIDE = frozenset("nav footer aside form button select textarea dialog menu".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu menubar".split())
# Words in class names and ids that mark parts around the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adbox sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar footer cookie cookies consent notice popup modal newsletter "
    "subscribe subscription share sharing social related recommended comment comments respond disqus pagination pager "
    "login signup widget toolbar copyright".split()
)
# Class names that only mark parts around the article when they stand outside of it.
OUTER_NAMES = frozenset("header masthead banner".split())
# Words that class names of such parts add to those above. Classes of whole articles can
# name their comments, as in comments-open, so there no other word may stand beside them.
PART_NAMES = frozenset("article block body box card entry item list post story teaser text user".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Only these elements are judged by their ids inside an article, where ids of others come from headings.
BOXES = frozenset("div ul ol".split())
# First words of class names that tell what a block has beside it, as in has-sidebar.
BESIDE = frozenset("has with no without is".split())
ARTICLE = frozenset(["article", "main"])
# Elements that hold a single line of text, so never a whole article.
ONE_LINE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody ul ol dl pre blockquote figcaption".split())
# Elements that may hold nothing but links to other pages.
LINK_LISTS = frozenset("ul ol div section article table dl".split())
LEAST_LINKS, LINKED_SHARE = 3, 0.8
# An open element of the left kind ends where one of the right begins.
_PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split()
)
ENDS_BEFORE = {"p": _PARAGRAPH_ENDS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS_BEFORE |= {"tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Element:
    tag: str
    parent: int
    aside: bool
    hidden: bool
    linked: bool = False


@dataclass
class Line:
    element: int
    tags: int
    links: int = 0
    linked: int = 0  # characters that are part of links
    text: list[str] = field(default_factory=list)


class PageLines(HTMLParser):
    """Collects a page's lines and the elements they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, False, False)]
        self.open = [0]
        self.lines = [Line(0, 0)]

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't kept; counting them takes a tenth of the time."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag in VOID:
            self._tag(tag)
            return
        last = self.elements[self.open[-1]].tag
        while tag in ENDS_BEFORE.get(last, ()):
            self.open.pop()
            last = self.elements[self.open[-1]].tag
        if tag not in INLINE:
            # An inline element left open ends with the block that it stands in.
            depth = len(self.open)
            while self.elements[self.open[depth - 1]].tag in INLINE:
                depth -= 1
            if tag in ENDS_BEFORE.get(self.elements[self.open[depth - 1]].tag, ()):
                del self.open[depth - 1 :]
        above = self.elements[self.open[-1]]
        self.elements.append(
            Element(
                tag,
                self.open[-1],
                above.aside or self._is_aside(tag, attrs),
                above.hidden or tag in HIDDEN,
                above.linked or tag == "a" and any(name == "href" for name, _ in attrs),
            )
        )
        self.open.append(len(self.elements) - 1)
        self._tag(tag)
        self.lines[-1].links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            own = self.elements[self.open[depth]].tag
            if own == tag:
                del self.open[depth:]
                break
            if tag in INLINE and own not in INLINE:
                break
        self._tag(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        own = self.elements[self.open[-1]]
        if not own.hidden:
            self.lines[-1].text.append(data)
            if own.linked:
                self.lines[-1].linked += len(data.strip())

    def _end_head(self) -> None:
        """Close a head whose end tag was left out."""
        if self.elements[self.open[-1]].tag == "head":
            self.open.pop()
            self.lines.append(Line(self.open[-1], 0))

    def _tag(self, tag: str) -> None:
        if tag not in INLINE:
            self.lines.append(Line(self.open[-1], 0))
        self.lines[-1].tags += 1

    def _is_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE or tag == "header" and not self._in_article():
            return True
        if tag == "article":
            return self._is_part(dict(attrs))
        if tag == "main" or tag in ("html", "body"):
            return False
        classes = (dict(attrs).get("class") or "").split()
        by_id = tag not in HEADINGS and (not self._in_article() or tag in BOXES and "section" not in classes)
        judged = ("class", "id") if by_id else ("class",)
        for name, value in attrs:
            if name == "role" and value in ASIDE_ROLES or name == "hidden":
                return True
            for own in value.split() if value and name in judged else ():
                words = [w.lower() for w in _NAME.findall(own)]
                if words and words[0] not in BESIDE:
                    if not ASIDE_NAMES.isdisjoint(words) or not OUTER_NAMES.isdisjoint(words) and not self._in_article():
                        return True
        return False

    @staticmethod
    def _is_part(attrs: dict[str, str | None]) -> bool:
        """Whether an article element is a comment, an advert or the like, and not the page's article."""
        names = [{w.lower() for w in _NAME.findall(own)} for own in (attrs.get("class") or "").split()]
        return attrs.get("role") in ASIDE_ROLES or any(n & ASIDE_NAMES and n <= ASIDE_NAMES | PART_NAMES for n in names)

    def _in_article(self) -> bool:
        return any(self.elements[i].tag in ARTICLE for i in self.open)


def _smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), mode="valid")


def _threshold(values: np.ndarray) -> float:
    """The middle between the means of two clusters, from the extremes on until it settles."""
    low, high = float(values.min()), float(values.max())
    while True:
        middle = (low + high) / 2
        above = values > middle
        if not above.any() or above.all():
            return middle if above.any() else -1.0
        new = float(values[~above].mean()), float(values[above].mean())
        if new == (low, high):
            return middle
        low, high = new


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The text of a page's article, with one space for each run of white space.

    ``sigma`` is the width of the smoothing in lines. A null, an empty
    page and a page without text outside menus and the like give an empty text.
    """
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    elements = page.elements
    lines = [(x, " ".join("".join(x.text).split())) for x in page.lines if x.text and not elements[x.element].aside]
    lines = [(x, t) for x, t in lines if t]
    if not lines:
        return ""
    sizes = np.array([len(t) for _, t in lines], float)
    ratios = _smoothed(sizes / np.array([max(1, x.tags) for x, _ in lines]), sigma)
    # Titles and leads can be short beside the rest of an article.
    above = (ratios > _threshold(ratios)) | np.array([elements[x.element].tag in ("h1", "p") for x, _ in lines])
    inside, marked = [0] * len(elements), [0] * len(elements)
    for (x, _), mark in zip(lines, above.tolist()):
        inside[x.element] += 1
        marked[x.element] += mark
    for i in range(len(elements) - 1, 0, -1):  # elements come after those that hold them
        inside[elements[i].parent] += inside[i]
        marked[elements[i].parent] += marked[i]
    for tag in ("article", "main"):
        if regions := {i for i, e in enumerate(elements) if e.tag == tag and inside[i]}:
            regions = regions - _announced(elements, lines) or regions
            break
    else:
        regions = {max(i for i, e in enumerate(elements) if marked[i] == marked[0] and e.tag not in ONE_LINE | INLINE)}
    kept = [(x, t) for x, t in lines if _within(elements, x.element, regions)]
    lists = _link_lists(elements, kept) - regions
    return " ".join(t for x, t in kept if not _within(elements, x.element, lists))


def _announced(elements: list[Element], lines: list[tuple[Line, str]]) -> set[int]:
    """Articles whose title is a link, where the page has others: they announce other pages."""
    titles: dict[int, bool] = {}
    for x, text in lines:
        at = x.element
        while at > 0 and elements[at].tag in INLINE:
            at = elements[at].parent
        if elements[at].tag in HEADINGS:
            while at > 0 and elements[at].tag != "article":
                at = elements[at].parent
            titles.setdefault(at, x.linked >= LINKED_SHARE * len(text))
    return {i for i, linked in titles.items() if linked} if False in titles.values() else set()


def _link_lists(elements: list[Element], lines: list[tuple[Line, str]]) -> set[int]:
    """Blocks of several links with next to no other text."""
    links, linked, size = ([0] * len(elements) for _ in range(3))
    for x, text in lines:
        links[x.element] += x.links
        linked[x.element] += x.linked
        size[x.element] += len(text)
    for i in range(len(elements) - 1, 0, -1):
        for sums in (links, linked, size):
            sums[elements[i].parent] += sums[i]
    return {i for i, e in enumerate(elements) if e.tag in LINK_LISTS and links[i] >= LEAST_LINKS and linked[i] >= LINKED_SHARE * size[i]}


def _within(elements: list[Element], element: int, regions: set[int]) -> bool:
    while element >= 0 and element not in regions:
        element = elements[element].parent
    return element >= 0


@F.arrow_udf(T.StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html.as_py()) for html in pages], pa.string())


def page_text(html: Column) -> Column:
    """The main text of a column of whole web pages."""
    return _main_texts(html)
