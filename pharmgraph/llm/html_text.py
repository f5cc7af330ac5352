"""Main text of web pages by scoring the page's element tree.

Elements that are never part of an article are left out, and so are those whose
class, id or role names a menu or the like, unless they hold most of the page.  Of the rest, every block of text passes points
for its length and commas to the elements around it, less with each step up.  An
element's points are discounted by the share of its text that lies in links.
The best element is the article, or the semantic container around it; siblings
are kept unless most of their text is links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that hold no article text.
OUTSIDE_TAGS = frozenset("aside audio button canvas dialog footer head iframe math menu nav object select svg video".split())
#: Words that end a class, id or role which marks menus, page headers and footers, sidebars, notices, adverts and comments.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer gdpr links masthead menu modal nav navbar navigation "
    "newsletter notice notices paywall popup promo promoted recommended related reply replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Words that may follow them, and words that turn such a name's meaning, as in ``no-sidebar``.
PLACE_WORDS = frozenset(
    "area bar block bottom box container inner item left list main page primary right secondary section site slot "
    "top unit wrap wrapper".split()
)
TURNING_WORDS = frozenset("has no with without".split())
#: Names that consist of these and of places mark page headers, which may also stand inside an article and then hold its title.
HEADER_WORDS = frozenset("header".split())
#: Elements and words that mark a container of article text.
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Text blocks that pass their points to the element around them.
PARAGRAPH_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: An opening tag ends these open elements, up to the nearest of the elements after them.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
#: A block's text passes points to so many elements around it.
MOST_STEPS = 64

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+[^>]*)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|$)|display\s*:\s*none""", re.I)


@dataclass
class Element:
    """An element of the page with what its text adds up to."""

    tag: str
    parent: Element | None
    outside: bool = False
    article: bool = False
    #: The nearest element, from this one up, whose class, id or role marks a menu or the like.
    marked: Element | None = None
    points: float = 0.0
    chars: int = 0
    linked: int = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


@dataclass
class TextBlock:
    """Text between two block boundaries."""

    element: Element
    #: Pieces of text, each with its innermost element and whether it lies in a link.
    parts: list[tuple[Element, str, bool]] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    """A new element, marked by what its name and attributes say."""
    names = []
    if attributes:
        for mark in _MARKS.findall(attributes):
            names += [re.findall("[a-z]+", name) for name in "".join(mark).lower().split()]
    article = parent.article or tag in ARTICLE_TAGS or any(ARTICLE_WORDS.intersection(name) for name in names)
    outside = parent.outside or tag in OUTSIDE_TAGS or bool(attributes and _HIDDEN.search(attributes))
    outside = outside or (tag == "header" and not parent.article)
    element = Element(tag, parent, outside, article, parent.marked)
    if tag == "form" or tag not in ("html", "body") and tag not in ARTICLE_TAGS and any(
        _is_outside(name, not parent.article) for name in names
    ):
        element.marked = element
    return element


def _is_outside(name: list[str], headers: bool) -> bool:
    """Whether the words of a class, id or role name a menu or the like."""
    what = next((word for word in reversed(name) if word not in PLACE_WORDS), None)
    if what in OUTSIDE_WORDS:
        return not TURNING_WORDS.intersection(name)
    return headers and what in HEADER_WORDS and HEADER_WORDS | PLACE_WORDS >= set(name)


def _released(blocks: list[TextBlock]) -> set[int]:
    """Marked elements that stay: those with most of the page's points, if they aren't beside an article."""
    held: defaultdict[int, float] = defaultdict(float)
    marked: dict[int, Element] = {}
    total, article = 0.0, False
    for block in blocks:
        for element, raw, linked in block.parts:
            text = "" if linked else " ".join(raw.split())
            if not text:
                continue
            points = _points(text)
            total += points
            article = article or (element.article and element.marked is None)
            mark = element.marked
            while mark is not None:
                held[id(mark)] += points
                marked[id(mark)] = mark
                mark = mark.parent.marked
    return {
        m
        for m, points in held.items()
        if 2 * points > total and (not article or marked[m].parent.article and marked[m].tag != "form")
    }


def _stays(element: Element, released: set[int]) -> bool:
    mark = element.marked
    while mark is not None and id(mark) in released:
        mark = mark.parent.marked
    return mark is None


def _points(text: str) -> float:
    return len(text) / 100 + sum(map(text.count, ",،，、"))


def text_blocks_of(html: str) -> list[TextBlock]:
    """The page's non-empty blocks of text outside menus and the like, in page order."""
    root = Element("", None)
    stack, blocks, links = [root], [TextBlock(root)], 0

    def text(raw: str) -> None:
        if raw and not stack[-1].outside:
            blocks[-1].parts.append((stack[-1], raw, links > 0))

    def boundary() -> None:
        element = next(e for e in reversed(stack) if e.tag in BLOCK_TAGS or e is root)
        blocks.append(TextBlock(element))

    def close(tags: set[str], scope: set[str] | frozenset[str]) -> None:
        nonlocal links
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].tag in tags:
                links -= sum(e.tag == "a" for e in stack[at:])
                del stack[at:]
                return
            if stack[at].tag in scope:
                return

    done = 0
    for found in _MARKUP.finditer(html):
        text(html[done : found.start()])
        done = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        block = tag in BLOCK_TAGS
        if found["end"]:
            close({tag}, frozenset() if block else BLOCK_TAGS)
        else:
            if stack[-1].tag == "head":  # anything else that is opened ends it
                stack.pop()
            if block:
                close({"p"}, BLOCK_TAGS - {"p"})
            if tag in IMPLIED_ENDS:
                close(*IMPLIED_ENDS[tag])
            if tag == "br":
                text(" ")
            if tag not in VOID_TAGS and not (tag in OUTSIDE_TAGS and found["attributes"].endswith("/")):
                stack.append(_opened(tag, found["attributes"], stack[-1]))
                links += tag == "a"
        if block:
            boundary()
    text(html[done:])
    released = _released(blocks)
    for b in blocks:
        parts = [(raw, linked) for element, raw, linked in b.parts if _stays(element, released)]
        b.linked = sum(len(raw) for raw, linked in parts if linked)
        b.text = " ".join(unescape("".join(raw for raw, _ in parts)).split())
    return [b for b in blocks if b.text]


def _ancestry(blocks: list[TextBlock]) -> list[Element]:
    """All elements around the blocks, each after the one around it."""
    found: dict[int, Element] = {}
    for block in blocks:
        own = []
        element: Element | None = block.element
        while element is not None and id(element) not in found:
            own.append(element)
            element = element.parent
        found.update((id(e), e) for e in reversed(own))
    return list(found.values())


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if the page has none."""
    blocks = text_blocks_of(html or "")
    holders: dict[int, Element] = {}
    for block in blocks:
        linked = min(1.0, block.linked / len(block.text))
        points = (1 - linked) * _points(block.text)
        element: Element | None = block.element
        element.chars += len(block.text)
        element.linked += min(block.linked, len(block.text))
        share = 0 if element.tag in PARAGRAPH_TAGS else 1
        while element is not None and share <= MOST_STEPS:
            if share:
                element.points += points / share
                holders[id(element)] = element
            share += 1
            element = element.parent
    elements = _ancestry(blocks)
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
    if not holders:
        return ""
    best = max(holders.values(), key=Element.score)
    while best.parent is not None and best.parent.article:
        best = best.parent

    kept = {id(best)}
    for element in elements:
        sibling = element.parent is best.parent and 2 * element.linked < element.chars
        if element is not best and (id(element.parent) in kept or sibling):
            kept.add(id(element))
    return "\n".join(b.text for b in blocks if id(b.element) in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
        yield pa.record_batch([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])


def extract_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: ``page_id, url, text``.

    Character references are decoded, white space inside a block is one space,
    blocks are joined by line ends in page order.  A page without article text,
    a null page too, has an empty text.  Repeated rows are read one by one;
    other columns are ignored.
    """
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")
    )
    id_type = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
