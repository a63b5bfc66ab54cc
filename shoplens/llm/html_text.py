"""Main text of web pages by block rules in two passes.

A page is cut into blocks at block-level tags.  The first pass classifies each block by the
kind of element around it, its length, the share of its characters inside links and the
share of common words.  Short blocks without a clear sign stay open; in the second pass they
take the label of the nearest decided blocks.  The text of good blocks is the page's text.

An element's tag, class or id may say that it stands beside the article.  Layout elements
around a whole page have such names too ("has-sidebar"), so those that hold the page's text
are told apart by how much they hold.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.anchors import COMMON_WORDS
from shoplens.llm.tokens import pieces

#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style template noscript iframe object svg math canvas audio video title".split())
#: Those of them that hide the rest of the page if they have no end tag; the others then hide nothing.
CODE = frozenset("script style".split())
#: Elements around a page's article, and controls.
SURROUNDINGS = frozenset("nav header footer aside form menu dialog button select textarea fieldset".split())
ARTICLE = frozenset("article main".split())
#: Elements that do not begin a block of their own.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr input""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id and role that name what is not the article.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alerts?|gdpr|popup|modal|"
    r"sidebar|side-bar|nav\w*|menu|breadcrumbs?|toolbar|footer|masthead|header|complementary|contentinfo|search|"
    r"comments?|disqus|respond|replies|related|recommend\w*|share|sharing|social|subscribe|newsletter|signup|login|"
    r"widget|pagination|pager|tags|skip)(?![a-z])")
#: Those of them whose elements often hold more text than the article, unless they name a state.
LONG_ASIDE_NAMES = re.compile(
    r"(?<!no-)(?<!has-)(?<!with-)(?<![a-z])(comments?|disqus|respond|replies|related|recommend\w*|cookies?|consent|gdpr|"
    r"popup|modal|newsletter)(?![a-z])(?!-(?:open|closed|on|off|enabled|disabled|accepted)(?![a-z]))")

LONG_LINKS = 0.5
MANY_COMMON = 0.2
FEW_COMMON = 0.08
SHORT_CHARS, LONG_CHARS = 70, 200
#: Least share of a page's longer text in blocks with common words; below it the page's language has no list.
LEAST_LISTED = 0.25
#: Least share of a page's text, without links and short blocks, in its article elements; below it they are teasers.
LEAST_IN_ARTICLE = 0.4

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)\]\]>|<[!?][^>]*>"
    # A quote without its partner ends with the tag.
    r"|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)"
    r"(?:(?P<rest>(?:[^>\"']|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>]))*+)>|(?P<odd>[^>]*)(?:>|\Z))", re.S)
_RAW_END = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in HIDDEN}
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_UNSEEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[^\W\d_]+")
#: Chinese, Japanese and Korean characters; one says as much as about three letters.
_DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


class Aside:
    """An element that seems to be no part of the article."""

    __slots__ = ("kind", "worst", "parent", "children", "inside", "holds", "own", "held", "layout")

    #: Whether it may be a layout element around the page: easily, if it holds an article or title, or never.
    LAYOUT, SECTION, FIXED = range(3)

    def __init__(self, kind: int, parent: "Aside | None", inside: bool):
        self.kind, self.parent = kind, parent
        self.worst = max(kind, parent.worst) if parent else kind
        self.children: list[Aside] = []
        self.inside = inside  # within an article
        self.holds: set[str] = set()
        self.own, self.held = [0, 0], 0
        self.layout = False
        if parent:
            parent.children.append(self)


class Block:
    """A run of text between block-level tags, and the innermost aside around it."""

    __slots__ = ("parts", "linked", "around", "inside", "heading", "text", "good")

    def __init__(self, around: Aside | None, inside: bool, heading: bool):
        self.parts: list[str] = []
        self.linked = 0
        self.around, self.inside, self.heading = around, inside, heading
        self.text = ""
        self.good: bool | None = None

    @property
    def aside(self) -> bool:
        return self.around is not None and not self.around.layout

    @property
    def size(self) -> int:
        """Characters outside links."""
        return max(0, len(self.text) - self.linked)


@lru_cache(4096)
def _aside_kind(name: str, rest: str) -> int | None:
    if name in ("form", "fieldset"):
        return Aside.FIXED if _UNSEEN.search(rest) else Aside.LAYOUT
    if name in SURROUNDINGS:
        return Aside.FIXED
    if not rest or name in ("body", "html") or name in ARTICLE:
        return None
    if _UNSEEN.search(rest):
        return Aside.FIXED
    named = " ".join(m[1] for m in _NAMED.finditer(rest)).lower().replace("_", "-")
    if not named or not ASIDE_NAMES.search(named):
        return None
    return Aside.SECTION if LONG_ASIDE_NAMES.search(named) else Aside.LAYOUT


class OpenTags:
    """The elements that are open, each with the innermost aside that its text is in."""

    def __init__(self) -> None:
        self.tags: list[tuple[str, Aside | None]] = []
        self.places: dict[str, list[int]] = {}
        self.articles = 0

    def around(self) -> Aside | None:
        return self.tags[-1][1] if self.tags else None

    def open(self, name: str, around: Aside | None) -> None:
        self.places.setdefault(name, []).append(len(self.tags))
        self.tags.append((name, around))
        self.articles += name in ARTICLE

    def close(self, name: str) -> None:
        """A stray end tag closes nothing, and none closes the elements around an article."""
        if not self.places.get(name):
            return
        place = self.places[name][-1]
        if name in ("p", "li", "td", "tr") and len(self.tags) - place > 4:
            return
        while len(self.tags) > place:
            closed, _ = self.tags.pop()
            self.places[closed].pop()
            self.articles -= closed in ARTICLE


def blocks(html: str) -> tuple[list[Block], list[Aside]]:
    """The page's blocks with text, and its asides, both in page order."""
    found: list[Block] = []
    asides: list[Aside] = []
    tags = OpenTags()
    endless: set[str] = set()
    links = at = 0
    block = Block(None, False, False)

    def text(value: str) -> None:
        if value:
            block.parts.append(value)
            if links and not value.isspace():
                block.linked += len(" ".join(unescape(value).split()))

    while True:
        tag = _MARKUP.search(html, at)
        text(html[at:tag.start()] if tag else html[at:])
        if not tag:
            break
        at = tag.end()
        if tag["data"]:
            text(tag["data"].replace("&", "&amp;"))
        if not tag["name"]:
            continue
        name, rest = tag["name"].lower(), tag["rest"] if tag["odd"] is None else tag["odd"]
        if name == "br":
            text(" ")
        if name in HIDDEN:
            if not tag["end"] and not rest.endswith("/") and name not in endless:  # its content is no markup
                end = _RAW_END[name].search(html, at)
                if end or name in CODE:
                    at = end.end() if end else len(html)
                else:
                    endless.add(name)
            continue
        if not tag["end"]:
            if name == "body":  # whatever was left open before
                tags, links = OpenTags(), 0
            around = tags.around()
            if around and (name in ARTICLE or name == "h1"):
                around.holds.add(name)
            if name == "a":
                links = 1
            elif name not in VOID:
                kind = _aside_kind(name, rest)
                if kind is not None:
                    around = Aside(kind, around, tags.articles > 0)
                    asides.append(around)
                if kind is not None or name not in INLINE:
                    tags.open(name, None if name == "main" else around)  # a page has one main element
        elif name == "a":
            links = 0
        else:
            tags.close(name)
        if name not in INLINE:
            found.append(block)
            links = links if name not in ("p", "div", "li") else 0
            block = Block(tags.around(), tags.articles > 0, name in HEADINGS and not tag["end"])
    found.append(block)
    for block in found:
        block.text = " ".join(unescape("".join(block.parts)).split())
    for aside in reversed(asides):
        if aside.parent:
            aside.parent.holds |= aside.holds
    return [block for block in found if block.text], asides


def _mark_layout(page: list[Block], asides: list[Aside]) -> None:
    """Find the asides that are layout elements around the page's text.

    Such an element holds an article or most of the text, and little text stands free beside
    it.  Outer elements go first, so a long sidebar within one is compared with the article.
    Text is added up once per element, from the innermost ones outwards.
    """
    for kind in (Aside.LAYOUT, Aside.SECTION):
        # Characters outside links, of the whole page and of its articles.
        total, free = [0, 0], [0, 0]
        for aside in asides:
            aside.own, aside.held = [0, 0], 0
        for block in page:
            if block.aside and block.around.worst > kind:
                continue
            for scope in range(1 + block.inside):
                total[scope] += block.size
                (block.around.own if block.aside else free)[scope] += block.size
        for aside in reversed(asides):
            aside.held += aside.own[0]
            if aside.parent:
                aside.parent.held += aside.held
        if kind == Aside.SECTION and free[0]:
            return
        outer = [aside for aside in asides if not aside.layout and (aside.parent is None or aside.parent.layout)]
        while outer:  # what stands free only grows, so each element is judged once
            layout = [
                aside for aside in outer if aside.held > 2 * free[aside.inside] and (
                    aside.holds & ARTICLE or 2 * aside.held > total[aside.inside] and (kind == Aside.LAYOUT or aside.holds))]
            for aside in layout:
                aside.layout = True
                free = [a + b for a, b in zip(free, aside.own)]
            outer = [child for aside in layout for child in aside.children]


def _size(text: str) -> int:
    """Length in letters."""
    return len(text) if text.isascii() else len(text) + 2 * len(_DENSE.findall(text))


def _common(text: str) -> float:
    """Share of common words."""
    words = [w.lower() for w in _WORD.findall(text)]
    return sum(w in COMMON_WORDS for w in words) / max(1, len(words))


def _has_listed_words(page: list[Block]) -> bool:
    """Whether the page is in a language whose common words are known."""
    sizes = [(_size(block.text), _common(block.text)) for block in page
             if not block.aside and block.linked <= LONG_LINKS * len(block.text)]
    longer = [(size, common) for size, common in sizes if size >= SHORT_CHARS]
    listed = sum(size for size, common in longer if common >= FEW_COMMON)
    return listed >= LEAST_LISTED * sum(size for size, _ in longer)


def _first_pass(block: Block, has_article: bool, listed: bool) -> bool | None:
    """Good, not good, or open; without ``listed`` words by length and links alone."""
    if block.aside or block.inside != has_article:
        return False
    if block.linked > LONG_LINKS * len(block.text):
        return None if has_article else False
    size = _size(block.text)
    if not listed:
        return True if size >= SHORT_CHARS else None
    common = _common(block.text)
    if size >= SHORT_CHARS and common >= MANY_COMMON:
        return True
    if size >= LONG_CHARS:
        return has_article or common >= FEW_COMMON
    return None


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line breaks; empty if the page has none."""
    page, asides = blocks(html or "")
    _mark_layout(page, asides)
    inside = sum(block.size for block in page if block.inside and not block.aside)
    outside = sum(block.size for block in page if not block.inside and not block.aside and block.size >= SHORT_CHARS)
    has_article = inside > 0 and inside >= LEAST_IN_ARTICLE * (inside + outside)
    listed = has_article or _has_listed_words(page)
    for block in page:
        block.good = _first_pass(block, has_article, listed)
    decided = [i for i, block in enumerate(page) if block.good is not None]
    labels = {i: page[i].good for i in decided}
    for i, block in enumerate(page):
        if block.good is None:
            at = bisect_left(decided, i)
            near = decided[max(0, at - 1):at + 1]
            if block.heading and at < len(decided):
                near = decided[at:at + 1]  # a heading belongs to what follows
            least = min((abs(i - j) for j in near), default=0)
            # Open blocks of an article stand among good ones; elsewhere a tie is good.
            block.good = has_article or any(labels[j] for j in near if abs(i - j) == least)
    return "\n".join(block.text for block in page if block.good)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "html"):
            texts = [main_text((x or b"").decode("utf-8", "replace")) for x in piece.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text and its length for every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text.  Repeated rows are read each, null ids and urls
    are passed on, and further columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("binary").alias("html"))
    return rows.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")
