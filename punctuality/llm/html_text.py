"""The main text of web pages by scoring the tree of elements.

Menus, adverts, comments and the like are dropped by their tags and names.  If
the page has an article element, or else a main element, the text is what is left
in it.  Otherwise each block of text gives points for itself, its length and its
commas to the few block elements around it, fewer the further out.  An element's
points are discounted by the share of its text that lies in links.  The element
with most points is kept, and so are its siblings that hold prose.

The work grows in proportion to the page, however deeply its elements nest.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Elements that are never part of an article's text.
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form head header iframe menu nav noscript object script select"
    " style svg template textarea".split()
)
#: Whole names of a class, id or role that mark such elements, in lower case with hyphens.
MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe"
    " teaser teasers toolbar widget"
    " ad-slot commentlist cookie-consent cookie-notice main-menu main-nav nav-links nav-menu newsletter-signup"
    " page-footer page-header related-articles related-links related-posts related-stories search-form share-buttons"
    " share-links side-bar site-footer site-header site-nav social-links social-media social-share sponsored-content"
    " top-bar top-nav".split()
)
#: Words that mark an element also at the end of a longer name, as in ``user-comments``.
FINAL_MARKS = frozenset("advert adverts advertisement comment comments disqus newsletter replies sidebar teaser teasers".split())
#: Words for a box, which say nothing about what is in it.
BOXES = frozenset("area bar block body box container inner list section wrap wrapper".split())
#: Words that begin a name which tells of something elsewhere on the page, as in ``no-sidebar``.
ELSEWHERE = frozenset("has hide no show with without".split())
#: What tells a teaser or a comment from the article, if it is an article element too.
NOT_ARTICLE = frozenset("comment comments related replies reply teaser teasers".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6"
    " hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPHS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: Elements whose end tag is missing when one of these starts inside them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset(("script", "style", "textarea", "title"))
#: Headings and paragraphs are kept whatever their class says.
ALWAYS = frozenset("html body main h1 h2 h3 h4 h5 h6 p".split())
#: How many elements around a block get points from it.
LEVELS = 5

_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S
)
_NAMED = re.compile(r"""(?<![\w:-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


_COPYRIGHT = re.compile(r"\W*(?:©|\(c\)|copyright\b)", re.I)


def _marked(tag: str, attributes: str) -> bool:
    """Whether the class, id or role says that the element is no part of an article's text."""
    if tag in ALWAYS or "=" not in attributes:
        return False
    for name in " ".join(x.strip("\"'") for x in _NAMED.findall(attributes)).lower().replace("_", "-").split():
        words = [w for w in name.split("-") if w]
        while len(words) > 1 and words[-1] in BOXES:
            words.pop()
        if not words or len(words) > 1 and words[0] in ELSEWHERE:
            continue
        if tag == "article":
            if words[-1] in NOT_ARTICLE:
                return True
        elif name in MARKS or "-".join(words) in MARKS or words[-1] in FINAL_MARKS:
            return True
    return False


class _Page:
    """Elements in the order of their start tags, and the blocks of text between block tags."""

    def __init__(self, html: str):
        # Of each element: tag, parent, nearest block element (itself included), depth, and the number after its last inner one.
        self.tags, self.parents, self.block, self.depth, self.ends = ["html"], [-1], [0], [0], [0]
        self.skipped, self.linked, self.stack = [False], [False], [0]
        self.open: dict[str, list[int]] = {}  # depths at which a tag is open
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.pieces: list[str] = []
        self.link_chars = 0
        at, last = 0, html.rfind(">") + 1  # no tag ends after that
        while found := _MARKUP.search(html, at, last):
            self._text(html[at : found.start()])
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                self._end(tag)
                continue
            self._start(tag, found[3])
            if tag in RAW:
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at, last)
                at = close.end() if close else len(html)
                self._end(tag)
        self._text(html[at:].partition("<!--")[0])
        self._break()
        self._close(0)

    def _text(self, raw: str) -> None:
        if raw and not self.skipped[self.stack[-1]]:
            text = unescape(raw)
            self.pieces.append(text)
            if self.linked[self.stack[-1]]:
                self.link_chars += len(text)

    def _break(self) -> None:
        """End the block at hand; it belongs to the innermost block element."""
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append((self.block[self.stack[-1]], text, min(self.link_chars, len(text))))
        self.pieces, self.link_chars = [], 0

    def _innermost(self, tags) -> int:
        """The greatest depth at which one of ``tags`` is open; 0 if none is."""
        return max((self.open[t][-1] for t in tags if self.open.get(t)), default=0)

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
            return
        if tag in BLOCKS or tag in SKIPPED:
            self._break()
            around = self.block[self.stack[-1]]
            if self.tags[around] == "p":
                self._close(self.depth[around])
        if tag in CLOSES:
            depth = self._innermost(CLOSES[tag])
            if depth > self._innermost(("ul", "ol", "dl", "table", "select")):
                self._break()
                self._close(depth)
        if tag in EMPTY or tag in ("html", "body") and self.open.get(tag):
            return
        parent = self.stack[-1]
        # The header of an article holds its headline, that of a page does not.
        dropped = tag in SKIPPED and not (tag == "header" and self._innermost(("article", "main")))
        number = len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.block.append(number if tag in BLOCKS else self.block[parent])
        self.depth.append(len(self.stack))
        self.ends.append(0)
        self.skipped.append(self.skipped[parent] or dropped or tag == "title" or _marked(tag, attributes))
        self.linked.append(self.linked[parent] or tag == "a")
        self.open.setdefault(tag, []).append(len(self.stack))
        self.stack.append(number)

    def _end(self, tag: str) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self._break()
        if depth := self._innermost((tag,)):
            self._close(depth)

    def _close(self, depth: int) -> None:
        """Close all elements at ``depth`` and within."""
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.ends[element] = len(self.tags)
            if element:
                self.open[self.tags[element]].pop()


def main_text(html: str | None) -> str:
    """The article's blocks of text, joined by empty lines; empty if the page has none.

    White space within a block becomes one space and character references are
    decoded.  A page without markup is one block.
    """
    page = _Page(html or "")
    if not page.blocks:
        return ""
    size = len(page.tags)
    chars, links = [0] * size, [0] * size
    for element, text, in_links in page.blocks:
        chars[element] += len(text)
        links[element] += in_links
    for element in range(size - 1, 0, -1):
        chars[page.parents[element]] += chars[element]
        links[page.parents[element]] += links[element]
    kept = []
    for tag in ("article", "main"):
        found = [e for e in range(size) if page.tags[e] == tag and chars[e]]
        if found and not kept:
            kept = [max(found, key=lambda e: chars[e] - links[e])]
    inside = [0] * (size + 1)
    for element in kept or _best(page, chars, links):
        inside[element] += 1
        inside[page.ends[element]] -= 1
    inside = list(accumulate(inside))
    return "\n\n".join(text for element, text, _ in page.blocks if inside[element])


def _best(page: _Page, chars: list[int], links: list[int]) -> list[int]:
    """The element with most points, and its siblings that hold prose."""
    points = [0.0] * len(page.tags)
    prose = set()  # elements around a block that reads like a sentence
    for element, text, in_links in page.blocks:
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        around = page.block[page.parents[element]] if page.tags[element] in PARAGRAPHS and element else element
        for level in range(1, LEVELS + 1):
            points[around] += worth / level
            if around == 0:
                break
            around = page.block[page.parents[around]]
        if text[-1] in ".!?…。！？:\"”»" and in_links < 0.3 * len(text) and not _COPYRIGHT.match(text):
            while element not in prose and element >= 0:
                prose.add(element)
                element = page.parents[element]
    scores = [p * (1 - a / c) if c else 0.0 for p, a, c in zip(points, links, chars, strict=True)]
    best = max(range(len(scores)), key=scores.__getitem__)
    siblings = (e for e in range(best and page.parents[best] + 1, len(page.tags)) if best and page.parents[e] == page.parents[best])
    headings = ("h1", "h2", "h3")
    return [best] + [e for e in siblings if e != best and links[e] < 0.3 * chars[e] and (e in prose or page.tags[e] in headings)]


def main_text_of(html: Column | str) -> Column:
    """The main text of each whole page; empty for null."""

    @arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())

    return extracted(html)
