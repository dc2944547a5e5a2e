"""Main text of web pages by text-to-tag ratio.

A page is read as a stream of parser events and cut into lines, one per block
element.  Each line's ratio of text to tags is smoothed with its neighbours', and
two clusters of ratios tell dense lines from sparse ones.  The article element that
holds most of the dense text is the article; on a page without one it is the lowest
element with all dense lines and their headings.  Its lines are kept whole, short ones
too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that never hold article text.
BOILERPLATE_TAGS = frozenset("""
    head title script style noscript template nav header footer aside form button select option
    textarea menu dialog iframe object svg canvas audio video
""".split())
# Words of a class or id that mark an element as something other than the article.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar widget
    comment comments disqus respond replies cookie cookies consent notice notices alert popup
    modal newsletter subscribe subscription share sharing social related recommended
""".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert menu menubar".split())
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
""".split())
VOID_TAGS = frozenset("""
    area base br col embed hr img input link meta param source track wbr
""".split())
ARTICLE_TAGS = frozenset({"article", "main"})
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements whose end tag may be left out, and what then ends them.
ENDED_BY = {
    "p": frozenset("""
        address article aside blockquote details div dl fieldset figcaption figure footer form
        h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul
    """.split()),
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "tr": frozenset({"tr"}),
    "td": frozenset({"td", "th", "tr"}),
    "th": frozenset({"td", "th", "tr"}),
}
_LINES_TO_TEXT = 3  # From a heading to the dense text it belongs to.
_LONG_RUN = 40  # Characters between two tags, which menus and labels seldom have.
_COMMENT_END = re.compile(r"(?<!<!)--\s*>")
_KERNEL = [math.exp(-d * d / 2) for d in range(-2, 3)]


@dataclass
class _Element:
    tag: str
    parent: _Element | None
    hidden: bool
    in_article: bool
    marked_by: _Element | None = None
    own_text: int = 0
    dense: int = 0
    kept_lines: int = 0
    has_text: bool = False
    densest_child: _Element | None = None
    chosen: bool = False


@dataclass
class _Line:
    element: _Element
    parts: list[str] = field(default_factory=list)
    tags: int = 1


class _LineReader(HTMLParser):
    """Cuts a page into lines and remembers the element each one stands in."""

    def __init__(self, shown: frozenset[int] = frozenset()) -> None:
        """``shown`` numbers elements that are not hidden for their class or id."""
        super().__init__(convert_charrefs=True)
        self.shown = shown
        self.marked: dict[int, _Element] = {}
        self.tags_seen = 0
        self.visible_text = 0
        self.has_article = False
        self.at = _Element("", None, False, False)
        self.elements = [self.at]
        self.open: Counter[str] = Counter()
        self.lines = [_Line(self.at)]

    def _new_line(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(_Line(self.at))
        else:
            self.lines[-1].element = self.at

    def _leave(self) -> None:
        self.open[self.at.tag] -= 1
        self.at = self.at.parent or self.at

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1].tags += 1
        while tag in ENDED_BY.get(self.at.tag, ()):
            self._leave()
        self.tags_seen += 1
        marked = _is_boilerplate(tag, attrs, self.at.in_article)
        by_word = marked and not _is_boilerplate(
            tag, [a for a in attrs if a[0] not in ("class", "id")], self.at.in_article)
        if by_word and self.tags_seen in self.shown:
            marked = by_word = False
        by_word = by_word and (not self.at.hidden or self.at.marked_by is not None)
        if tag in VOID_TAGS or tag in INLINE_TAGS and not marked:
            if tag == "br":
                self.lines[-1].parts.append(" ")
            elif tag == "hr":
                self._new_line()
            return
        self.at = _Element(tag, self.at, self.at.hidden or marked,
                           self.at.in_article or tag in ARTICLE_TAGS)
        # Text is counted for the nearest element with a class word, and not within other marks.
        if by_word:
            self.at.marked_by = self.marked[self.tags_seen] = self.at
        elif not marked:
            self.at.marked_by = self.at.parent.marked_by
        self.elements.append(self.at)
        self.open[tag] += 1
        self._new_line()

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if self.open[tag]:
            while self.at.tag != tag:
                self._leave()
            self._leave()
            self._new_line()

    def handle_data(self, data: str) -> None:
        size = len(data.strip())
        if not self.at.hidden:
            self.lines[-1].parts.append(data)
            self.visible_text += size * (size >= _LONG_RUN)
            self.has_article |= self.at.in_article and size >= _LONG_RUN
        elif self.at.marked_by:
            self.at.marked_by.own_text += size * (size >= _LONG_RUN)

    def wrongly_hidden(self) -> frozenset[int]:
        """Numbers of the element hidden for a class word that holds most text, and those around it.

        None if more text is visible, or if some of that stands in an article element.
        """
        most = max(self.marked.values(), key=lambda e: e.own_text, default=None)
        if most is None or self.has_article or most.own_text <= self.visible_text:
            return frozenset()
        around = set()
        while most:
            around.add(id(most))
            most = most.parent
        return frozenset(n for n, element in self.marked.items() if id(element) in around)


def _is_boilerplate(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS:
        return not (tag == "header" and in_article)
    for name, value in attrs:
        if name in ("class", "id"):
            words = set(re.split(r"[^a-z]+", (value or "").lower()))
            if in_article:
                words.discard("header")
            if tag not in ("html", "body") and words & BOILERPLATE_WORDS:
                return True
        elif name == "role" and (value or "").lower() in BOILERPLATE_ROLES or name == "hidden":
            return True
    return False


def _smoothed(ratios: list[float]) -> list[float]:
    padded = [0.0, 0.0, *ratios, 0.0, 0.0]
    return [sum(w * r for w, r in zip(_KERNEL, padded[i:i + 5])) for i in range(len(ratios))]


def _threshold(values: list[float]) -> float:
    """Midpoint between the means of the low and the high cluster of ``values``."""
    middle = (min(values) + max(values)) / 2
    for _ in range(20):
        low = [v for v in values if v < middle]
        high = [v for v in values if v >= middle]
        if not low:
            return middle
        moved = (sum(low) / len(low) + sum(high) / len(high)) / 2
        if moved == middle:
            break
        middle = moved
    return middle


def _choose_article(
    elements: list[_Element], lines: list[tuple[_Element, str]], dense: list[bool],
) -> None:
    """Mark the article, and all within it."""
    to_text = _LINES_TO_TEXT + 1
    for (element, text), is_dense in zip(reversed(lines), reversed(dense)):
        to_text = 0 if is_dense else to_text + 1
        element.has_text = True
        element.dense += len(text) * is_dense
        element.kept_lines += is_dense or element.tag in HEADING_TAGS and to_text <= _LINES_TO_TEXT
    for element in reversed(elements[1:]):
        parent = element.parent
        if element.has_text:
            parent.has_text = True
            parent.dense += element.dense
            parent.kept_lines += element.kept_lines
            if parent.densest_child is None or element.dense >= parent.densest_child.dense:
                parent.densest_child = element
    article = elements[0]
    while article.tag not in ARTICLE_TAGS:
        child = article.densest_child
        if child is None or child.dense < 0.8 * elements[0].dense or not (
                child.tag in ARTICLE_TAGS or child.densest_child):
            break
        article = child
    if article.tag not in ARTICLE_TAGS:
        article = elements[0]
        while (child := article.densest_child) and child.densest_child and (
                child.kept_lines == elements[0].kept_lines):
            article = child
    for element in elements:
        element.chosen = element is article or element.parent is not None and element.parent.chosen


def _without_open_ends(html: str) -> str:
    """``html`` with tags and comments that never end written as text.

    The parser would look for the end of each of them through the rest of the page.
    """
    after_tags = html.rfind(">") + 1
    html = html[:after_tags] + html[after_tags:].replace("<", "&lt;")
    after_comments = max((m.end() for m in _COMMENT_END.finditer(html)), default=0)
    return html[:after_comments] + html[after_comments:].replace("<!--", "&lt;!--")


def _read(html: str, shown: frozenset[int] = frozenset()) -> _LineReader:
    reader = _LineReader(shown)
    reader.feed(html)
    reader.close()
    return reader


def main_text(html: str | None) -> str:
    """Article text of a page, one line per block; empty for a null or empty page."""
    if not html:
        return ""
    html = _without_open_ends(html)
    reader = _read(html)
    if shown := reader.wrongly_hidden():
        reader = _read(html, shown)
    lines, ratios = [], []
    for line in reader.lines:
        text = " ".join("".join(line.parts).split())
        if text:
            lines.append((line.element, text))
            ratios.append(len(text) / line.tags)
    if not lines:
        return ""
    smooth = _smoothed(ratios)
    threshold = _threshold(smooth)
    _choose_article(reader.elements, lines, [ratio >= threshold for ratio in smooth])
    return "\n".join(text for element, text in lines if element.chosen)


def extract_main_text(html: Column) -> Column:
    """Article text of every whole page in ``html``; never null."""

    @F.pandas_udf("string")
    def main_texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return main_texts(F.coalesce(html, F.lit("")))
