"""Extracts the article of a web page from its marks, or from where its text lies.

Markup is stripped first: every block of the page becomes a line, and elements that never
hold an article (scripts, menus, forms, adverts, comments and the like) become none,
unless the page's marked article lies inside them.  Where the page marks its article as
such, all lines inside the mark are the text.

Elsewhere the lengths of the lines are summed over a sliding window.  The text surges
where the sum first passes a threshold and dives where it falls to nothing; the heaviest
stretch between a surge and its dive is the article's core.  The article also has the
paragraphs beside the core in the same parent element, what lies between them, and the
headings and short lines that lead up to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is not parsed as markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
#: Elements that never hold the article.
ASIDE = RAW | set("head nav footer aside form menu dialog button select template noscript svg canvas object".split())
#: Whole names in class, id or role that mark such an element.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent"
    " disqus footer menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget complementary contentinfo search ad-container comment-list comments-area"
    " cookie-banner related-posts share-buttons site-footer social-share widget-area".split()
)
#: Elements inside a line; all others end it.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr img".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
PROSE = set("p h1 h2 h3 h4 h5 h6".split())
#: Elements that end, without a closing tag, where one of the named elements begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}
HEAD = RAW | set("head meta link base noscript template".split())
SEPARATORS = " \t\r\n\f\xa0|/,;:.>*·•»›–—-"
WINDOW, SURGE = 3, 80


class Tag(NamedTuple):
    start: int
    end: int
    name: str
    closing: bool
    attributes: str


class Element:
    """A block or inline element: its parent block, enclosing articles, end, and whether others hold articles."""

    __slots__ = ("name", "parent", "articles", "end", "holds")

    def __init__(self, name: str, parent: Element | None, end: int, holds: tuple[int, int]):
        self.name, self.parent, self.end, self.holds = name, parent, end, holds
        self.articles: tuple[Element, ...] = parent.articles if parent else ()
        if name in ARTICLE:
            self.articles += (self,)


class Line(NamedTuple):
    text: str
    plain: int
    block: Element


def ends_before(name: str, new: str) -> bool:
    """Whether an open element ``name`` ends where an element ``new`` begins."""
    if name == "p":
        return new not in INLINE
    return new not in HEAD if name == "head" else new in ENDED_BY.get(name, ())


def parse(html: str) -> tuple[list[Tag], list[Element | None], list[Element]]:
    """All tags, the element that each opens (if any) and the innermost block after each.

    An element's ``end`` is the number of the first tag that is not inside it; ``holds``
    counts the articles and main parts within.
    """
    root = Element("", None, 0, (0, 0))
    tags: list[Tag] = []
    opened: list[Element | None] = []
    inner: list[Element] = []
    stack, blocks, names, at, articles, mains = [root], [0], Counter(), 0, 0, 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            blocks.pop()
            names[element.name] -= 1
            element.end = len(tags)
            element.holds = (articles - element.holds[0], mains - element.holds[1])

    while m := TAG.search(html, at):
        at, name, closing, element = m.end(), (m[2] or "").lower(), bool(m[1]), None
        if closing and names[name]:
            lowest = blocks[-1] if name in INLINE else 0
            depth = next((d for d in range(len(stack) - 1, lowest, -1) if stack[d].name == name), 0)
            if depth:
                close(depth)
        elif name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name and not closing and name not in VOID:
            while ends_before(stack[depth := blocks[-1]].name, name):
                close(depth)
            element = Element(name, stack[blocks[-1]], 0, (0, 0))
            articles += name == "article"
            mains += name == "main"
            element.holds = (articles, mains)
            names[name] += 1
            blocks.append(blocks[-1] if name in INLINE else len(stack))
            stack.append(element)
        tags.append(Tag(m.start(), at, name, closing, m[3] or ""))
        opened.append(element)
        inner.append(stack[blocks[-1]])
    close(1)
    return tags, opened, [root, *inner]


def beside_article(tag: Tag, element: Element) -> bool:
    """Whether the element is no part of an article, nor around one.

    Articles within an article are its comments, so they do not save what holds them.
    """
    around = element.parent.articles
    articles, mains = element.holds
    if tag.name in ARTICLE or mains or (articles and all(a.name != "article" for a in around)):
        return False
    if tag.name in ASIDE or (tag.name == "header" and not around):
        return True
    if tag.name in {"body", "html"} or (around and tag.name in PROSE):
        return False
    given = (m[1] or m[2] or m[3] or "" for m in NAMES.finditer(tag.attributes))
    return any(name in ASIDE_WORDS for names in given for name in names.lower().split())


def page_lines(html: str) -> list[Line]:
    """Text, letters outside links and block of each line."""
    tags, opened, inner = parse(html)
    lines: list[Line] = []
    parts: list[str] = []
    plain, link, at, i = 0, False, 0, 0

    def end_line(block: Element) -> None:
        nonlocal plain
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append(Line(text, min(plain, len(text)), block))
        parts.clear()
        plain = 0

    while i <= len(tags):
        text = html[at : tags[i].start if i < len(tags) else len(html)]
        parts.append(text)
        plain += 0 if link else len(unescape(text).strip(SEPARATORS))
        if i == len(tags):
            break
        tag, element = tags[i], opened[i]
        at = tag.end
        skipped = element is not None and beside_article(tag, element)
        if tag.name and (skipped or tag.name not in INLINE):
            end_line(inner[i])
        if skipped:
            i = element.end
            at = tags[i].start if i < len(tags) else len(html)
            continue
        if tag.name == "a":
            link = not tag.closing and "href" in tag.attributes.lower()
        i += 1
    end_line(inner[-1])
    return lines


def core(weights: list[int]) -> tuple[int, int]:
    """The heaviest stretch between a surge and its dive; pages with little text surge at their most."""
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(weights))]
    surge, best, heaviest, i = max(1, min(SURGE, max(sums, default=0))), (0, 0), 0, 0
    while i < len(weights):
        if not weights[i] or sums[i] < surge:
            i += 1
            continue
        end = i
        while end < len(weights) and sums[end]:
            end += 1
        if (weight := sum(weights[i:end])) > heaviest:
            best, heaviest = (i, end), weight
        i = end
    return best


def unmarked_article(lines: list[Line]) -> list[Line]:
    """The core with its sibling paragraphs, all between them, and the lines that lead up to it."""
    start, end = core([line.plain for line in lines])
    if start == end:
        return []
    block = max(lines[start:end], key=lambda line: line.plain).block
    several = block.name not in PROSE and sum(line.block is block for line in lines) > 1
    parent, kinds = (block, PROSE) if several or not block.parent else (block.parent, PROSE | {block.name})

    def sibling(line: Line) -> bool:
        return line.block.parent is parent and line.block.name in kinds

    own = [i for i, line in enumerate(lines) if line.plain and (line.block is parent or sibling(line))]
    start, end = min([start, *own]), max([end - 1, *own]) + 1
    while start and (lines[start - 1].plain or lines[start - 1].block.name in PROSE):
        start -= 1
    while end < len(lines) and lines[end].block.name in PROSE and sibling(lines[end]):
        end += 1
    return lines[start:end]


def main_text(html: str | None) -> str:
    """The article's lines, joined by single spaces; empty if there is none."""
    lines = page_lines(html or "")
    inside: dict[Element, int] = {}
    for line in lines:
        for article in line.block.articles[-1:]:
            inside[article] = inside.get(article, 0) + len(line.text)
    if inside:
        chosen = max(inside, key=inside.__getitem__)
        article = [line for line in lines if chosen in line.block.articles]
    else:
        article = unmarked_article(lines)
    return " ".join(line.text for line in article)


def extract_main_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """``pages`` with the article of the whole ``html`` as column ``into``.

    Character references are decoded and white space becomes single spaces.  Null or
    empty pages, and pages without running text, give an empty text.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text, na_action=None).astype(object)

    return pages.withColumn(into, F.pandas_udf(extract, "string")(F.coalesce("html", F.lit(""))))
