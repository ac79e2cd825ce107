"""Main text of web pages by composite text density.

Every element of the parsed page gets a density: its characters per tag,
lowered when much of its text stands in links. The element whose children
have the largest density sum holds the article; it is widened towards the
page body while what it gains is as dense as the sparsest element on that
path. Pages are independent, so the work is one pass of Arrow batches over
the scan, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements that never hold article text: code, media and controls.
TEXTLESS = frozenset(
    "head script style noscript template iframe object svg canvas button select textarea audio video datalist".split())

# Elements that are page furniture unless they hold the article.
FURNITURE = frozenset("nav footer aside form menu dialog".split())

# Words in class, id or role that mark page furniture, adverts, notices and
# reader comments.
FURNITURE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr hidden masthead menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promoted promotion related replies respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split())

# Words that only say what kind of box an element is. Within an article, a name
# marks furniture by itself only where it has no other word: "comment-list"
# does, "share-price" may be about shares.
LAYOUT_WORDS = frozenset(
    "area article articles bar block body box btn button buttons card cards container content form group icon icons inner "
    "item items link links list main module outer panel post posts row section slot small stories story text title top "
    "bottom left right unit wrap wrapper".split())

# Elements that start and end a block of text; others flow within one.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())

# An open element of the first kind ends where one of the second kind starts.
ENDED_BY = {
    "p": BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html"},
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "head": frozenset(["body"]), "option": frozenset(["option"]),
}

# Elements that an implied end does not reach beyond.
SCOPES = frozenset("article section div table ul ol dl td th blockquote aside main body html form nav footer".split())

LINK_LIST_SHARE = 0.5

# Elements that show where the article is; the first kind is rare elsewhere.
TITLES = frozenset(["h1", "main"])
MARKS = TITLES | {"article"}

# Elements around a whole page, menus included.
WHOLE_PAGE = frozenset(["html", "body", "form"])

# Stands between the texts of two blocks.
BLOCK_EDGE = object()


class Element:
    __slots__ = ("tag", "parts", "parent", "chars", "link_chars", "tags", "link_tags", "density", "density_sum", "dropped",
                 "furniture", "plain", "whole", "inside", "marks", "in_article", "endable")

    def __init__(self, tag: str, parent: "Element | None", dropped: bool = False, furniture: float = 0.0) -> None:
        self.tag, self.parent, self.dropped, self.furniture = tag, parent, dropped, furniture
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        # The next element upwards that a start tag may end.
        self.endable = self if tag in ENDED_BY else None if tag in SCOPES or parent is None else parent.endable
        self.parts: list = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0
        # For drop_furniture: characters outside links and all, tags of TITLES
        # below, and number of MARKS below that are in no further furniture.
        self.plain, self.whole, self.inside, self.marks = 0, 0, frozenset(), 0


def is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true"
               or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value or "", re.I)
               for name, value in attrs)


def furniture_level(tag: str, attrs: list[tuple[str, str | None]], within_article: bool) -> float:
    """How surely an element is page furniture by its tag or by the words of
    its class, id and role: 1 surely, 0.5 only if its text is mostly links, 0
    not. A header inside the article holds its title and stays."""
    if tag in FURNITURE or tag == "header" and not within_article:
        return 1.0
    if tag in ("html", "body", "article", "main"):
        return 0.0
    level = 0.0
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for own in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower().split():
                words = set(re.findall(r"[a-z]+", own))
                if words & FURNITURE_WORDS:
                    if not within_article or words <= FURNITURE_WORDS | LAYOUT_WORDS:
                        return 1.0
                    level = 0.5
    return level


class TreeBuilder(HTMLParser):
    """Builds elements with their text in page order, mending missing and
    stray end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]
        # Open elements by tag, so that a stray end tag costs no search.
        self.open = Counter(["html"])

    def _leave(self, node: Element) -> None:
        """Close an element and all that is open within it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and any(x.tag == tag for x in self.elements[:3]):
            return
        node = self.at.endable
        while node is not None:
            ended = tag in ENDED_BY[node.tag]
            if ended:
                self._leave(node)
            node = node.parent.endable if ended or node.tag not in SCOPES else None
        if tag in VOID:
            if tag in ("br", "hr"):
                self.at.parts.append(" " if tag == "br" else BLOCK_EDGE)
            return
        hidden = tag in TEXTLESS or tag not in ("html", "body", "article", "main") and is_hidden(attrs)
        child = Element(tag, self.at, self.at.dropped or hidden, furniture_level(tag, attrs, self.at.in_article))
        self.at.parts.append(child)
        self.elements.append(child)
        self.open[tag] += 1
        self.at = child

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag] or tag in ("html", "body"):
            return
        node = self.at
        while node.tag != tag:
            node = node.parent
        self._leave(node)

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.parts.append(data)


def drop_furniture(elements: list[Element]) -> None:
    """Drop what looks like page furniture, but no element that holds the article.

    That is one with the ``main`` element, or one with most of the page's text
    outside links that also has a title, or where no title or article stands
    outside furniture. So a form or a "has-sidebar" box around the page stays,
    and reader comments longer than the article go.
    """
    for e in reversed(elements):
        if e.dropped:
            continue
        own = sum(len(x.strip()) for x in e.parts if isinstance(x, str))
        e.whole += own
        e.plain = 0 if e.tag == "a" else e.plain + own
        if e.tag in TITLES:
            e.inside |= {e.tag}
        e.marks += e.tag in MARKS
        if e.parent is not None:
            e.parent.plain += e.plain
            e.parent.whole += e.whole
            e.parent.inside |= e.inside
            e.furniture = e.furniture == 1 or e.furniture > 0 and e.whole > 2 * e.plain
            e.parent.marks += 0 if e.furniture else e.marks
    page, marks = elements[0].plain, elements[0].marks
    for e in elements[1:]:
        if e.parent.dropped:
            e.dropped = True
        elif e.furniture and not e.dropped:
            if "main" in e.inside or 2 * e.plain > page and (e.inside or not marks):
                marks += e.marks
            else:
                e.dropped = True


def measure(elements: list[Element]) -> None:
    """Fill in characters, tags, densities and density sums, children first
    (an element stands behind its parent in the list)."""
    for e in reversed(elements):
        if e.dropped:
            continue
        e.chars += sum(len(" ".join(x.split())) for x in e.parts if isinstance(x, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent is not None:
            e.parent.chars += e.chars
            e.parent.link_chars += e.link_chars
            e.parent.tags += e.tags + 1
            e.parent.link_tags += e.link_tags
    body = elements[0]
    body_share = body.link_chars / max(body.chars, 1)
    for e in elements:
        if e.dropped or not e.chars:
            continue
        tags, links, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
        plain = max(e.chars - e.link_chars, 1)
        base = math.log(e.chars / plain * e.link_chars + body_share * e.chars + math.e)
        e.density = e.chars / tags * max(math.log(e.chars / links * tags / link_tags), 0.0) / base
        if e.parent is not None:
            e.parent.density_sum += e.density


def is_link_list(e: Element) -> bool:
    return e.tag in ("ul", "ol", "table", "div", "section") and e.link_tags > 2 and e.link_chars > LINK_LIST_SHARE * e.chars


def main_element(elements: list[Element]) -> Element:
    """The element with the largest density sum, widened towards the body.

    The threshold is the least density on the path from that element to the
    body. The parent takes over as long as at least half of the text that it
    adds stands in children that reach the threshold and are no link lists.
    A parent that adds no text is passed over.
    """
    article = best = max((e for e in elements if not e.dropped), key=lambda e: e.density_sum)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    for parent in path[1:]:
        added = parent.chars - best.chars
        dense = sum(x.chars for x in parent.parts if isinstance(x, Element) and x is not best and not x.dropped
                    and x.density >= threshold and not is_link_list(x))
        in_article = parent.tag in ("article", "main")
        if added and 2 * dense < added and not in_article:
            break
        best = parent
        article = parent if added else article
    return article


def block_texts(top: Element) -> Iterator[str]:
    """Texts of the blocks below an element, in page order, white space
    within a block turned into one space. Lists of links are left out only
    where the element is the whole page; those within an article belong to it."""
    run: list[str] = []
    todo: list = [top]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            run.append(x)
        elif x is BLOCK_EDGE:
            if text := " ".join("".join(run).split()):
                yield text
            run = []
        elif not x.dropped and not (top.tag in WHOLE_PAGE and x is not top and is_link_list(x)):
            edge = [BLOCK_EDGE] if x.tag in BLOCKS else []
            todo += [*edge, *reversed(x.parts), *edge]
    if text := " ".join("".join(run).split()):
        yield text


def without_loose_ends(html: str) -> str:
    """Turn what only looks like the beginning of a comment or tag into text:
    a parser would search the rest of the page for the end of each."""
    end = html.rfind("-->") + 1
    html = html[:end] + html[end:].replace("<!--", "")
    end = html.rfind(">") + 1
    return html[:end] + html[end:].replace("<", "&lt;")


def extract(html: str | None) -> str:
    """Main text of one page; empty for NULL, empty or textless pages."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(without_loose_ends(html))
    builder.close()
    drop_furniture(builder.elements)
    measure(builder.elements)
    return "\n".join(block_texts(main_element(builder.elements)))


@F.pandas_udf(T.StringType())
def _extract(pages: pd.Series) -> pd.Series:
    return pages.map(extract, na_action=None)


def main_text(html: str | Column) -> Column:
    """Column expression: the main text of each page, empty where there is none."""
    return _extract(html)
