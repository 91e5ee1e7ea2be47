"""Main text of web pages by scoring the page's tree.

Paragraphs earn points for their length and commas and pass them to their ancestors, less with every level. A
container's points are discounted by the share of its text inside links. An article or main element around the best
container is kept, with those of its siblings that look like parts of the same article. Without such an element
everything around the best container is kept that does not consist of links. Menus, forms, notices, adverts, comments and
other parts that never hold an article are dropped before.

Class names say what a part is for, but page builders also put them on the container of the article, and some systems
wrap a page in one form. Parts with such names, taken together by name, are therefore kept when they hold most of the
page's running text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from encore.llm.blocks import with_result

# Elements whose content is never article text.
DROPPED = frozenset("""head title script style noscript template iframe object embed svg math canvas audio video map
nav footer aside button select option textarea input label dialog menu""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
# Elements that run inside a line of text. They make no node of their own.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp
small span strike strong sub sup time tt u var""".split())
PARAGRAPHS = frozenset("p pre blockquote li dd td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag of the key ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
# Words in class, id and role that mark a part as something other than the article. The first never hold one.
NEVER = """ads? advert\\w* sponsor\\w* cookies? consent comments? disqus replies respond newsletter subscribe signup login
breadcrumbs? menu nav navbar navigation pagination pager""".split()
SELDOM = """promo\\w* banner notice alert sidebar share sharing social related recommended popup modal footer masthead
site-header page-header topbar widget toc complementary contentinfo""".split()
MARK = re.compile(rf"(?:^|.*[-_])(?:({'|'.join(NEVER)})|{'|'.join(SELDOM)})(?:$|[-_\d].*)", re.IGNORECASE)
# Names that tell how a page is laid out, such as no-sidebar or comments-open.
LAYOUT = re.compile(r"(?:no|has|with|without|hide)[-_].*|.*[-_](?:open|closed|enabled|disabled)", re.IGNORECASE)
# Marked parts are kept when they hold this many times the running text of the unmarked ones.
MOST = 3


def part_mark(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """The names that mark an element as something other than the article; empty for ordinary elements.

    An exclamation mark leads if the element never holds an article.
    """
    names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).split()
    found = [(name, match) for name in names if (match := MARK.match(name)) and not LAYOUT.fullmatch(name)]
    if found:
        return "!" * any(match[1] for _, match in found) + " ".join(name for name, _ in found)
    # A form's own attributes tell a search box from a form around the whole page.
    return " ".join(["form", *(value or "" for _, value in attrs)]) if tag == "form" else ""


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "mark", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, mark: str = ""):
        self.tag, self.parent, self.dropped, self.mark = tag, parent, dropped, mark
        self.children: list[Node | str] = []
        self.points = self.chars = self.linked = 0.0


class TreeBuilder(HTMLParser):
    """Block elements of a page as a tree; inline elements only add text to the block they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("", None, False)
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag != "wbr":
                self.node.children.append(" ")
            return
        mark = "" if tag in ("html", "body", "article", "main") else part_mark(tag, attrs)
        if tag in INLINE:
            self.links += tag == "a"
            if not mark or tag == "a":
                return
        self.links = 0 if tag not in INLINE else self.links
        if self.node.tag == "p" and tag not in INLINE:
            self.node = self.node.parent
        elif self.node.tag in ENDS.get(tag, ()):
            self.node = self.node.parent
        dropped = tag in DROPPED or tag == "header" and not self.within("article", "main")
        node = Node(tag, self.node, dropped or self.node.dropped, mark)
        self.node.children.append(node)
        self.node = node

    def within(self, *tags: str) -> bool:
        node = self.node
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        node = self.node
        while node is not None and node.tag != tag:
            if tag in INLINE and node.tag not in INLINE:
                return
            node = node.parent
        if node is not None and node.parent is not None:
            self.node = node.parent

    def handle_data(self, data: str) -> None:
        if self.node.dropped:
            return
        self.node.children.append(data)
        size = len(data.strip())
        self.node.chars += size
        self.node.linked += size * (self.links > 0)


def _drop_marked(root: Node) -> None:
    """Drop the marked parts, except those that hold most of the page's running text."""
    text: Counter[str] = Counter()
    nodes, marks = [root], [""]
    for node, mark in zip(nodes, marks, strict=True):
        text[mark] += int(node.chars - node.linked)
        for child in node.children:
            if isinstance(child, Node) and not child.dropped:
                nodes.append(child)
                marks.append(child.mark or mark)
    if len(text) == 1:
        return
    kept, seen = {""}, text.pop("")
    for mark, size in text.most_common():
        if mark[0] != "!" and size > MOST * seen:
            kept.add(mark)
            seen += size
    holds = set()
    for node, mark in zip(reversed(nodes), reversed(marks), strict=True):
        if node.mark and mark in kept or id(node) in holds:
            holds.add(id(node.parent))
        elif node.mark:
            node.dropped = True


def _score(root: Node) -> list[Node]:
    """Give every node its points and sizes; returns the nodes that may hold an article."""
    nodes = [root]
    for node in nodes:
        nodes += [child for child in node.children if isinstance(child, Node) and not child.dropped]
    for node in reversed(nodes):
        if node.tag in PARAGRAPHS or node.tag not in HEADINGS and any(
                isinstance(child, str) and child.strip() for child in node.children):
            text = "".join(child for child in node.children if isinstance(child, str))
            density = node.linked / node.chars if node.chars else 0
            points = (1 + text.count(",") + len(text.strip()) / 100) * (1 - density) if text.strip() else 0
            holder, share = node.parent if node.tag in PARAGRAPHS else node, 1.0
            while holder is not None:
                holder.points += points * share
                holder, share = holder.parent, share / 2
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    return [node for node in nodes if node.tag not in PARAGRAPHS and node.tag not in HEADINGS]


def _value(node: Node) -> float:
    return node.points * (1 - node.linked / node.chars) if node.chars else 0.0


def _few_links(linked: float, chars: float) -> bool:
    return not linked or linked < 0.25 * chars


def _without_link_lists(best: Node) -> Node:
    """The whole page without the parts beside ``best``, or beside a container of it, that are mostly links."""
    while best.parent is not None:
        parent = best.parent
        parts = [child for child in parent.children if isinstance(child, Node) and not child.dropped]
        loose = _few_links(parent.linked - sum(part.linked for part in parts),
                           parent.chars - sum(part.chars for part in parts))
        parent.children = [child if (loose if isinstance(child, str) else child is best or child.tag in HEADINGS or
                                     _few_links(child.linked, child.chars)) else " " for child in parent.children]
        best = parent
    return best


def _blocks(node: Node, out: list[str]) -> None:
    """Append the text of each block below ``node`` in page order."""
    stack: list[Node | str | None] = [node]
    line: list[str] = []
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            line.append(top)
        elif top is None or not top.dropped:
            if top is None or top.tag not in INLINE:
                out.append(" ".join("".join(line).split()))
                line.clear()
            if top is not None:
                stack.append(None)
                stack.extend(reversed(top.children))
    out.append(" ".join("".join(line).split()))


def main_text(html: str) -> str:
    """The article of a page: white space inside a block is one space, blocks are joined by one space."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _drop_marked(builder.root)
    holders = _score(builder.root)
    best = max(holders, key=_value)
    if not _value(best):
        return ""
    node = best
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    best = node or _without_link_lists(best)
    kept = [best]
    if best.parent is not None and best.tag != "main":
        enough = 0.2 * _value(best)
        kept = [child for child in best.parent.children if isinstance(child, Node) and not child.dropped and (
            child is best or child.tag in HEADINGS or child.chars and child.linked < 0.25 * child.chars and (
                _value(child) >= enough or child.tag == "p"))]
    blocks: list[str] = []
    for child in kept:
        _blocks(child, blocks)
    return " ".join(filter(None, blocks))


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "main_text") -> DataFrame:
    """Add the main text of every page.

    The whole html is read. A null or empty html, or a page without running text, gives an empty string. Cut-off
    pages and unclosed elements are read as far as they go. Rows are read alone, so repeated rows get equal results.
    A column named ``into`` is replaced.
    """
    return with_result(pages, lambda column: pa.array([main_text(x) if x else "" for x in column.to_pylist()],
                                                      pa.string()), into, T.StringType(), html)
