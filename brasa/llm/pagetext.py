"""Main text of web pages by composite text density.

Pages are parsed leniently: unclosed and stray tags, broken character references and cut-off
pages are normal. Menus, headers and footers of the page, adverts, forms and the like are left
out first, by element and role. A class or id that names such a box only makes it a suspect.

For every remaining node the characters per tag are weighed down by its share of link text, and
count less in suspects and not at all for what is around them. The node whose children have the greatest sum of densities holds the core
of the article. An enclosing ``article`` or ``main`` is the article; without one it is the
outermost block around the core, less the boxes beside the way to the core that are thinner than
the thinnest node on it. Boxes of links that are thinner than that go from an ``article`` or ``main``
too. Suspects inside the article go if they are thin, or hold reader comments, a sidebar or a
cookie notice; headings and what encloses the core, be it a form, always stay. The blocks are returned in page
order, one per line, each with single spaces. Null and empty pages give an empty text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object"}
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
HEAD = {"base", "link", "meta"}
LEFT_OUT = {"nav", "footer", "aside", "button", "select", "menu", "dialog", "audio", "video", "canvas", "map", *RAW}
LEFT_OUT_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "form"}
SUSPECT_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget related"
    " share sharing social cookie cookies consent notice notices alert popup modal newsletter subscribe subscription signup login search comment comments disqus respond reply replies pagination pager".split()
)
#: Suspects that are no part of an article however much text they hold.
APART_WORDS = {"sidebar", "comment", "comments", "disqus", "replies", "consent"}
#: Words that make a box about cookies a notice rather than a recipe.
NOTICE_WORDS = {"notice", "notices", "banner", "bar", "popup", "modal", "alert", "message", "overlay", "policy"}
#: With these a class tells what a node has or lacks, not what it is.
STATE_WORDS = {"has", "have", "with", "without", "no", "not"}
SUSPECT_WEIGHT = 0.25
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
#: Elements that hold text rather than boxes.
TEXT = {"p", "pre", "blockquote", "figure", "hr", *HEADINGS, *INLINE}
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that a missing end tag inside them can't leave.
HOLDS = {"body", "article", "main", "section", "div", "table", "ul", "ol", "dl", "td", "th", "blockquote", "nav", "aside", "footer", "header", "form", "li", "figure"}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?(?=[\s/]|\Z)", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("tag", "parent", "items", "chars", "tags", "link_chars", "link_tags", "density", "total", "suspect", "apart", "heading", "in_article")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.items: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.suspect = self.apart = False
        self.heading = tag in HEADINGS
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article


def is_left_out(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not inside_article or tag == "form" and inside_article:
        return True
    if tag in ("html", "body", "article", "main") or "=" not in attributes and "hidden" not in attributes:
        return False
    for found in _ATTRIBUTE.finditer(attributes):
        name, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value.lower() in LEFT_OUT_ROLES:
            return True
    return False


def suspicion(tag: str, attributes: str, inside_article: bool) -> tuple[bool, bool]:
    """Whether class or id name a box that is seldom part of an article, and whether one that never is."""
    suspect = apart = tag == "form"
    if "=" in attributes and tag not in ("html", "body", "main") and tag not in HEADINGS and (tag != "article" or inside_article):
        for found in _ATTRIBUTE.finditer(attributes):
            if found[1].lower() in ("class", "id"):
                for name in (found[2] or found[3] or found[4] or "").split():
                    parts = {part.lower() for part in _PART.findall(name)}
                    if not parts & STATE_WORDS:
                        suspect |= bool(parts & SUSPECT_WORDS - ({"header"} if inside_article or "article" in parts else set()))
                        apart |= bool(parts & APART_WORDS or parts & {"cookie", "cookies"} and parts & NOTICE_WORDS)
    return suspect, apart


def parse(html: str) -> Node:
    """The tree of a page without the parts that are left out."""
    root = node = Node("html", None)
    at, in_head = 0, False
    while True:
        found = _TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            node.items.append(unescape(text))
        if not found:
            return root
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag or tag == "html":
            continue
        if tag == "head":
            in_head = not closing
            continue
        if in_head and tag in HEAD:
            continue
        in_head &= tag in RAW
        if closing:
            up = node
            while up.parent and up.tag != tag and not (up.tag in HOLDS and tag not in HOLDS):
                up = up.parent
            if up.tag == tag and up.parent:
                node = up.parent
            continue
        if tag not in INLINE:
            up = node
            while up.parent and (up.tag in INLINE or up.tag == "p"):
                up = up.parent
            closed = CLOSED_BY.get(tag, ())
            if up.tag in closed and up.parent:
                up = up.parent
                if up.tag in closed and up.parent:
                    up = up.parent
            node = up
        if tag not in VOID and is_left_out(tag, found[3], node.in_article):
            at = skip(html, at, tag)
            continue
        new = Node(tag, node)
        new.suspect, new.apart = suspicion(tag, found[3], node.in_article)
        node.items.append(new)
        if tag not in VOID and not found[3].endswith("/"):
            node = new


def skip(html: str, at: int, tag: str) -> int:
    """The end of an element that starts before ``at``; an unclosed one ends with its text or at the next large part."""
    if tag in RAW:
        end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
        return end.end() if end else len(html)
    depth, first_part = 1, None
    for found in _TOKEN.finditer(html, at):
        name = (found[2] or "").lower()
        if name == tag:
            depth += -1 if found[1] else 1
            if not depth:
                return found.end()
        elif first_part is None and name in ("article", "main", "body"):
            first_part = found.start()
    return first_part if first_part is not None else len(html)


def drop_forms(root: Node) -> None:
    """Take out forms beside an article or main part; those around one, or on a page without one, stay."""
    order = [root]
    for node in order:
        order += [i for i in node.items if isinstance(i, Node)]
    around = set()
    for node in reversed(order):
        if node.tag in ("article", "main") or node in around:
            around |= {node, node.parent}
    if around:
        for node in order:
            node.items = [i for i in node.items if isinstance(i, str) or i.tag != "form" or i in around]


def measure(root: Node) -> None:
    """Fill in counts, densities and sums of child densities, children first."""
    order = [root]
    for node in order:
        order += [i for i in node.items if isinstance(i, Node)]
    for node in reversed(order):
        for item in node.items:
            if isinstance(item, Node):
                node.chars += item.chars
                node.tags += item.tags + 1
                node.link_chars += item.link_chars
                node.link_tags += item.link_tags + (item.tag == "a")
                node.heading |= item.heading
            else:
                node.chars += len(item.strip())
        if node.tag == "a":
            node.link_chars = node.chars
    body_links, body_chars = root.link_chars, max(1, root.chars)
    for node in reversed(order):
        if node.chars:
            links, plain = node.link_chars, max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * links + body_links / body_chars * node.chars + math.e)
            weight = node.chars / max(1, links) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * math.log(max(weight, 1)) / math.log(max(base, 1.0001))
    weights = {root: 1.0}
    for node in order:
        weight = weights[node] = SUSPECT_WEIGHT if node.suspect else weights[node.parent] if node.parent else 1.0
        for item in node.items:
            if isinstance(item, Node):
                node.total += item.density * weight * (not item.suspect)


def main_node(root: Node) -> Node:
    drop_forms(root)
    measure(root)
    best, stack = root, [root]
    while stack:
        node = stack.pop()
        if node.total > best.total or best is root and node.tag == "body":
            best = node
        stack += [i for i in node.items if isinstance(i, Node)]
    while best.tag in INLINE and best.parent:
        best = best.parent
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    enclosing = [node for node in path if node.tag in ("article", "main")]
    blocks = [node for node in path if node.tag not in ("body", "html")]
    top = (enclosing or blocks or path[:1])[-1]
    way = path[: path.index(top) + 1]
    kept = set(way)
    threshold = min(node.density for node in way)
    for node in way if enclosing or not blocks else way[1:]:
        node.items = [i for i in node.items if isinstance(i, str) or i in kept or not is_beside(i, threshold, bool(enclosing) or node is best)]
    drop_suspects(top, kept)
    return top


def is_beside(node: Node, threshold: float, in_core: bool) -> bool:
    """Whether a node is a thin box of links or, outside the core or the article, of other text without a heading."""
    return node.tag not in TEXT and node.density < threshold and (2 * node.link_chars > node.chars or not in_core and not node.heading)


def drop_suspects(top: Node, way: set[Node]) -> None:
    """Take out suspects that are apart from the article or less than half as dense as it."""
    stack = [top]
    while stack:
        node = stack.pop()
        node.items = [i for i in node.items if isinstance(i, str) or i in way or not i.suspect or not i.apart and i.density >= top.density / 2]
        stack += [i for i in node.items if isinstance(i, Node)]


def text_blocks(node: Node) -> list[str]:
    """The texts between block borders, in page order."""
    blocks, open_ = [], []

    def end() -> None:
        if text := " ".join("".join(open_).split()):
            blocks.append(text)
        open_.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            open_.append(item)
        elif item.tag == "br":
            open_.append(" ")
        else:
            if item.tag not in INLINE:
                end()
                stack.append(None)
            stack += reversed(item.items)
    end()
    return blocks


def main_text(html: str | None) -> str:
    return "\n".join(text_blocks(main_node(parse(html)))) if html else ""


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``; columns of those names are replaced."""
    rest = pages.drop(*(c for c in ("text", "n_chars") if c != html))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema if f.name != html), "text string, n_chars long"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(html)]
            batch = batch.drop_columns([html])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*batch.schema.names, "text", "n_chars"])

    return rest.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
