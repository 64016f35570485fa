"""Main text of web pages by composite text density.

A page becomes a tree of block elements. An element's density is its
characters per tag, lowered by the share of characters and tags that belong to
links. The element whose own text and children have the largest sum of
densities holds the article. So do the article or main element around it or,
without one, elements with further sections, subheadings or dense children.
Inside, all running text stays, and so do other blocks that are not mostly links; elsewhere on the way from the
body to it, only blocks at least as dense as the thinnest element on that way.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickscope.sources.tables import load_table

#: Elements whose content is not markup, and elements that never hold article text.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp", "noembed", "noframes"}
DROPPED = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "math", "template", "dialog",
                 "menu", "object", "canvas", "audio", "video", "map"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a block; their text belongs to the block around them.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Start tags that end an open paragraph, and the list and table parts that end one of their own kind.
_ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_SCOPE = {"ul", "ol", "dl", "table"}
#: Parts that show that the element around them is the article and not one of its sections.
_SECTIONS = {"section", "h2", "h3", "h4", "h5", "h6"}
#: Words in a class, id or role that name page furniture.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|replies|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|related|share|sharing|"
    r"social|widget|pagination|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
#: Names and elements of furniture that can hold more text than a short article; they never count as its wrapper.
_APART = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|newsletter|subscribe|comments?|disqus|replies|related|"
    r"footer|contentinfo)(?:$|[\s_-](?!open|closed|enabled|free|layout))", re.I)
_APART_TAGS = DROPPED - {"head", "nav", "aside", "form", "menu", "dialog"}
_MARK = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Ids that name furniture as a whole. Other ids with such a word may come from a heading, like "related-work".
_FURNITURE_ID = re.compile(
    r"(?:ads?|advert\w*|sponsors?|promos?|cookies?|consent|newsletter|subscribe|comments?|disqus|replies|related|sidebar|"
    r"footer|masthead|banner|popup|modal)(?:[_-](?:\d+|ads?|area|articles|banner|bar|bottom|box|container|consent|form|left|"
    r"links|list|notice|posts|right|section|slot|thread|top|wrap|wrapper))*", re.I)
#: Elements of running text: their ids tell nothing, and inside the article they stay even if mostly linked.
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dt", "dd", "figcaption"}
#: Unlinked characters up to which a block with a form and a furniture word in its id is one.
_FORM_TEXT = 200


class Node:
    """A block element: its parts are strings and further nodes, in page order."""

    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "names", "dropped", "unclear",
                 "density", "inner")

    def __init__(self, tag: str, parent: Node | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        named = [(kind.lower(), name.strip("\"'")) for kind, name in _NAMES.findall(attributes)]
        ids = [] if tag in _PROSE else [name for kind, name in named if kind == "id"]
        self.names = [name for kind, name in named if kind != "id"] + [i for i in ids if _FURNITURE_ID.fullmatch(i)]
        self.dropped = _is_furniture(self)
        self.unclear = not self.dropped and any(map(_FURNITURE.search, ids))
        self.parts: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.inner = 0.0


def _is_furniture(node: Node) -> bool:
    if node.tag in DROPPED:
        return True
    if node.tag == "header":
        above = node.parent
        while above and above.tag not in ("article", "main"):
            above = above.parent
        return above is None
    return node.tag not in ("html", "body", "article", "main") and any(map(_FURNITURE.search, node.names))


def _looks_like_furniture(node: Node) -> bool:
    """Whether a block holds more linked text than other text, or a form and little else."""
    plain = linked = 0
    form, stack = False, [node]
    while stack:
        one = stack.pop()
        form |= one.tag in ("form", "select")
        if not one.dropped:
            plain, linked = plain + one.chars - one.link_chars, linked + one.link_chars
            stack.extend(p for p in one.parts if isinstance(p, Node))
    return linked > plain or form and plain <= _FORM_TEXT


def _keep_wrappers(root: Node) -> None:
    """Keep what is named like furniture but wraps the article; furniture inside it stays dropped.

    That is what holds the body, a main element or, if none is outside
    furniture, the longest article, and what holds more unlinked text than the
    page has outside furniture.
    """
    held: dict[Node | None, int] = {None: 0}
    articles: dict[Node, int] = {}
    wrapped, free_article = [], False
    stack: list[tuple[Node, Node | None, Node | None, bool]] = [(root, None, None, False)]
    while stack:
        node, holder, article, apart = stack.pop()
        if node.dropped:
            holder = node
        apart = apart or node.tag in _APART_TAGS or any(map(_APART.search, node.names))
        if node.tag in ("body", "main"):
            wrapped.append(node)
        if node.tag in ("article", "main") and not apart:
            article = article or node
            free_article |= holder is None
        plain = node.chars - node.link_chars
        if not (holder and apart):
            held[holder] = held.get(holder, 0) + plain
            if article:
                articles[article] = articles.get(article, 0) + plain
        stack.extend((p, holder, article, apart) for p in node.parts if isinstance(p, Node))
    if articles and not free_article:
        wrapped.append(max(articles, key=articles.get))
    most = max(held, key=held.get)
    for node in [*wrapped, most]:
        while node:
            node.dropped, node = False, node.parent


def parse(page: str) -> Node:
    """The tree of block elements; missing end tags are closed as browsers do."""
    root = node = Node("html", None)
    links = at = 0
    unclear: list[Node] = []
    while at < len(page):
        mark = _MARK.search(page, at)
        text = page[at:mark.start() if mark else len(page)]
        if text:
            text = html.unescape(text)
            node.parts.append(text)
            shown = text.strip()
            n = len(shown) - shown.count(" ")
            node.chars += n
            node.link_chars += n if links else 0
        if not mark:
            break
        at = mark.end()
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if tag in INLINE:
            node.tags += not mark[1]
            if tag == "a":
                links = 0 if mark[1] else 1
                node.link_tags += not mark[1]
            elif tag == "br":
                node.parts.append(" ")
            continue
        if mark[1]:
            above = node
            while above and above.tag != tag:
                above = above.parent
            if above and above.parent:
                node, links = above.parent, 0
            continue
        if tag in VOID:
            continue
        if node.tag == "p":
            node = node.parent
        if tag in _ENDS_SAME:
            above = node
            while above.parent and above.tag not in _SCOPE and above.tag not in _ENDS_SAME[tag]:
                above = above.parent
            if above.tag in _ENDS_SAME[tag]:
                node = above.parent
        links = 0
        child = Node(tag, node, mark[3])
        node.parts.append(child)
        if child.unclear:
            unclear.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            node = child
    for block in reversed(unclear):  # inner blocks first
        block.dropped = _looks_like_furniture(block)
    _keep_wrappers(root)
    return root


def _in_order(root: Node) -> list[Node]:
    """All kept nodes, parents before children."""
    out = [root]
    for node in out:
        out.extend(p for p in node.parts if isinstance(p, Node) and not p.dropped)
    return out


def _weigh(nodes: list[Node]) -> None:
    """Set each node's density, and as inner the sum over its own text and its children."""
    own = [(n.chars, n.tags, n.link_chars, n.link_tags) for n in nodes]
    for node in reversed(nodes):
        for p in node.parts:
            if isinstance(p, Node) and not p.dropped:
                node.chars, node.link_chars = node.chars + p.chars, node.link_chars + p.link_chars
                node.tags, node.link_tags = node.tags + p.tags + 1, node.link_tags + p.link_tags
    share = nodes[0].link_chars / max(1, nodes[0].chars)
    for node, text in zip(nodes, own, strict=True):
        node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, share)
        node.inner = _density(*text, share)
    for node in nodes[1:]:
        node.parent.inner += node.density


def _density(chars: int, tags: int, link_chars: int, link_tags: int, share: float) -> float:
    base = math.log(chars / max(1, chars - link_chars) * link_chars + share * chars + math.e)
    links = chars / max(1, link_chars) * max(1, tags) / max(1, link_tags)
    return chars / max(1, tags) * max(0.0, math.log(max(links, 1)) / base)


def _blocks(node: Node) -> Iterator[str]:
    """Text blocks in page order, white space inside each turned into single spaces."""
    stack, run = [iter(node.parts)], []
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            run.append(part)
            continue
        if text := " ".join("".join(run).split()):
            yield text
        run = []
        if part is None:
            stack.pop()
        elif not part.dropped:
            stack.append(iter(part.parts))


def main_text(page: str | None) -> str:
    """The article of a page, one line a block; empty for null, empty or textless pages."""
    if not page:
        return ""
    nodes = _in_order(parse(page))
    _weigh(nodes)
    best = max(nodes, key=lambda n: n.inner)
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    least = min(n.density for n in way)
    on_way, taken = {id(n) for n in way}, []
    unlinked = lambda p: 2 * p.link_chars < p.chars
    beside = lambda n: [p for p in n.parts if isinstance(p, Node) and not p.dropped and id(p) not in on_way]
    top = next((i for i, n in enumerate(way) if n.tag in ("article", "main")), None)
    if top is None:
        top = max(i for i, n in enumerate(way) if not i or any(unlinked(p) and (
            p.tag in _SECTIONS or n.tag not in ("html", "body") and p.density >= least) for p in beside(n)))
    article = {id(n) for n in way[:top + 1]}
    stack = [nodes[0]]
    while stack:
        node = stack.pop()
        if node is best or id(node) not in on_way:
            taken.extend(_blocks(node))
            continue
        inner = [p for p in node.parts if isinstance(p, Node) and not p.dropped]
        stack.extend(p for p in reversed(inner) if id(p) in on_way or p.tag == "h1" or (
            unlinked(p) or p.tag in _PROSE if id(node) in article else unlinked(p) and p.density >= least))
    return "\n".join(taken)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column(batch.num_columns - 1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            [*batch.schema.names[:-1], "text", "n_chars"])


def extract_main_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns `keep` of every row of pages, with text and its length n_chars in code points.

    Null and empty pages, and pages without text, get an empty text; broken
    markup is read as far as it goes. `keep` must not hold text or n_chars.
    """
    kept = pages.select(*keep, F.col(html_col).cast("string").alias("page"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(_extract, f"{kinds}, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(load_table(spark, data_dir, "pages"), ["page_id", "url"])
