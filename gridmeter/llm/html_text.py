"""The main text of web pages by composite text density.

Menus and adverts have little text for their tags, most of it in links; an
article has long text with few of them.  Every node of the page's tree gets
its characters per tag, lowered by the share and length of its links.  The
node whose children's densities have the largest sum holds the article, with what
stands beside it and is about as dense.  Inside it, blocks less dense than the
sparsest node on the way from the body to the article are dropped if links make
up most of them.

Forms and elements named like page furniture are left out, unless they wrap the
article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content of their own.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never article text.
SKIPPED = set(
    "script style head noscript template nav header footer aside button select textarea iframe svg object dialog menu".split()
)
#: Elements whose text runs on within the surrounding block.
INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements that end when one of the given elements begins.
CLOSED_BY = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}
#: Words in class or id that mark adverts, notices, comments and page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
HEADINGS = {"h1", "h2", "h3"}
#: Text beside the densest part belongs to the article from this share of its density.
BESIDE = 0.5
SPACE = re.compile(r"\s+")


class Node:
    """An element with its children and texts in page order."""

    __slots__ = ("tag", "parts", "named", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, named: bool = False):
        self.tag, self.parts, self.named = tag, [], named


class Tree(HTMLParser):
    """Builds the tree, leaving out skipped elements; ``named`` marks forms and page furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.open = [self.root]
        #: Places in ``open`` of the elements that aren't inline, and how many of each tag are open.
        self.open_blocks = [0]
        self.n_open: Counter[str] = Counter()
        self.skipping: list[str] = []

    def close_from(self, place: int) -> None:
        """End the open element at this place and all within it."""
        self.n_open.subtract(node.tag for node in self.open[place:])
        del self.open[place:]
        while self.open_blocks[-1] >= place:
            self.open_blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipping:
            if tag not in VOID and (tag == self.skipping[0] or self.skipping[0] not in CLOSED_BY):
                self.skipping.append(tag)
            return
        if tag in ("html", "body"):
            return
        block = self.open_blocks[-1]
        if tag in CLOSED_BY.get(self.open[block].tag, ()):
            self.close_from(block)
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs)
        if tag in SKIPPED or hidden:
            if tag not in VOID:
                self.skipping = [tag]
            return
        node = Node(tag, tag == "form" or bool(marks and tag not in ("article", "main") and FURNITURE.search(marks)))
        self.open[-1].parts.append(node)
        if tag not in VOID:
            if tag not in INLINE:
                self.open_blocks.append(len(self.open))
            self.open.append(node)
            self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            for i in range(len(self.skipping) - 1, -1, -1):
                if self.skipping[i] == tag:
                    del self.skipping[i:]
                    break
            return
        if self.n_open[tag] > 0:
            self.close_from(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.open[-1].parts.append(data)


def nodes_below(root: Node) -> list[Node]:
    """All nodes, parents before children."""
    found = [root]
    for node in found:
        found += [p for p in node.parts if isinstance(p, Node)]
    return found


def weigh(nodes: list[Node]) -> None:
    """Set each node's composite text density and the sum of its children's."""
    for node in reversed(nodes):
        children = [p for p in node.parts if isinstance(p, Node)]
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.chars = own + sum(c.chars for c in children)
        node.tags = len(children) + sum(c.tags for c in children)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in children)
        node.link_tags = sum(c.link_tags for c in children) + link
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        tags, plain = max(1, node.tags), max(1, node.chars - node.link_chars)
        base = math.log(max(1, node.chars) / plain * max(1, node.link_chars) + share * node.chars + math.e)
        linked = node.chars / max(1, node.link_chars) * tags / max(1, node.link_tags)
        node.density = node.chars / tags * math.log(max(1.0, linked), base) if node.chars else 0.0
        node.total = sum(p.density for p in node.parts if isinstance(p, Node))


def blocks(node: Node, threshold: float) -> list[str]:
    """Texts of the blocks below ``node``, in page order, without sparse blocks of links."""
    found, current = [], []

    def end() -> None:
        if text := SPACE.sub(" ", "".join(current)).strip():
            found.append(text)
        current.clear()

    steps: list = [node]
    while steps:
        part = steps.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            current.append(part)
        elif part.tag in INLINE:
            steps += reversed(part.parts)
        elif part is node or part.density >= threshold or 2 * part.link_chars <= part.chars:
            end()
            steps.append(None)
            steps += reversed(part.parts)
    end()
    return found


def way_up(nodes: list[Node], node: Node) -> list[Node]:
    """``node`` and all that it stands in, up to the root."""
    parent = {id(p): n for n in nodes for p in n.parts if isinstance(p, Node)}
    path = [node]
    while id(path[-1]) in parent:
        path.append(parent[id(path[-1])])
    return path


def without_furniture(root: Node) -> list[Node]:
    """The nodes that stay, weighed, when forms and furniture go.

    If no <article> or <main> stands outside them, those that hold the page's
    densest text stay too.
    """

    def kept() -> list[Node]:
        found = [root]
        for node in found:
            found += [p for p in node.parts if isinstance(p, Node) and not p.named]
        return found

    if not any(n.tag in ("article", "main") for n in kept()):
        nodes = nodes_below(root)
        if any(n.named for n in nodes):
            weigh(nodes)
            for node in way_up(nodes, max(nodes, key=lambda n: n.total)):
                node.named = False
    nodes = kept()
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.named]
    weigh(nodes)
    return nodes


def widened(path: list[Node]) -> Node:
    """The densest node with the article text and headings that stand beside it on its way up.

    A parent whose other text is all too sparse ends the way.
    """
    best = path[0]
    least = BESIDE * best.density
    for inner, outer in zip(path, path[1:], strict=False):
        at = next(i for i, p in enumerate(outer.parts) if p is inner)
        running = [p for p in outer.parts if isinstance(p, str) or (p.tag in INLINE and p is not inner)]
        n_running = sum(len(p.strip()) if isinstance(p, str) else p.chars - p.link_chars for p in running)
        keeps_running = n_running >= BESIDE * path[0].chars / max(1, path[0].tags)

        def belongs(i: int, part: Node | str, inner=inner, at=at, keeps_running=keeps_running) -> bool:
            if part is inner:
                return True
            if isinstance(part, str) or part.tag in INLINE:
                return keeps_running
            return (part.tag in HEADINGS and i < at) or (part.density >= least and 2 * part.link_chars <= part.chars)

        parts = [p for i, p in enumerate(outer.parts) if belongs(i, p)]
        others = n_running or any(isinstance(p, Node) and p.chars and p is not inner for p in outer.parts)
        if others and len(parts) == 1:
            break
        outer.parts, best = parts, outer
    return best


def main_text(html: str | None) -> str:
    """The article's text, its blocks joined by line feeds; empty if there is none."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    nodes = without_furniture(tree.root)
    path = way_up(nodes, max(nodes, key=lambda n: n.total))
    threshold = min(n.density for n in path)
    article = next((n for n in path if n.tag in ("article", "main")), None)
    return "\n".join(blocks(article or widened(path), threshold))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    A null or empty page gives an empty text.  Other columns pass through;
    columns with the added names are replaced.
    """
    pages = pages.select(F.col(html_col).alias("_html"), *[c for c in pages.columns if c not in (html_col, "text", "n_chars")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(0)]
            new = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names=[*batch.schema.names[1:], "text", "n_chars"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields[1:])
    return pages.mapInArrow(run, ", ".join(filter(None, [schema, "text string, n_chars bigint"])))
