"""Article body extraction from fetched HTML, run as an Arrow-batched Spark job.

Pages are parsed with the standard library's ``html.parser`` into a light
element tree. As with a non-correcting tree builder, an unclosed ``<p>`` is not
closed implicitly, so later paragraphs nest inside it; an end tag closes the
nearest open element of that name. Script and style content is raw text.
Selectors support tag, ``.class``, ``#id``, ``[attr="v"]``, their compounds,
comma lists and the child combinator ``>``.

Three modes turn the container into paragraphs:

- ``blocks``: the stripped text of every ``p`` or ``div`` inside, in document
  order, text nodes joined without separator;
- ``structured``: containers tried in priority order; the listed paragraph
  elements, or the container's text lines when there are none;
- ``lines``: line breaks, newlines and text-node boundaries all start a piece.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.config import PROFILES, PublisherProfile
from newsflow.session import ship_package, spread

VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "param", "source", "track", "wbr"])
RAW_TEXT_TAGS = frozenset(["script", "style"])


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def elements(self):
        """Descendant elements in document order (not including self)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def strings(self):
        """Text nodes in document order, skipping raw script/style text."""
        stack = self.children[::-1]
        while stack:
            child = stack.pop()
            if isinstance(child, str):
                yield child
            elif child.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(child.children))

    def remove(self) -> None:
        if self.parent is not None:
            self.parent.children = [c for c in self.parent.children if c is not self]
            self.parent = None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {}, None)
        self.open: list[Node] = [self.root]
        self.in_text = False  # the parser hands over text around a bare "<" in parts

    def handle_comment(self, data):
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if self.in_text:
            self.open[-1].children[-1] += data
        elif data:
            self.open[-1].children.append(data)
            self.in_text = True


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


_SIMPLE = re.compile(r'([a-zA-Z][\w-]*)|\.([\w-]+)|#([\w-]+)|\[([\w-]+)(?:="([^"]*)")?\]')


def _parse_simple(sel: str):
    tag, ids, classes, attrs = None, [], [], []
    pos = 0
    for m in _SIMPLE.finditer(sel):
        if m.start() != pos:
            raise ValueError(f"unsupported selector: {sel}")
        pos = m.end()
        if m.group(1):
            tag = m.group(1).lower()
        elif m.group(2):
            classes.append(m.group(2))
        elif m.group(3):
            ids.append(m.group(3))
        else:
            attrs.append((m.group(4), m.group(5)))
    if pos != len(sel):
        raise ValueError(f"unsupported selector: {sel}")
    return tag, ids, classes, attrs


def _matches_simple(node: Node, simple) -> bool:
    tag, ids, classes, attrs = simple
    if tag and node.tag != tag:
        return False
    if any(node.attrs.get("id") != i for i in ids):
        return False
    node_classes = node.classes
    if any(c not in node_classes for c in classes):
        return False
    for name, value in attrs:
        if name not in node.attrs or (value is not None and node.attrs[name] != value):
            return False
    return True


def compile_selector(selector: str):
    """A list of alternatives, each a list of simple selectors joined by ``>``."""
    alternatives = []
    for alt in selector.split(","):
        steps = [s.strip() for s in alt.split(">")]
        alternatives.append([_parse_simple(s) for s in steps])
    return alternatives


def _matches(node: Node, chain) -> bool:
    if not _matches_simple(node, chain[-1]):
        return False
    parent = node.parent
    for simple in reversed(chain[:-1]):
        if parent is None or not _matches_simple(parent, simple):
            return False
        parent = parent.parent
    return True


def select(root: Node, selector: str) -> list[Node]:
    compiled = compile_selector(selector)
    return [n for n in root.elements() if any(_matches(n, chain) for chain in compiled)]


def select_one(root: Node, selector: str) -> Node | None:
    compiled = compile_selector(selector)
    for n in root.elements():
        if any(_matches(n, chain) for chain in compiled):
            return n
    return None


def text_of(node: Node, sep: str = "", strip: bool = True) -> str:
    pieces = list(node.strings())
    if strip:
        pieces = [p.strip() for p in pieces]
        pieces = [p for p in pieces if p]
    return sep.join(pieces)


def find_container(root: Node, containers: tuple[str, ...]) -> Node | None:
    for sel in containers:
        found = select_one(root, sel)
        if found is not None:
            return found
    return None


def remove_noise(container: Node, noise: tuple[str, ...]) -> None:
    if noise:
        for node in select(container, ", ".join(noise)):
            node.remove()


def _line_pieces(node: Node) -> list[str]:
    return [piece.strip() for text in node.strings() for piece in text.split("\n") if piece.strip()]


def extract(html: str | None, mode: str, containers: tuple[str, ...], noise: tuple[str, ...],
            paragraph_selectors: tuple[str, ...]) -> list[str] | None:
    """Ordered paragraphs of a page, or None when it has no container."""
    if html is None:
        return None
    root = parse_html(html)
    container = find_container(root, containers)
    if container is None:
        return None
    remove_noise(container, noise)
    if mode == "lines":
        return _line_pieces(container)
    if mode == "blocks":
        blocks = [n for n in container.elements() if n.tag in paragraph_selectors]
        texts = [text_of(n) for n in blocks]
        return [t for t in texts if t]
    elements = select(container, ", ".join(paragraph_selectors))
    if not elements:
        return [line for line in (p.strip() for p in text_of(container, "\n").split("\n")) if line]
    texts = [text_of(n) for n in elements]
    return [t for t in texts if t]


EXTRACTED = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("paragraphs", T.ArrayType(T.StringType())),
])


def extract_paragraphs(pages: DataFrame, profile: PublisherProfile | None = None) -> DataFrame:
    """``(page_id, url, source, paragraphs)`` per page that has a container.

    With a profile, every page is read with it; otherwise each page uses the
    profile of its ``source`` column. Pages are spread over the cluster before
    parsing, since page tables are stored as a few large row groups.
    """
    fixed = profile
    cols = ["page_id", "url", "html", F.lit(fixed.source).alias("source") if fixed else "source"]

    def run(batches):
        for pdf in batches:
            out = {"page_id": [], "url": [], "source": [], "paragraphs": []}
            for pid, url, html, source in zip(pdf["page_id"], pdf["url"], pdf["html"], pdf["source"]):
                prof = fixed or PROFILES.get(source)
                if prof is None:
                    continue
                paras = extract(html, prof.mode, prof.containers, prof.noise, prof.paragraphs)
                if paras is None:
                    continue
                out["page_id"].append(pid)
                out["url"].append(url)
                out["source"].append(source)
                out["paragraphs"].append(paras)
            yield pd.DataFrame(out)

    ship_package(pages.sparkSession)
    return spread(pages.select(*cols)).mapInPandas(run, EXTRACTED)
