"""Blocks of a web page as a table of nodes, and features that tell its article from the rest.

Only what browsers lay out as blocks becomes a node: elements such as ``div`` or
``p``, and each run of text between them.  Links, emphasis and other inline markup
only count towards the features of the text around them.  Damaged markup is read
much as browsers do: open paragraphs, list items and cells end where the next one
starts, unknown end tags are passed over, and an open comment or script takes the rest.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np

_ATTRIBUTES = r"""(?:[^>"'=]|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    # Elements whose contents are not markup and never part of the article.
    rf"|<(?P<raw>script|style|title|textarea|noscript|iframe|noframes|noembed|xmp)(?=[\s/>]){_ATTRIBUTES}(?:>|\Z)(?:.*?</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|.*)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_UNSEEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STOPS = re.compile(r"[.,;:!?。、，！？]")

# Kinds of block elements; an element of no listed kind is a plain box.
KINDS = {"main": "article main", "menu": "nav menu", "top": "header", "bottom": "footer", "side": "aside", "form": "form fieldset",
         "heading": "h1 h2 h3 h4 h5 h6 hgroup", "paragraph": "p blockquote pre", "list": "ul ol dl", "item": "li dt dd",
         "table": "table caption thead tbody tfoot tr td th", "figure": "figure figcaption",
         "box": "address body center details dialog div html legend search section summary"}
# What words in class, id, role and itemprop say about an element.
WORDS = {"content": "article body content entry main post story text",
         "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc",
         "advert": "ad ads advert advertisement banner promo promoted promotion sponsor sponsored",
         "side": "aside recommended related sidebar widget",
         "edge": "copyright footer header masthead topbar",
         "notice": "alert consent cookie cookies gdpr modal notice overlay popup",
         "form": "form login newsletter search signup subscribe",
         "comment": "comment comments discussion disqus replies reply respond",
         "share": "share sharing social"}
_KIND_OF = {tag: i for i, tags in enumerate(KINDS.values()) for tag in tags.split()}
_WORD_BIT = {word: 1 << i for i, words in enumerate(WORDS.values()) for word in words.split()}
_UNSEEN_BIT = 1 << len(WORDS)
_TEXT = len(KINDS)
# Elements that show no text of their own page, or only labels of controls.
_SILENT = frozenset("button canvas datalist object select svg template audio video".split())
# An element of the first tags ends an open one of the second, unless one of the third was opened since.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "table"), "th": ("td th", "table"),
         "tr": ("tr td th", "table"), "tbody": ("tr td th thead tbody", "table"), "tfoot": ("tr td th tbody", "table")}
_ENDS = {tag: (ended.split(), limits.split()) for tag, (ended, limits) in _ENDS.items()}
_CELLS = ("td", "th", "caption")
_TABLE = frozenset(KINDS["table"].split())


@lru_cache(maxsize=100_000)
def _meaning(attributes: str) -> int:
    bits = _UNSEEN_BIT if _UNSEEN.search(attributes) else 0
    for value in _NAMES.findall(attributes):
        for word in _WORD.findall(value):
            bits |= _WORD_BIT.get(word.lower(), 0)
    return bits


class Nodes:
    """Nodes of many pages in page order, one list per column; ``end`` is the first node after a node's own part of the tree."""

    def __init__(self):
        self.parent, self.depth, self.end, self.kind, self.own, self.inherited = [], [], [], [], [], []
        self.links, self.tags, self.texts, self.roots = [], [], [], []

    def add(self, parent: int, kind: int, bits: int = 0, text: str = "", links: int = 0, tags: int = 1) -> int:
        node = len(self.parent)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.end.append(node + 1)
        self.kind.append(kind)
        self.own.append(bits)
        self.inherited.append(self.inherited[parent] | bits if parent >= 0 else bits)
        self.links.append(links)
        self.tags.append(tags)
        self.texts.append(text)
        return node

    def add_page(self, page: str) -> None:
        """Append the nodes of one page."""
        root = self.add(-1, _KIND_OF["html"])
        self.roots.append(root)
        stack, open_at = [("", root)], defaultdict(list)  # open elements, and where those of each name are in the stack
        pieces: list[str] = []
        links = tags = silent = link_level = 0

        def finish_text() -> None:
            nonlocal links, tags
            if pieces:
                text = " ".join("".join(pieces).split())
                if text:
                    self.add(stack[-1][1], _TEXT, text=text, links=min(links, len(text)), tags=tags)
                pieces.clear()
            links = tags = 0

        def close(level: int) -> None:
            nonlocal link_level, silent
            while len(stack) > level:
                name, node = stack.pop()
                open_at[name].pop()
                self.end[node] = len(self.parent)
                silent -= name in _SILENT
            if link_level > level:
                link_level = 0

        def last(*names: str) -> int:
            return max((open_at[n][-1] for n in names if open_at[n]), default=0)

        def read(piece: str) -> None:
            nonlocal links
            if not silent:
                piece = html.unescape(piece) if "&" in piece else piece
                pieces.append(piece)
                links += len(piece) if link_level else 0

        at = 0
        for m in _MARKUP.finditer(page):
            if m.start() > at:
                read(page[at:m.start()])
            at = m.end()
            name = m["name"]
            if not name:
                continue
            name = name.lower()
            if name not in _KIND_OF and name not in _SILENT:
                tags += 1
                if name == "a":
                    link_level = 0 if m["end"] else len(stack)
                elif name == "br":
                    pieces.append(" ")
                elif name == "hr":
                    finish_text()
                continue
            finish_text()
            if m["end"]:
                level = last(name)
                if level > (0 if name in _TABLE else last(*_CELLS)):
                    close(level)
                continue
            if name not in _SILENT:
                if (level := last("p")) > last("button", *_CELLS):
                    close(level)
                if name in _ENDS:
                    ended, limits = _ENDS[name]
                    first = [open_at[e][-1] for e in ended if open_at[e] and open_at[e][-1] > last(*limits)]
                    if first:
                        close(min(first))
                elif _KIND_OF[name] == _KIND_OF["h1"] == _KIND_OF.get(stack[-1][0]):
                    close(len(stack) - 1)
            silent += name in _SILENT
            open_at[name].append(len(stack))
            stack.append((name, self.add(stack[-1][1], _KIND_OF.get(name, _KIND_OF["div"]), _meaning(m["attributes"]))))
        if at < len(page):
            read(page[at:])
        finish_text()
        close(1)
        self.end[root] = len(self.parent)

    def arrays(self) -> dict[str, np.ndarray]:
        return {c: np.array(getattr(self, c), np.int64) for c in ("parent", "depth", "end", "kind", "own", "inherited", "links", "tags", "roots")}


def features(nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Characters below each node, and its features: kind, names, depth, size, density of links, tags and stops, place and siblings."""
    a = nodes.arrays()
    n, end = len(nodes.parent), a["end"]
    place, is_text = np.arange(n), a["kind"] == _TEXT

    def below(values) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[place]

    sizes = np.fromiter(map(len, nodes.texts), np.int64, n)
    stops = np.fromiter((len(_STOPS.findall(t)) if t else 0 for t in nodes.texts), np.int64, n)
    chars, texts = below(sizes), below(is_text)
    root = np.repeat(a["roots"], np.diff(np.concatenate([a["roots"], [n]])))
    page, parent = np.maximum(chars[root], 1), np.where(a["parent"] < 0, place, a["parent"])
    before = np.cumsum(sizes) - sizes
    begins = (before - before[root]) / page
    # The node after a node's part of the tree is its next sibling if both have the same parent.
    after = np.minimum(end, n - 1)
    has_next = (end < n) & (a["parent"][after] == a["parent"]) & (a["parent"] >= 0)
    following, preceding = np.full(n, -1.0), np.full(n, -1.0)
    following[has_next] = np.log1p(chars[after[has_next]])
    preceding[after[has_next]] = np.log1p(chars[has_next])
    some = np.maximum(chars, 1)
    columns = [a["depth"], np.log1p(chars), below(a["links"]) / some, np.log(below(a["tags"]) / some + 1e-3), below(stops) / some,
               np.log1p(chars / np.maximum(texts, 1)), chars / page, begins, begins + chars / page, chars / np.maximum(chars[parent], 1),
               following, preceding, np.log1p(page), a["kind"][parent] == _KIND_OF["p"]]
    columns += [a["kind"] == k for k in range(_TEXT + 1)]
    columns += [a[c] >> bit & 1 for c in ("own", "inherited") for bit in range(len(WORDS) + 1)]
    # Elements that stand around a node, by kind.
    around = np.array([1 << k for k in range(_TEXT + 1)], np.int64)[a["kind"]]
    for level in by_depth(a["depth"])[1:]:
        around[level] |= around[a["parent"][level]]
    columns += [around >> _KIND_OF[tag] & 1 for tag in ("article", "nav", "header", "footer", "aside", "form")]
    return chars, np.stack([np.asarray(c, np.float32) for c in columns], 1)


def by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Nodes of each depth, from the roots down."""
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(depth) else []
