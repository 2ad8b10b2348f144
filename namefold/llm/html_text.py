"""Main text of web pages by minimum cut.

A page is cut into text blocks. A small classifier gives each block a cost for
being called content and one for being called boilerplate; these are the
capacities of its edges to the two terminals. Edges between neighbouring blocks
and between blocks of one parent element make it costly to label them
differently. The maximum flow through this graph finds the cheapest labelling.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from namefold.llm.batches import add_text_columns

# Elements whose text is never shown as prose.
HIDDEN = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "head", "title", "textarea", "select",
          "button", "option", "datalist", "canvas", "audio", "video"}
# Elements that belong to the site, not to the article.
SITE = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# The only elements that a head holds; any other one ends a head that was not closed.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
SITE_NAMES = re.compile(r"(?i)(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|"
                        r"subscribe|signup|login|search|menu|nav\w*|breadcrumbs?|sidebar|side|widget|footer|masthead|header|share|social|"
                        r"related|recommend\w*|comments?|respond|reply|replies|discussion|disqus|pagination|pager|copyright|legal)($|[\s_-]|\d)")
COMMENT_NAMES = re.compile(r"(?i)(^|\s)(comments?|reply|replies|response)($|\s)")
# Names like no-sidebar or header-fixed say how a page is laid out, not what an element holds.
LAYOUT_NAMES = re.compile(r"(?i)(?<!\S)(?:(?:no|has|with|without|is)[_-]\S+|\S+[_-](?:fixed|sticky|static|open|closed|collapsed|enabled|"
                          r"disabled|on|off))(?!\S)")
ARTICLE_NAMES = re.compile(r"(?i)(^|[\s_-])(article|post|entry|story|content|main|body)($|[\s_-])")

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_VALUES = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
SCALE = 100


@dataclass
class Element:
    tag: str
    parent: Element | None
    site: bool
    article: bool
    hidden: bool


@dataclass
class Block:
    text: str
    linked: int
    element: Element


def text_blocks(page: str) -> list[Block]:
    """The shown text of a page, cut where block elements begin and end. Character
    references are decoded and white space is one space."""
    top = Element("", None, False, False, False)
    blocks: list[Block] = []
    parts: list[str] = []
    here, owner, links, linked = top, top, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, owner))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not here.hidden:
            parts.append(text)
            linked += len(text) if links else 0

    last = 0
    for token in _TOKEN.finditer(page):
        add(page[last:token.start()])
        last = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        links = 0
        if closing:
            found = here
            while found.parent is not None and found.tag != tag:
                found = found.parent
            here = found.parent or here
        else:
            while here.tag in ENDED_BY and (ENDED_BY[here.tag] is None or tag in ENDED_BY[here.tag]):
                here = here.parent
            if here.tag == "head" and tag not in HEAD:
                here = here.parent
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
            names = LAYOUT_NAMES.sub("", names)
            article = here.article or tag in ("article", "main") or bool(names and ARTICLE_NAMES.search(names))
            site = (here.site or tag in SITE and not (tag == "header" and here.article)
                    or bool(names and (COMMENT_NAMES if tag == "article" else SITE_NAMES).search(names)
                            and tag not in ("html", "body", "main")))
            hidden = here.hidden or tag in HIDDEN or "hidden" in _VALUES.sub(" ", attributes).lower().split()
            element = Element(tag, here, site, article, hidden)
            if tag not in VOID:
                here = element
        owner = here
    add(page[last:])
    flush()
    return blocks


def block_costs(block: Block, has_article: bool) -> tuple[int, int]:
    """What it costs to drop the block and what it costs to keep it."""
    keep = 0.5 + min(len(block.text) / 200, 1.5) + (0.5 if block.text[-1] in ".!?…。\"”»" else 0)
    drop = 1.0 + 3.0 * block.linked / max(len(block.text), block.linked)
    if block.element.article:
        keep += 6
    elif has_article:
        drop += 6
    if block.element.site:
        drop += 20
    if re.fullmatch(r"h[1-6]", block.element.tag):
        keep += 1
    return int(keep * SCALE), int(drop * SCALE)


def cut_labels(costs: list[tuple[int, int]], edges: list[tuple[int, int, int]]) -> list[bool]:
    """True for the blocks on the content side of the minimum cut.

    ``costs`` are capacities from the source and to the sink, ``edges`` join two
    blocks with a capacity both ways. Shortest paths are augmented until none is left."""
    excess = [keep - drop for keep, drop in costs]  # the smaller of the two flows straight through
    near: list[dict[int, int]] = [{} for _ in costs]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    reached: list[int] = []
    while True:
        reached = [-1] * len(costs)
        waiting = deque()
        for i, e in enumerate(excess):
            if e > 0:
                reached[i] = i
                waiting.append(i)
        ends = []
        while waiting:
            a = waiting.popleft()
            for b, capacity in near[a].items():
                if capacity > 0 and reached[b] < 0:
                    reached[b] = a
                    if excess[b] < 0:
                        ends.append(b)
                    else:
                        waiting.append(b)
        if not ends:
            return [r >= 0 for r in reached]
        for end in ends:  # the paths form a forest; push what each still takes
            path, b = [], end
            while reached[b] != b:
                path.append((reached[b], b))
                b = reached[b]
            flow = min([excess[b], -excess[end], *(near[x][y] for x, y in path)])
            if flow > 0:
                excess[b] -= flow
                excess[end] += flow
                for x, y in path:
                    near[x][y] -= flow
                    near[y][x] += flow


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one to a line; empty if there are none."""
    blocks = text_blocks(page or "")
    has_article = any(b.element.article and not b.element.site for b in blocks)
    edges, last_child = [], {}
    for i, block in enumerate(blocks):
        parent = id(block.element.parent)
        if i:
            close = block.element.parent is blocks[i - 1].element.parent or block.element is blocks[i - 1].element
            edges.append((i - 1, i, (100 if close else 30) * SCALE // 100))
        if last_child.get(parent, i - 1) != i - 1:
            edges.append((last_child[parent], i, 50 * SCALE // 100))
        last_child[parent] = i
    kept = cut_labels([block_costs(b, has_article) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(df: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``df`` with the main text of the page in column ``page``.

    Null and empty pages, and pages without an article, give an empty text.
    Nothing inside the article is dropped or shortened. An existing column
    named like the result is replaced."""
    made = T.StructType([T.StructField(text, T.StringType())])
    return add_text_columns(df, page, made, lambda: lambda pages: [[main_text(p) for p in pages.to_pylist()]])
