"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. A small linear classifier gives each block the cost of calling it content
and the cost of calling it boilerplate; these become its edges to the two terminals. Blocks that follow each
other, and blocks under the same parent, are joined by smoothness edges that are stronger the closer the
blocks stand in the document tree. Names and forms mark boilerplate only where they don't wrap the page's own text,
as a layout named after its sidebar does. The minimum cut, found by maximum flow, is the cheapest labelling: a short
line amid an article stays with it, and one long sentence in a menu goes with the menu.

Defined results: a null or empty page, and one without content, has an empty text; broken markup, unclosed
elements and cut-off pages are read as far as they go; repeated rows give the same text; an empty table gives
an empty result. Pages are read whole; memory is bounded by the largest page of a batch.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from math import log1p

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_corpus

# Comments, self-closing drawings, elements without readable text, declarations, and tags with their name and attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PLAIN_CONTENT = set("article main".split())
PLAIN_BOILERPLATE = set("aside button dialog footer header menu nav".split())
# Words in class, id and role names.
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main)(?:$|[\s_-])", re.I)
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|menu|modal|nav\w*"
    r"|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
# Names of threads, which can be longer than the text they are about.
THREAD_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|replies)(?:$|[\s_-])", re.I)
# Share of a page's text from which on a named element or form counts as a wrapper.
WRAPPED = 0.75

# Evidence for content, in log-odds.
WEIGHTS = {"bias": -1.0, "content": 4.0, "boilerplate": -9.0, "links": -4.0, "words": 0.6, "sentence": 0.5}
SMOOTHNESS = 2.0


class Element:
    """An open element: its name, parent, depth, marks, and how much text outside links it holds.

    ``plain`` and ``named`` are its own marks of boilerplate; ``boilerplate`` says whether it or an ancestor has one.
    """

    __slots__ = ("name", "parent", "depth", "content", "plain", "named", "thread", "boilerplate", "link", "size")

    def __init__(self, name: str, attributes: str, parent: Element | None):
        self.name, self.parent, self.size = name, parent, 0.0
        self.depth = parent.depth + 1 if parent else 0
        names = " ".join("".join(m) for m in NAMES.findall(attributes)) if "=" in attributes else ""
        inside = bool(parent and parent.content)
        self.content = inside or name in PLAIN_CONTENT or bool(names and CONTENT_NAMES.search(names))
        self.plain = name in PLAIN_BOILERPLATE and not (name == "header" and inside)
        self.named = name == "form" or bool(names and name not in ("html", "body") and BOILERPLATE_NAMES.search(names))
        self.thread = self.named and bool(THREAD_NAMES.search(names))
        self.boilerplate = self.plain or self.named or bool(parent and parent.boilerplate)
        self.link = name == "a" or bool(parent and parent.link)


def unmark_wrappers(elements: list[Element], blocks: list[tuple[str, float, Element]]) -> None:
    """Take the marks off forms and named elements that wrap the page's own text. Parents come first in ``elements``.

    These are the ones around the largest article or main element, if that holds more than all text without a mark,
    and the ones that hold nearly all text of the page.
    """
    if not any(e.named for e in elements):
        return
    unmarked = 0.0
    for text, linked, element in blocks:
        size = len(text) * (1 - linked)
        element.size += size
        unmarked += size * (not element.boilerplate)
    for element in reversed(elements[1:]):
        element.parent.size += element.size
    largest = max((e for e in elements if e.name in PLAIN_CONTENT and not e.named), key=lambda e: (e.size, e.depth), default=None)
    if largest and largest.size > unmarked:
        while largest.parent:
            largest = largest.parent
            largest.named = False
    for element in elements[1:]:
        if element.named and not element.thread and element.size > WRAPPED * elements[0].size:
            element.named = False
        element.boilerplate = element.plain or element.named or element.parent.boilerplate


def read_blocks(html: str) -> list[tuple[str, float, Element]]:
    """Blocks in page order: the text with white space joined, the share of it in links, and its element."""
    blocks, parts, linked, at = [], [], 0, 0
    here = home = Element("", "", None)
    elements = [here]
    is_open: Counter[str] = Counter()  # elements around the current place, so that a stray closing tag costs no search

    def leave(outer: Element) -> None:
        nonlocal here
        while here is not outer:
            is_open[here.name] -= 1
            here = here.parent

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, min(1.0, linked / len(text)), home))
        parts, linked = [], 0

    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            linked += (tag.start() - at) * here.link
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close()
        elif name == "br":
            parts.append(" ")
        if tag[2]:
            if is_open[name]:
                while here.name != name:
                    leave(here.parent)
                leave(here.parent)
        elif name not in VOID:
            if name in SELF_CLOSING:
                up = outer = here
                while up.parent and (up.name not in BLOCKS or up.name in SELF_CLOSING[name]):
                    if up.name in SELF_CLOSING[name]:
                        outer = up.parent
                    up = up.parent
                leave(outer)
            here = Element(name, tag[4] or "", here)
            is_open[name] += 1
            elements.append(here)
        if name in BLOCKS:
            home = here
    parts.append(html[at:])
    close()
    unmark_wrappers(elements, blocks)
    return blocks


def evidence(text: str, linked: float, element: Element) -> float:
    """Log-odds that a block is content: the difference between its two terminal capacities."""
    w = WEIGHTS
    return (w["bias"] + w["content"] * element.content + w["boilerplate"] * element.boilerplate + w["links"] * linked
            + w["words"] * log1p(text.count(" ")) + w["sentence"] * (text[-1] in ".!?:\"”»"))


def _distance(a: Element, b: Element) -> int:
    """Steps between two elements in the document tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def smoothness(elements: list[Element]) -> list[dict[int, float]]:
    """Undirected edges between following blocks, and between following children of one parent."""
    edges: list[dict[int, float]] = [{} for _ in elements]
    last: dict[int, int] = {}
    for i, element in enumerate(elements):
        near = {i - 1, last.get(id(element.parent), i - 1)} if i else ()
        for j in near:
            edges[i][j] = edges[j][i] = SMOOTHNESS / (1 + _distance(element, elements[j]))
        last[id(element.parent)] = i
    return edges


def content_side(scores: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """Blocks on the content side of the minimum cut, by blocking flows along shortest paths.

    A block's two terminal edges are reduced to their difference: supply if positive, demand if negative.
    """
    supply, demand = [max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores]
    rest = [dict(e) for e in edges]
    while True:
        level = [0 if s > 1e-9 else -1 for s in supply]
        queue, open_end = deque(i for i, s in enumerate(level) if s == 0), False
        while queue:
            i = queue.popleft()
            open_end = open_end or demand[i] > 1e-9
            for j, room in rest[i].items():
                if room > 1e-9 and level[j] < 0:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not open_end:
            return [s >= 0 for s in level]
        ways = [list(e) for e in rest]
        for start in range(len(scores)):
            path = [start]
            while path and supply[start] > 1e-9:
                i = path[-1]
                if demand[i] > 1e-9:
                    flow = min([supply[start], demand[i], *(rest[a][b] for a, b in zip(path, path[1:]))])
                    supply[start] -= flow
                    demand[i] -= flow
                    for a, b in zip(path, path[1:]):
                        rest[a][b] -= flow
                        rest[b][a] += flow
                    path = [start]
                    continue
                while ways[i] and not (rest[i][ways[i][-1]] > 1e-9 and level[ways[i][-1]] == level[i] + 1):
                    ways[i].pop()
                if ways[i]:
                    path.append(ways[i][-1])
                else:
                    path.pop()
                    if path:
                        ways[path[-1]].pop()


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line."""
    blocks = read_blocks(html or "")
    if not blocks:
        return ""
    kept = content_side([evidence(*b) for b in blocks], smoothness([b[2] for b in blocks]))
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Main text of column ``html``; the input row stays whole in the column ``row``, ``main_text`` is added."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text).astype(object)

    packed = pages.select(F.struct("*").alias("row"))
    return packed.withColumn("main_text", extracted(F.coalesce(F.col(f"row.{html}"), F.lit(""))))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("row.page_id", "row.url", F.col("main_text").alias("text"),
                                      F.length("main_text").cast("long").alias("n_chars"))
