"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. Each block is
described by its word count and link density and those of its neighbours, by
whether it is a heading or paragraph, whether running text encloses it, and
whether the containers around it speak for an article or for page furniture. A
decision tree, fitted to the small labelled table below, says which blocks
belong to the main text.

Every page is scanned once, from start to end, however broken its markup is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.llm.common import map_batches, table

#: What stands in a tag after its name: a ">" inside a quoted value doesn't end the tag.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""

#: Comments, elements without text of their own, tags, and other declarations. Each alternative
#: also ends with the page, so that no part of an unfinished tag is read twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{ATTRIBUTES}(?<=/)>"
    rf"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|title)\b{ATTRIBUTES}(?:>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attrs>{ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)

#: Tags inside a block; every other tag ends it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)

#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Tags that a following one of the same kind closes.
UNCLOSED = frozenset("p li dt dd tr td th option".split())

PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption".split())
ARTICLE = frozenset("article main".split())
FURNITURE = frozenset("nav header footer aside menu dialog button".split())

#: Words in class, id and role attributes that hint at page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " dialog disclaimer disqus footer form header login masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo promoted related replies reply search share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar widget".split()
)

#: Words that make a name tell what its element has or how it looks, not what it is ("has-sidebar").
STATE_WORDS = frozenset("has have with without no not is hide show long free".split())

#: Words that make a header an article's own ("entry-header").
ARTICLE_WORDS = frozenset("article content entry post story".split())

NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    #: Whether it is a heading or a paragraph.
    prose: bool
    #: 1 in an article, -1 in page furniture, else 0.
    place: int


class Container:
    """An element that says something about the place of the blocks in it."""

    def __init__(self, kind: str, outer: Container | None):
        self.kind = kind
        self.outer = outer
        self.words = 0
        self.holds_title = False
        self.place = 0

    def settle(self, page_words: int) -> None:
        """Find the place; that of the outer container must be known.

        Names and forms are only a hint: one around the title and half of the page's words is no furniture.
        """
        outer = self.outer.place if self.outer else 0
        if self.kind == "hint":
            self.place = outer if self.holds_title and 2 * self.words >= page_words else -1
        elif self.kind == "article":
            self.place = -1 if outer < 0 else 1
        elif self.kind == "header":
            self.place = 1 if outer == 1 else -1  # an article's own heading stays
        else:
            self.place = -1


def names_furniture(attrs: str) -> bool:
    """Whether a class, id or role names page furniture."""
    for found in NAMES.findall(attrs):
        for name in "".join(found).split():
            words = {word.lower() for word in NAME_WORD.findall(name)}
            hints = words & FURNITURE_WORDS
            if hints and not words & STATE_WORDS and not (hints == {"header"} and words & ARTICLE_WORDS):
                return True
    return False


def _kind_of(tag: str, attrs: str) -> str | None:
    if tag in ("html", "body"):
        return None
    if tag == "form" or (attrs and tag not in ARTICLE and tag not in FURNITURE and names_furniture(attrs)):
        return "hint"
    if tag in ARTICLE:
        return "hint" if attrs and names_furniture(attrs) else "article"
    return ("header" if tag == "header" else "furniture") if tag in FURNITURE else None


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, with references decoded and white space joined."""
    found: list[tuple[str, int, int, bool, Container | None]] = []
    pieces: list[str] = []
    linked = links = 0
    stack: list[tuple[str, Container | None]] = []
    opened: Counter[str] = Counter()
    containers: list[Container] = []
    titles: dict[str, Container | None] = {}  # where the first h1 and the first article stand

    def close() -> None:
        nonlocal linked, links
        words = html.unescape("".join(pieces)).split()
        if words:
            tag, container = stack[-1] if stack else ("", None)
            found.append((" ".join(words), len(words), min(linked, len(words)), tag in PROSE, container))
            if container:
                container.words += len(words)
        pieces.clear()
        linked = links = 0  # a link that is never closed ends with its block

    def take(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if links:
            linked += len(text.split())

    at = 0
    for match in MARKUP.finditer(page):
        if match.start() > at:
            take(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if match["close"] else 1
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        close()
        if tag in VOID or match["attrs"].endswith("/"):
            continue
        if not match["close"]:
            if stack and (stack[-1][0] == "p" or (stack[-1][0] == tag and tag in UNCLOSED)):
                opened[stack.pop()[0]] -= 1
            container = stack[-1][1] if stack else None
            if kind := _kind_of(tag, match["attrs"]):
                container = Container(kind, container)
                containers.append(container)
            stack.append((tag, container))
            opened[tag] += 1
            if tag == "h1" or tag in ARTICLE:
                titles.setdefault("h1" if tag == "h1" else "article", container)
        elif opened[tag]:
            last = ""
            while last != tag:
                last = stack.pop()[0]
                opened[last] -= 1
    take(page[at:])
    close()

    title = titles.get("h1", titles.get("article"))
    while title:
        title.holds_title = True
        title = title.outer
    for container in reversed(containers):  # inner ones come after their outer ones
        if container.outer:
            container.outer.words += container.words
    page_words = sum(words for _, words, *_ in found)
    for container in containers:
        container.settle(page_words)
    return [Block(*own, container.place if container else 0) for *own, container in found]


def features(blocks: list[Block]) -> np.ndarray:
    """Per block: place, prose, enclosed, then words and link density of itself, the one before and the one after.

    A block is enclosed if paragraphs that aren't links stand before and after it in the same kind of place.
    """
    place = np.array([b.place for b in blocks])
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    running = np.array([b.prose for b in blocks]) & (own[:, 1] < 0.5) & (own[:, 0] >= RUNNING)
    enclosed = np.zeros(len(blocks), bool)
    for kind in (-1, 0, 1):
        at = np.flatnonzero(running & (place == kind))
        if len(at):
            enclosed[at[0] + 1 : at[-1]] |= place[at[0] + 1 : at[-1]] == kind
    edge = np.zeros((1, 2))
    hints = np.stack([place, [b.prose for b in blocks], enclosed], axis=1)
    return np.hstack([hints, own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


#: Words that a paragraph of running text has at least.
RUNNING = 10

#: Labelled blocks: place, prose, enclosed, words, link density, words and link density before
#: and after, and whether the block is main text. Made up after common layouts.
LABELLED = [
    # menus, headers and footers
    (-1, 0, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 0, 0, 2, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 1, 0, 6, 0.0, 1, 1.0, 9, 0.0, 0),
    (-1, 0, 0, 9, 0.0, 44, 0.0, 0, 0.0, 0), (-1, 1, 0, 14, 0.3, 80, 0.0, 3, 1.0, 0), (-1, 1, 0, 3, 0.0, 2, 1.0, 60, 0.0, 0),
    # adverts, notices, forms, sidebars and comments, some long and without links
    (-1, 0, 0, 18, 0.0, 1, 1.0, 8, 0.0, 0), (-1, 1, 1, 45, 0.0, 60, 0.0, 38, 0.0, 0), (-1, 1, 1, 90, 0.0, 45, 0.0, 70, 0.0, 0),
    (-1, 1, 0, 25, 0.1, 2, 1.0, 120, 0.0, 0), (-1, 0, 1, 2, 0.0, 70, 0.0, 5, 0.0, 0), (-1, 1, 1, 140, 0.0, 30, 0.0, 9, 0.0, 0),
    (-1, 1, 1, 6, 1.0, 30, 0.0, 9, 0.0, 0), (-1, 1, 0, 5, 1.0, 1, 1.0, 40, 0.0, 0),
    # headings, paragraphs and lists of articles, however short
    (1, 1, 0, 7, 0.0, 12, 0.0, 60, 0.0, 1), (1, 1, 0, 60, 0.0, 7, 0.0, 85, 0.0, 1), (1, 0, 1, 1, 0.0, 60, 0.0, 40, 0.0, 1),
    (1, 0, 0, 2, 0.0, 1, 0.0, 1, 0.0, 1), (1, 1, 0, 85, 0.1, 2, 0.0, 9, 0.0, 1), (1, 1, 1, 12, 0.3, 40, 0.0, 35, 0.0, 1),
    (1, 1, 0, 1, 0.0, 3, 1.0, 4, 0.0, 1), (1, 0, 1, 4, 0.5, 50, 0.0, 50, 0.0, 1), (1, 0, 0, 230, 0.0, 0, 0.0, 0, 0.0, 1),
    (1, 1, 1, 50, 0.0, 40, 0.0, 3, 1.0, 1), (1, 0, 0, 2, 0.0, 30, 0.0, 5, 1.0, 1), (1, 0, 0, 9, 0.0, 3, 1.0, 4, 1.0, 1),
    (1, 1, 0, 18, 0.0, 4, 1.0, 0, 0.0, 1), (1, 1, 0, 3, 0.0, 5, 1.0, 0, 0.0, 1), (1, 0, 0, 2, 0.0, 4, 1.0, 2, 1.0, 1),
    (1, 0, 0, 3, 0.0, 2, 1.0, 2, 1.0, 1), (1, 0, 0, 12, 0.2, 6, 1.0, 1, 1.0, 1), (1, 0, 0, 1, 0.0, 1, 1.0, 0, 0.0, 1),
    # headings and paragraphs of articles that are links, and links amid their text
    (1, 1, 0, 6, 1.0, 0, 0.0, 60, 0.0, 1), (1, 1, 0, 4, 1.0, 5, 1.0, 35, 0.0, 1), (1, 1, 1, 9, 1.0, 50, 0.0, 40, 0.0, 1),
    (1, 1, 0, 5, 1.0, 90, 0.0, 4, 1.0, 1), (1, 1, 0, 8, 1.0, 45, 0.0, 0, 0.0, 1), (1, 0, 1, 3, 1.0, 50, 0.0, 4, 1.0, 1),
    (1, 0, 1, 5, 1.0, 6, 1.0, 5, 1.0, 1), (1, 0, 1, 6, 1.0, 4, 1.0, 70, 0.0, 1),
    # lists of links before and after the text of articles
    (1, 0, 0, 5, 1.0, 6, 1.0, 5, 1.0, 0), (1, 0, 0, 3, 1.0, 90, 0.0, 4, 1.0, 0), (1, 0, 0, 6, 1.0, 4, 1.0, 0, 0.0, 0),
    (1, 0, 0, 2, 1.0, 7, 0.0, 3, 1.0, 0), (1, 0, 0, 4, 1.0, 2, 1.0, 60, 0.0, 0),
    # pages without articles: running text against scattered lines and links
    (0, 1, 0, 70, 0.0, 5, 0.0, 64, 0.0, 1), (0, 1, 1, 35, 0.1, 70, 0.0, 20, 0.0, 1), (0, 0, 0, 22, 0.0, 35, 0.0, 50, 0.0, 1),
    (0, 1, 0, 2, 0.0, 1, 1.0, 40, 0.0, 1), (0, 1, 0, 6, 0.0, 2, 1.0, 70, 0.0, 1), (0, 1, 1, 8, 0.0, 55, 0.0, 48, 0.0, 1),
    (0, 1, 1, 3, 0.0, 40, 0.0, 62, 0.0, 1), (0, 0, 0, 16, 0.0, 0, 0.0, 0, 0.0, 1), (0, 0, 0, 14, 0.0, 30, 0.0, 0, 0.0, 1),
    (0, 0, 0, 40, 0.0, 0, 0.0, 30, 0.0, 1), (0, 1, 0, 30, 0.0, 6, 0.0, 1, 1.0, 1), (0, 0, 0, 52, 0.0, 1, 1.0, 2, 1.0, 1),
    (0, 1, 0, 24, 0.1, 60, 0.0, 3, 1.0, 1), (0, 1, 0, 6, 1.0, 1, 1.0, 70, 0.0, 1), (0, 1, 1, 7, 1.0, 50, 0.0, 45, 0.0, 1),
    (0, 1, 0, 18, 0.0, 2, 1.0, 0, 0.0, 1), (0, 0, 0, 15, 0.0, 2, 1.0, 2, 1.0, 1), (0, 1, 0, 11, 0.0, 3, 1.0, 1, 1.0, 1),
    (0, 0, 1, 4, 1.0, 5, 1.0, 6, 1.0, 1), (0, 0, 1, 3, 1.0, 40, 0.0, 2, 1.0, 1), (0, 0, 1, 2, 0.0, 30, 0.0, 25, 0.0, 1),
    (0, 0, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 0, 0, 2, 1.0, 1, 1.0, 2, 1.0, 0), (0, 0, 0, 4, 1.0, 50, 0.0, 3, 1.0, 0),
    (0, 0, 0, 12, 0.8, 3, 1.0, 5, 1.0, 0), (0, 0, 0, 3, 0.0, 2, 1.0, 2, 1.0, 0), (0, 0, 0, 4, 0.0, 3, 1.0, 1, 1.0, 0),
    (0, 1, 0, 5, 1.0, 4, 1.0, 6, 1.0, 0), (0, 0, 0, 3, 1.0, 2, 1.0, 45, 0.0, 0),
]


class Node(NamedTuple):
    feature: int
    limit: float
    low: Node | bool
    high: Node | bool


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> Node | bool:
    """A decision tree by lowest Gini impurity; leaves say what most of their rows are."""
    if depth == 0 or labels.min() == labels.max():
        return bool(2 * labels.sum() >= len(labels))
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(s.sum() * labels[s].mean() * (1 - labels[s].mean()) for s in (low, ~low))
            best = min(best, (float(impurity), feature, float(limit)))
    if not np.isfinite(best[0]):
        return bool(2 * labels.sum() >= len(labels))
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return Node(feature, limit, fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1))


@lru_cache(maxsize=1)
def block_tree() -> Node | bool:
    table = np.array(LABELLED, float)
    return fit_tree(table[:, :-1], table[:, -1])


def classify(tree: Node | bool, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    low = rows[:, tree.feature] <= tree.limit
    return np.where(low, classify(tree.low, rows), classify(tree.high, rows))


def main_text(page: str | None) -> str:
    """The blocks of a page's main text, joined by newlines."""
    blocks = blocks_of(page or "")
    if not blocks:
        return ""
    return "\n".join(b.text for b, main in zip(blocks, classify(block_tree(), features(blocks)), strict=True) if main)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Whole pages are read. Null and empty html and pages without main text give
    the empty text. Repeated rows are extracted each time. Other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return map_batches(pages.select(F.col("page_id").cast("long"), "url", "html"), work, "page_id long, url string, text string")


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages and its length in characters."""
    return extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
