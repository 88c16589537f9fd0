"""Main text of web pages.

A page is read as a flat list of text blocks. A block knows its word count and
link density, those of the blocks before and after it, and what kind of
container it stands in. A small decision tree, trained on the labelled
fragments in ``html_examples``, says which blocks are main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .html_examples import LABELLED_PAGES
from .tables import read_table

# A head needs no rule of its own: whatever has text in it is listed here, and
# other text or tags end a head that is left open. A drawing may be self-closed,
# and one left open ends at the first tag of HTML that a drawing cannot hold.
_UNSEEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|title|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<svg\b[^>]*(?:/>|(?<!/)>(?:
        [^<]++
        |<!--.*?(?:-->|\Z)
        |<(script|style|foreignObject)\b[^>]*(?<!/)>.*?(?:</\2\s*>|(?=</svg\b)|\Z)
        |<(?!/svg\b|/?(?:address|article|aside|blockquote|body|br|center|dd|details|div|dl|dt|em|figure|footer|form|h[1-6]
            |header|hr|html|img|li|main|nav|ol|p|pre|section|span|strong|table|tbody|td|th|tr|ul)\b)
    )*+(?:</svg\s*>)?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

#: Tags that stand inside a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter "
    "q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Containers whose nesting is followed; the others are often left open.
CONTAINERS = frozenset(
    "nav header footer aside form menu dialog button select textarea div section article main ul ol table "
    "figure details".split()
)
#: Containers of what is no main text. Those of the first group may be left open, or
#: wrap a page; an article or the main part that begins in one ends it.
ENDED_BY_ARTICLE = frozenset("nav header form menu dialog button select textarea".split())
ASIDE_TAGS = ENDED_BY_ARTICLE | {"aside", "footer"}
#: Names (classes, ids and roles) of such containers. A longer name like ``site-footer``
#: counts if the rest of it only says where or what kind of box it is.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pagination "
    "popup promo related reply search share sharing sidebar signup skip social sponsor sponsored subscribe tags "
    "toolbar widget".split()
)
BOX_NAMES = frozenset(
    "area bar block bottom box buttons card cell column container content footer form global group header icons inner "
    "item items left link links list main outer page panel posts right row section site slot small sticky text "
    "thread top unit wrap wrapper".split()
)


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    aside: bool
    article: bool
    #: The outermost form that the block stands in, by number; 0 for none.
    form: int = 0


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS and tag != "form" and (tag != "header" or not in_article):
        return True
    for names in _NAMES.findall(attributes):
        for name in "".join(names).lower().split():
            words = set(_WORD.findall(name))
            if words & ASIDE_NAMES and words <= ASIDE_NAMES | BOX_NAMES:
                return True
    return False


def text_blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page, in page order."""
    blocks: list[Block] = []
    texts: list[str] = []
    links: list[str] = []
    opened: list[tuple[str, bool]] = []
    in_link, forms = False, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(texts)).split())
        if text:
            words = text.count(" ") + 1
            linked = len(unescape(" ".join(links)).split())
            blocks.append(
                Block(text, words, min(1.0, linked / words), any(a for _, a in opened),
                      any(t in ("article", "main") for t, _ in opened), forms * any(t == "form" for t, _ in opened))
            )
        texts.clear()
        links.clear()

    html, at = _UNSEEN.sub(" ", html), 0
    for tag in _TAG.finditer(html):
        if tag.start() > at:
            texts.append(html[at : tag.start()])
            if in_link:
                links.append(texts[-1])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag[1]
        if name in INLINE:
            if name in ("br", "img", "wbr"):
                texts.append(" ")
            continue
        close_block()
        if name not in CONTAINERS:
            continue
        if not tag[1]:
            if not tag[3].endswith("/"):
                in_article = any(t in ("article", "main") for t, _ in opened)
                if name in ("article", "main"):
                    opened = [o for o in opened if o[0] not in ENDED_BY_ARTICLE]
                forms += name == "form" and not any(t == "form" for t, _ in opened)
                opened.append((name, _is_aside(name, tag[3], in_article)))
        elif any(t == name for t, _ in opened):
            while opened.pop()[0] != name:
                pass
    texts.append(html[at:])
    close_block()
    # A form is no main text, unless it wraps the page: then it has most of the words.
    words = Counter()
    for block in blocks:
        words[block.form] += block.words
    for block in blocks:
        block.aside |= block.form > 0 and 2 * words[block.form] < words.total()
    return blocks


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """One row per block: container kind, then word count and link density of
    the block, of the one before and of the one after."""
    own = np.array([(min(b.words, 100), b.link_density) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    kind = np.array([(b.aside, b.article) for b in blocks], float).reshape(-1, 2)
    return np.hstack([kind, own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])[: len(blocks)]


@dataclass
class Tree:
    """A node of a binary decision tree; a leaf has no ``feature``."""

    main: bool
    feature: int | None = None
    cut: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(rows), self.main)
        below = rows[:, self.feature] <= self.cut
        out = np.empty(len(rows), bool)
        out[below], out[~below] = self.low.predict(rows[below]), self.high.predict(rows[~below])
        return out


def fit_tree(rows: np.ndarray, main: np.ndarray, depth: int = 5) -> Tree:
    """A decision tree grown by the largest drop in Gini impurity."""
    leaf = Tree(bool(main.mean() >= 0.5))
    if depth == 0 or main.all() or not main.any():
        return leaf
    best = (1e-9, None, 0.0)
    impurity = lambda part: 2 * len(part) * part.mean() * (1 - part.mean())
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for cut in (values[:-1] + values[1:]) / 2:
            below = rows[:, f] <= cut
            gain = impurity(main) - impurity(main[below]) - impurity(main[~below])
            if gain > best[0] + 1e-9:
                best = (gain, f, cut)
    if best[1] is None:
        return leaf
    below = rows[:, best[1]] <= best[2]
    return Tree(
        leaf.main, best[1], best[2],
        fit_tree(rows[below], main[below], depth - 1), fit_tree(rows[~below], main[~below], depth - 1),
    )


def train_block_tree(pages: Sequence[Sequence[tuple[bool, str]]] = LABELLED_PAGES) -> Tree:
    """The tree for ``pages``, each a list of (is main text, HTML fragment)."""
    rows, main = [], []
    for page in pages:
        rows.append(block_features(text_blocks("".join(html for _, html in page))))
        main += [label for label, html in page for _ in text_blocks(html)]
    return fit_tree(np.vstack(rows), np.array(main))


def main_text(html: str | None, tree: Tree) -> str:
    """The main-text blocks of a page, one a line; empty if there are none."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    return "\n".join(b.text for b, keep in zip(blocks, tree.predict(block_features(blocks))) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    A null or empty page, or one without main text, has an empty text. Rows stay
    one to one, repeated or null ids included; other columns are not read.
    """
    tree = train_block_tree()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series([main_text(h, tree) for h in htmls], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
