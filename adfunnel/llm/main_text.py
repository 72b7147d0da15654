"""Main text of web pages by boosted trees over the nodes of the document tree.

Each block element is described by its own and its subtree's text, tags, links, depth, siblings and attribute tokens.
The trees learn from pages that mark their parts, by elements such as ``article`` and ``nav`` or by class names, and
see half of their examples without these marks, so that they also judge pages that have none.  Decoding goes over the
whole tree: a dropped element takes its descendants with it, and an element with good descendants stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.boosting import BoostedTrees, fit_trees
from adfunnel.llm.texts import least_hashed, read_table

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("script style head title noscript template svg iframe object select textarea button canvas audio video".split())
IN_HEAD = frozenset("title meta link base style script noscript template".split())  # any other element ends the head
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening element of the key ends open elements of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
CONTENT_TOKENS = frozenset("article body content entry main post story text".split())
OTHER_TOKENS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
disclaimer discussion disqus foot footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice
notification pagination popup promo promoted reader related replies reply respond search share sharing sidebar signup
social sponsor sponsored subscribe subscription tags toolbar widget""".split())
#: Class names such as has-sidebar tell what an element holds, and such as category-social what it is about, not what it is.
ABOUT = re.compile(r"(?<!\S)(?:has|with|without|no|category|tag|topic|label|type|format|status)[-_]\S*", re.IGNORECASE)
FEATURES = ["depth", "chars", "own_chars", "words_per_block", "density", "link_share", "share_of_page", "stops", "start", "siblings",
            "same_siblings", "place", "paragraph", "heading", "list", "marked", "token", "above"]
MARKS = [FEATURES.index(name) for name in ("marked", "token", "above")]


@lru_cache(maxsize=20_000)
def name_kind(name: str) -> int:
    """1 for a class name or id of content, -1 of another part, 0 of neither.

    The last word counts first: post-comments are comments, and a sidebar-content is content within a sidebar.
    """
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
    for found in (set(words[-1:]), set(words)):
        if kind := -1 if found & OTHER_TOKENS else 1 if found & CONTENT_TOKENS else 0:
            return kind
    return 0


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    token: int
    start: int
    children: list[int] = field(default_factory=list)
    own: int = 0
    chars: int = 0
    linked: int = 0
    tags: int = 1
    stops: int = 0
    blocks: int = 0


class PageTree(HTMLParser):
    """Block elements of a page and its runs of text, each with the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, 0, 0, 0)]
        self.open, self.hidden, self.links, self.seen = [0], [], 0, 0
        self.runs: list[tuple[int, str]] = []
        self.feed(html)
        self.close()
        for i in range(len(self.nodes) - 1, 0, -1):  # children come after their parents
            node, above = self.nodes[i], self.nodes[self.nodes[i].parent]
            node.blocks += node.own > 0
            for name in ("chars", "linked", "tags", "stops", "blocks"):
                setattr(above, name, getattr(above, name) + getattr(node, name))

    def handle_starttag(self, tag, attrs):
        if self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden.pop()
        if tag in VOID or self.hidden:
            if self.hidden and tag == self.hidden[-1]:
                self.hidden.append(tag)
            self.runs.append((self.open[-1], " ")) if tag in ("br", "hr") else None
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag in BLOCKS and tag not in ("html", "body"):
            ends = ENDS.get(tag, ())
            while len(self.open) > 1 and ((top := self.nodes[self.open[-1]].tag) == "p" or top in ends):
                self.open.pop()
            kinds = {name_kind(part) for name, value in attrs if name in ("class", "id", "role") and value
                     for part in ABOUT.sub("", value).split()}
            token = (1 in kinds) - (-1 in kinds)
            self.nodes[self.open[-1]].children.append(len(self.nodes))
            self.nodes.append(Node(tag, self.open[-1], len(self.open), token, self.seen))
            self.open.append(len(self.nodes) - 1)
            self.links = 0
        else:
            self.nodes[self.open[-1]].tags += 1

    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            for at in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[at]].tag == tag:
                    del self.open[at:]
                    break

    def handle_data(self, data):
        if not self.hidden:
            node, n = self.nodes[self.open[-1]], len(data.strip())
            node.own += n
            node.chars += n
            node.linked += n * self.links
            node.stops += data.count(".") + data.count(",")
            self.seen += n
            self.runs.append((self.open[-1], data))

    def marks(self) -> list[int]:
        """1 for elements that the page marks as content, -1 for other parts, 0 without a mark; inherited."""
        out, half = [0] * len(self.nodes), self.nodes[0].chars / 2
        for i, node in enumerate(self.nodes[1:], 1):
            own = node.token or (node.tag in CONTENT_TAGS) - (node.tag in OTHER_TAGS)
            if node.token and node.token == (node.tag in OTHER_TAGS) - (node.tag in CONTENT_TAGS):
                own = 0  # the element and its names contradict each other
            above = out[node.parent]
            if node.tag == "header" and above > 0 and node.token >= 0:
                own = 0  # the heading of an article belongs to it
            if node.tag == "form" and node.chars > half and node.token >= 0:
                own = node.token  # a form around the whole page is no part of its own
            out[i] = -1 if above < 0 else own or above
        return out

    def features(self) -> np.ndarray:
        total, marks, rows = max(1, self.nodes[0].chars), self.marks(), []
        for i, node in enumerate(self.nodes):
            above = self.nodes[node.parent] if i else node
            brothers = above.children if i else [0]
            rows.append((node.depth, log(1 + node.chars), log(1 + node.own), node.chars / max(1, node.blocks), node.chars / node.tags,
                         node.linked / max(1, node.chars), node.chars / total, node.stops / max(1, node.chars), node.start / total,
                         len(brothers), 0 if not i else self.same(node, above), 0 if not i else (i - brothers[0]) / max(1, brothers[-1] - brothers[0]),
                         node.tag == "p", node.tag[0] == "h" and node.tag[1:].isdigit(), node.tag in ("li", "ul", "ol"),
                         (node.tag in CONTENT_TAGS) - (node.tag in OTHER_TAGS), node.token, marks[i]))
        return np.array(rows, float)

    def same(self, node: Node, above: Node) -> int:
        if not hasattr(above, "kinds"):
            above.kinds = {}
            for child in above.children:
                above.kinds[self.nodes[child].tag] = above.kinds.get(self.nodes[child].tag, 0) + 1
        return above.kinds[node.tag]

    def text(self, margins: np.ndarray) -> str:
        """The text of the elements that the best consistent choice keeps.

        An element is worth its own margin and what its kept children are worth.  It is kept if that is positive and
        its parent is kept; text that it holds directly also needs a positive margin of its own.  The page's own
        marks count only as features of the margins.
        """
        own = np.clip(np.asarray(margins, float), -4, 4)
        for i in range(1, len(own)):
            own[i] += 0.5 * np.clip(own[self.nodes[i].parent], -4, 4) if self.nodes[i].parent else 0
        worth, kept = own.copy(), np.zeros(len(own), bool)
        for i in range(len(own) - 1, 0, -1):
            worth[self.nodes[i].parent] += max(0.0, worth[i])
        kept[0] = True
        for i in range(1, len(own)):
            kept[i] = kept[self.nodes[i].parent] and worth[i] > 0
        parts, last = [], -1
        for node, data in self.runs:
            if kept[node] and own[node] > 0:
                parts += [data] if node == last else [" ", data]
                last = node
            else:
                last = -1
        return " ".join("".join(parts).split())


def fit_extractor(pages: DataFrame, most_pages: int = 600, most_chars: int = 100_000) -> BoostedTrees:
    """Learn from the marked elements of at most ``most_pages`` pages of at most ``most_chars``, chosen by hash."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch["html"]:
                tree = PageTree(html)
                yield pd.DataFrame(tree.features(), columns=FEATURES)

    sample = least_hashed(pages.where(f"length(html) between 1 and {most_chars}"), "html", most_pages)
    x = sample.mapInPandas(measure, ", ".join(f"{name} double" for name in FEATURES)).toPandas().sort_values(FEATURES).to_numpy()
    x = x[(x[:, MARKS[-1]] != 0) & (x[:, 1] > 0)]
    y = x[:, MARKS[-1]] > 0
    unmarked = x.copy()
    unmarked[:, MARKS] = 0
    if len(x) == 0 or y.all() or not y.any():  # no page to learn from: the marks themselves decide
        x = unmarked = np.zeros((40, len(FEATURES)))
        x[:20, MARKS[-1]], x[20:, MARKS[-1]] = 1, -1
        y = x[:, MARKS[-1]] > 0
    return fit_trees(np.concatenate([x, unmarked]), np.concatenate([y, y]), trees=40, depth=4, rate=0.3)


def extract_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and its length ``n_chars`` in code points.

    Character references are decoded, white space becomes one space, blocks are joined by one space in page order.
    A page without html or without main text has an empty text.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), 200):
                trees = [PageTree(html or "") for html in batch.iloc[at:at + 200]]
                margins = model.margins(np.concatenate([tree.features() for tree in trees]))
                ends = np.cumsum([len(tree.nodes) for tree in trees])[:-1]
                out += [tree.text(own) for tree, own in zip(trees, np.split(margins, ends))]
            yield pd.Series(out, dtype=object)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pages.withColumn("text", F.pandas_udf(extract, "string")("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    pages = read_table(spark, folder, "pages")
    return extract_text(pages, fit_extractor(pages)).select("page_id", "url", "text", "n_chars")
