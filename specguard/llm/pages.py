"""Main text of web pages by boosted trees over the features of their elements.

A page is read as a tree of its block elements. Boosted trees, trained on layouts with known parts,
give each element the chance that it belongs to the article, from the density of its subtree, the
words in its attributes, its depth and its siblings. The choice is then made for the whole tree at
once: an element can only stay if everything around it stays, and of all such choices the most
likely one is taken. So a menu inside an article goes, and a paragraph of a dropped comment can't stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: The rest of a tag. Quotes count only where a value begins with them: in a="x > y", not in a=it's.
_REST = r"(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^<>])*+"
#: Comments, elements without text of the page (closed at once or by their end tag), and all other tags.
_PIECES = re.compile(
    r"<!--.*?(?:-->|$)"
    rf"|<(script|style|noscript|template|textarea|svg|title)(?=[\s/>])(?:/>|{_REST}(?:(?<=[\s\"']/)>|>.*?(?:</\1\s*>|$)))"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_REST})>|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_TOKENS = re.compile(r"[a-z]+")

#: Elements that stand as blocks of their own.
BLOCKS = frozenset(
    "html body article main section div header footer nav aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary dialog select button hr".split()
)
#: Block elements whose start ends an open paragraph; the same element ends an open one of these.
_ENDS_ITSELF = frozenset("p li dt dd tr td th".split())
_EMPTY = frozenset("hr".split())

#: Element groups and attribute words, each a feature of its own.
TAG_GROUPS = (
    "article main",
    "section",
    "div",
    "nav",
    "header",
    "footer",
    "aside",
    "form fieldset select button dialog",
    "p blockquote pre",
    "h1 h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr td th caption",
)
WORD_GROUPS = (
    "article content post entry story text body main prose",
    "nav navigation menu navbar breadcrumb breadcrumbs toc pagination pager tabs",
    "header masthead topbar banner logo branding",
    "footer bottom copyright colophon legal",
    "sidebar side aside widget related recommended trending popular more rail",
    "ad ads advert advertisement adbox sponsor sponsored promo promotion",
    "comment comments discussion respond reply replies disqus feedback",
    "cookie cookies consent notice alert gdpr popup modal overlay warning",
    "form search login signup subscribe newsletter register contact",
    "share social follow tags meta author byline",
)
_TAG_GROUP = {tag: k for k, group in enumerate(TAG_GROUPS) for tag in group.split()}
_WORD_GROUP = {word: k for k, group in enumerate(WORD_GROUPS) for word in group.split()}


@dataclass(eq=False)
class Element:
    """A block element: texts and child elements in page order."""

    tag: str
    attributes: str = ""
    parent: Element | None = None
    parts: list = field(default_factory=list)
    in_link: int = 0

    def children(self) -> list[Element]:
        return [x for x in self.parts if isinstance(x, Element)]


def read_page(page: str) -> Element:
    """Tree of block elements. Scripts, styles, comments and titles are left out; inline elements join their block."""
    root = Element("html")
    at, last, link = root, 0, False

    def text(piece: str) -> None:
        if piece:
            piece = html.unescape(piece)
            at.parts.append(piece)
            if link:
                at.in_link += len(piece.strip())

    for match in _PIECES.finditer(page):
        text(page[last : match.start()])
        last = match.end()
        closing, tag = match[2], (match[3] or "").lower()
        if tag == "a":
            link = not closing
        elif tag == "br":
            at.parts.append(" ")
        elif tag in BLOCKS and tag != "html":
            if closing:
                open_ = at
                while open_.parent is not None and open_.tag != tag:
                    open_ = open_.parent
                at = open_.parent if open_.tag == tag and open_.parent is not None else at
            else:
                if at.tag == "p" or at.tag == tag and tag in _ENDS_ITSELF:
                    at = at.parent
                new = Element(tag, match[4] or "", at)
                at.parts.append(new)
                if tag not in _EMPTY:
                    at = new
            link = False
    text(page[last:])
    return root


def elements(root: Element) -> list[Element]:
    """All elements, each before those inside it."""
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        out.append(node)
        stack += reversed(node.children())
    return out


def features(nodes: list[Element]) -> np.ndarray:
    """One row of numbers per element of one page, with what its ancestors are and are called."""
    place = {id(node): k for k, node in enumerate(nodes)}
    parent = np.array([-1 if n.parent is None else place[id(n.parent)] for n in nodes])
    own = np.array([sum(len(x.strip()) for x in n.parts if isinstance(x, str)) for n in nodes], float)
    stops = np.array([sum(x.count(".") + x.count(",") for x in n.parts if isinstance(x, str)) for n in nodes], float)
    linked = np.array([n.in_link for n in nodes], float)
    text, links, marks, size = own.copy(), linked.copy(), stops.copy(), np.ones(len(nodes))
    depth = np.zeros(len(nodes))
    for k in range(len(nodes) - 1, 0, -1):
        for total in (text, links, marks, size):
            total[parent[k]] += total[k]
    words = np.zeros((len(nodes), len(WORD_GROUPS)))
    tags = np.zeros((len(nodes), len(TAG_GROUPS)))
    around = np.zeros((len(nodes), len(WORD_GROUPS) + len(TAG_GROUPS)))
    siblings, order, near = np.zeros(len(nodes)), np.zeros(len(nodes)), np.zeros(len(nodes))
    for k, node in enumerate(nodes):
        if node.tag in _TAG_GROUP:
            tags[k, _TAG_GROUP[node.tag]] = 1
        if node.attributes:
            for value in _ATTRIBUTES.findall(node.attributes):
                for word in _TOKENS.findall("".join(value).lower()):
                    if word in _WORD_GROUP:
                        words[k, _WORD_GROUP[word]] = 1
        if k:
            depth[k] = depth[parent[k]] + 1
            around[k] = np.maximum(around[parent[k]], np.concatenate((words[parent[k]], tags[parent[k]])))
        inner = [place[id(x)] for x in node.children()]
        if inner:
            siblings[inner] = len(inner)
            order[inner] = np.arange(len(inner)) / len(inner)
            near[inner] = text[inner].max()
    whole = max(text[0], 1.0)
    shares = (text / whole, text / size, links / np.maximum(text, 1), marks / np.maximum(text, 1), text / np.maximum(near, 1))
    return np.column_stack([tags, words, around, depth, np.log1p(text), np.log1p(own), siblings, order, *shares])


@dataclass
class Trees:
    """Boosted trees as arrays: a leaf is its own child and has its value."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row belongs to the article."""
        score = np.zeros(len(rows))
        for feature, threshold, child, value in zip(self.feature, self.threshold, self.child, self.value):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                right = rows[np.arange(len(rows)), feature[at]] > threshold[at]
                at = child[at, right.astype(np.int64)]
            score += value[at]
        return 1 / (1 + np.exp(-2 * score))


def kept_elements(nodes: list[Element], chance: np.ndarray) -> np.ndarray:
    """The most likely choice of elements in which nothing stays inside something that goes."""
    place = {id(node): k for k, node in enumerate(nodes)}
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    stay, go = np.log(chance), np.log(1 - chance)
    parent = [0 if n.parent is None else place[id(n.parent)] for n in nodes]
    for k in range(len(nodes) - 1, 0, -1):
        stay[parent[k]] += max(stay[k], go[k])
        go[parent[k]] += go[k]
    keep = stay > go
    for k in range(1, len(nodes)):
        keep[k] &= keep[parent[k]]
    return keep


def kept_text(nodes: list[Element], keep: np.ndarray) -> str:
    """Texts of the kept elements in page order, one line per block."""
    staying = {id(n) for n, k in zip(nodes, keep) if k}
    lines: list[str] = []

    stack: list = [[nodes[0], 0]] if keep[0] else []
    block: list[str] = []

    def end_block() -> None:
        line = " ".join("".join(block).split())
        if line:
            lines.append(line)
        block.clear()

    while stack:
        node, k = stack[-1]
        if k == len(node.parts):
            end_block()
            stack.pop()
            continue
        stack[-1][1] += 1
        part = node.parts[k]
        if isinstance(part, str):
            block.append(part)
        else:
            end_block()
            if id(part) in staying:
                stack.append([part, 0])
    return "\n".join(lines)


def training_pages(n: int, seed: int = 5) -> Iterator[tuple[str, bool]]:
    """Made-up page layouts for training, as markup in which ``data-keep`` marks the elements of the article."""
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[int(rng.integers(len(options)))]
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, int(rng.integers(2, 10))))
    words = lambda low, high: " ".join(word() for _ in range(int(rng.integers(low, high))))
    sentences = lambda low, high: " ".join(words(3, 18).capitalize() + pick(".", ".", ", " + word() + ".") for _ in range(int(rng.integers(low, high))))
    long = lambda: " ".join(sentences(1, 4) for _ in range(int(2 ** rng.uniform(0, 5))))
    odd = lambda: " ".join(word() + pick("", "", "%%", "$$", ",", "###") for _ in range(int(2 ** rng.uniform(0, 8))))
    links = lambda low, high: "".join(f"<li><a href='/{word()}'>{words(1, 4)}</a></li>" for _ in range(int(rng.integers(low, high))))
    named = lambda tag, *names: f"<{tag} {pick('class', 'id')}='{pick(*names)}'>"
    box = lambda start, inner: f"{start}{inner}</{start[1:].split()[0].rstrip('>')}>"
    keep = lambda tag, inner, extra="": f"<{tag} data-keep {extra}>{inner}</{tag}>"
    prose = lambda low, high: "".join(box("<p>", sentences(1, 6)) for _ in range(int(rng.integers(low, high))))

    menu = lambda: box(pick("<nav>", "<nav>", named("div", "menu", "navbar", "main-nav", "breadcrumbs")), pick("<ul>", "<ol>") + links(2, 12) + "</ul>")
    advert = lambda: box(named("div", "ad", "ads", "advert", "promo-box", "sponsored"), pick(sentences(1, 4), prose(1, 3)))
    head = lambda: box(pick("<header>", named("div", "header", "masthead", "site-header")), pick("<h1>", "<div>", "<p>") + words(1, 6) + pick("", menu()))
    foot = lambda: box(pick("<footer>", "<footer>", named("div", "footer", "site-footer", "copyright")), pick("&copy; ", "") + pick(sentences(1, 4), prose(1, 3), "<ul>" + links(2, 8) + "</ul>"))
    side = lambda: box(pick("<aside>", named("div", "sidebar", "related-posts", "widget", "trending")), pick("<h3>" + words(1, 4) + "</h3>", "") + pick(prose(1, 4), "<ul>" + links(2, 9) + "</ul>"))
    notice = lambda: box(named("div", "cookie-notice", "consent", "alert", "popup", "gdpr"), pick(sentences(1, 4), prose(1, 3)))
    form = lambda: box(pick("<form>", named("div", "newsletter", "subscribe", "search-form")), sentences(1, 3) + "<button>" + word() + "</button>")
    replies = lambda: box(named(pick("div", "section", "ul"), "comments", "discussion", "comment-list", "replies"), "".join(box(pick("<div class='comment'>", "<div>", "<li>"), prose(1, 3)) for _ in range(int(rng.integers(1, 6)))))
    extras = (menu, advert, side, notice, form, replies)

    def article() -> str:
        parts = [keep("h1", words(2, 12))] if rng.random() < 0.8 else []
        for _ in range(int(2 ** rng.uniform(0, 4))):
            kind = rng.random()
            if kind < 0.8:
                parts.append(keep("p", pick(sentences(1, 9), words(1, 12), long(), odd())))
            elif kind < 0.86:
                parts.append(keep("h2", words(1, 7)))
            elif kind < 0.92:
                parts.append(keep("ul", "".join(keep("li", sentences(1, 2)) for _ in range(int(rng.integers(2, 6))))))
            elif kind < 0.96:
                parts.append(keep("blockquote", keep("p", sentences(1, 4))))
            else:
                parts.append(pick(*extras)())
        tag = pick("article", "article", "main", "div", "section")
        name = f"class='{pick('content', 'post-body', 'entry', 'article-text', 'story', 'text')}'" if tag in ("div", "section") or rng.random() < 0.3 else ""
        return keep(tag, "".join(parts), name)

    for _ in range(n):
        before = [x() for x in (head, menu, notice, advert) if rng.random() < 0.5]
        after = [x() for x in (side, advert, replies, form, notice) if rng.random() < 0.35] + ([foot()] if rng.random() < 0.85 else [])
        body = "".join(before) + article() + "".join(after)
        yield f"<html><body data-keep>{keep('div', body, pick('', 'class=page')) if rng.random() < 0.3 else body}</body></html>"


def train_trees(spark: SparkSession, pages: int = 600, trees: int = 20, depth: int = 5) -> Trees:
    """Fit boosted trees on the elements of made-up layouts; ``pages`` bounds what is learned from."""
    rows = []
    for page in training_pages(pages):
        nodes = elements(read_page(page))
        label = [float(n.parent is None or "data-keep" in n.attributes) for n in nodes]
        rows += [(y, Vectors.dense(x)) for x, y in zip(features(nodes).tolist(), label)]
    examples = spark.createDataFrame(rows, ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=3, maxBins=64).fit(examples)
    examples.unpersist()
    size = 2 ** (depth + 1)
    made = Trees(np.zeros((trees, size), np.int64), np.zeros((trees, size)), np.zeros((trees, size, 2), np.int64), np.zeros((trees, size)), depth)
    for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        queue, used = [(tree._call_java("rootNode"), 0)], 1
        while queue:
            node, k = queue.pop()
            made.value[t, k] = weight * node.prediction()
            made.child[t, k] = k
            if node.subtreeDepth():
                made.feature[t, k], made.threshold[t, k] = node.split().featureIndex(), node.split().threshold()
                made.child[t, k] = used, used + 1
                queue += [(node.leftChild(), used), (node.rightChild(), used + 1)]
                used += 2
    return made


def main_text(page: str | None, trees: Trees) -> str:
    """The article of one page, one line per block; empty if there is none."""
    nodes = elements(read_page(page or ""))
    return kept_text(nodes, kept_elements(nodes, trees.chance(features(nodes))))


def extract_main_text(
    pages: DataFrame, trees: Trees, id_col: str = "page_id", html_col: str = "html", kept: tuple[str, ...] = ()
) -> DataFrame:
    """Main text of every page: ``id``, ``text`` and the page's own ``kept`` columns.

    White space within a block becomes one space, blocks are joined by line ends, and character references
    are decoded. A null or empty page, or one without an article, has an empty text. Every input row gives
    a row; an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), trees) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *batch.columns[2:]], names=["id", "text", *kept])

    source = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"), *kept)
    id_field, _, *others = source.schema.fields
    return source.mapInArrow(run, StructType([id_field, StructField("text", StringType()), *others]))
