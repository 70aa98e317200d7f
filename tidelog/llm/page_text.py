"""Main text of web pages by a style tree for each site.

The pages of a host are merged into one tree: elements that stand at the same
place, with the same tag and class, become one node. A node whose elements all
say the same, or are all built the same, is part of the site's frame; one that
says something new on every page carries content. This importance, an entropy
over the pages, is added up from the leaves, and branches of low importance
are cut from each page. What HTML itself declares (navigation, forms, the main
article) is taken at its word: inside a declared article only whole containers
are cut, never a heading, paragraph or list item that recurs on many pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tidelog.session import materialize, ship_package

#: A node is weighed as if this many more pages had it, each with new content,
#: so that what a few pages share isn't taken for the site's frame at once.
PRIOR_PAGES = 2
#: Nodes of less importance are cut.
LEAST_IMPORTANCE = 0.2
#: Weight of a node's own style against that of what stands below it.
DECAY = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|noscript|template|svg|iframe|select|title)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that are never part of an article.
FRAME_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
#: Words in a class or role that name such parts, and ids that do as a whole.
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion", "recommended", "related",
    "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
#: Elements that hold the page's article.
MAIN_TAGS = {"article", "main"}
#: Elements of an article that can hold parts of the site's frame.
CONTAINER_TAGS = {"div", "section"}
#: The same, by their names: an article's headings and paragraphs belong to it whatever they are called.
NAMED_TAGS = {*CONTAINER_TAGS, "ul", "ol", "table"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements inside a line: they don't separate text.
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements without content.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end an open one of the same set.
SIBLING_TAGS = ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})


class Node:
    """An element that separates text, with its place in the site's tree."""

    __slots__ = ("tag", "path", "frame", "main", "children", "texts")

    def __init__(self, tag: str, style: str, hint: bool, parent: Node | None):
        self.tag = tag
        self.path = xxhash.xxh64_intdigest(f"{tag}.{style}", parent.path if parent else 0) >> 1
        self.main = tag in MAIN_TAGS or bool(parent and parent.main)
        self.frame = (
            bool(parent and parent.frame)
            or tag in FRAME_TAGS
            or (tag == "header" and not self.main)
            or (hint and tag not in HEADING_TAGS and (tag in NAMED_TAGS or not self.main))
        )
        self.children: list[Node] = []
        self.texts: list[tuple[int, str]] = []


def _names(attributes: str) -> tuple[str, bool]:
    """Class and role of an element, and whether its names hint at the site's
    frame. An id is often made from a heading, so it counts only as a whole."""
    style, hint = [], False
    for name, *values in _NAMES.findall(attributes) if "=" in attributes else ():
        value = next(filter(None, values), "").lower()
        if name.lower() == "id":
            hint |= value in FRAME_WORDS
        else:
            style.append(value)
            hint |= not FRAME_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", value))
    return " ".join(style), hint


def parse(html: str) -> list[Node]:
    """The page's elements in the order in which they start, the root first.
    Each has its own stretches of text with their places in the page."""
    root = Node("html", "", False, None)
    nodes, stack, at, place = [root], [root], 0, 0
    opened: Counter = Counter()
    pending: list[str] = []

    def close_text() -> None:
        nonlocal place
        text = " ".join(unescape("".join(pending)).split())
        if text:
            stack[-1].texts.append((place, text))
            place += 1
        pending.clear()

    def close() -> str:
        tag = stack.pop().tag
        opened[tag] -= 1
        return tag

    for token in _TOKEN.finditer(html):
        pending.append(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        style, hint = _names(token["attributes"])
        if tag in INLINE_TAGS and not opened[tag] and (not hint or stack[-1].main or tag in VOID_TAGS):
            continue
        close_text()
        if tag in VOID_TAGS:
            continue
        if token["end"]:
            if opened[tag]:
                while close() != tag:
                    pass
            continue
        for tags in SIBLING_TAGS:
            if tag in tags and stack[-1].tag in tags:
                close()
        node = Node(tag, style, hint, stack[-1])
        stack[-1].children.append(node)
        nodes.append(node)
        if not token["attributes"].endswith("/"):
            stack.append(node)
            opened[tag] += 1
    pending.append(html[at:])
    close_text()
    return nodes


def _style(node: Node) -> int:
    """How an element is built: its kinds of children, in order."""
    kinds = [k for i, k in enumerate(c.path for c in node.children) if not i or k != node.children[i - 1].path]
    return xxhash.xxh64_intdigest(repr(kinds)) >> 1


def _list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page how often each node has each text and each build, and a
    digest of that, which is the same for copies of a page."""
    entry = pa.struct([("node", pa.int64()), ("kind", pa.string()), ("value", pa.int64()), ("n", pa.int64())])
    for batch in batches:
        found: dict[tuple[str, int], list] = {}
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            seen: Counter = Counter()
            for node in parse(html or ""):
                if node.frame:
                    continue
                seen[node.path, "build", _style(node)] += 1
                if node.texts:
                    text = xxhash.xxh64_intdigest(" ".join(t for _, t in node.texts)) >> 1
                    seen[node.path, "text", text] += 1
            entries = [(*key, n) for key, n in seen.items()]
            found[host, xxhash.xxh64_intdigest(repr(entries)) >> 1] = entries
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([host for host, _ in found], pa.string()),
                pa.array([page for _, page in found], pa.int64()),
                pa.array([[dict(zip(("node", "kind", "value", "n"), e, strict=True)) for e in x] for x in found.values()], pa.list_(entry)),
            ],
            ["host", "page", "nodes"],
        )


def node_importance(pages: DataFrame) -> DataFrame:
    """For each host and node of its style tree that occurs twice or more the
    entropy of its texts and of its builds, each from 0 (always the same) to 1
    (never the same), with ``PRIOR_PAGES`` more of new content. Copies of a
    page count once. ``pages`` has host and html."""
    listed = pages.select("host", "html").mapInArrow(
        _list_nodes, "host string, page bigint, nodes array<struct<node bigint, kind string, value bigint, n bigint>>"
    )
    counted = listed.groupBy("host", "page").agg(F.first("nodes").alias("nodes")).select("host", F.inline("nodes"))
    values = counted.groupBy("host", "node", "kind", "value").agg(F.sum("n").alias("n"))
    by_kind = values.groupBy("host", "node", "kind").agg(
        F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("repeated")
    )
    entropy = 1 - F.col("repeated") / F.log("total") / (F.col("total") + PRIOR_PAGES)
    return (
        by_kind.where("total > 1")
        .groupBy("host", "node")
        .agg(
            F.max(F.when(F.col("kind") == "text", entropy)).alias("text"),
            F.max(F.when(F.col("kind") == "build", entropy)).alias("build"),
        )
    )


def _without_containers(article: list[Node], score: dict[int, float]) -> list[Node]:
    """The elements of an article, without containers of low importance and
    all they hold. One that only holds headings belongs to what follows it."""
    prose: set[int] = set()
    for node in reversed(article):
        if (node.texts and node.tag not in HEADING_TAGS) or any(id(c) in prose for c in node.children):
            prose.add(id(node))
    cut: set[int] = set()
    for node in article:
        if id(node) in cut or (
            node.tag in CONTAINER_TAGS and id(node) in prose and score[id(node)] < LEAST_IMPORTANCE
        ):
            cut.update([id(node), *map(id, node.children)])
    return [n for n in article if id(n) not in cut]


def main_text(html: str, importance: dict[int, tuple[float | None, float | None]]) -> str:
    """Text of the branches of a page that matter. An article that would lose
    everything, as on a site that repeats one page, is kept."""
    nodes = parse(html)
    score: dict[int, float] = {}
    for node in reversed(nodes):
        text, build = importance.get(node.path, (None, None))
        own = [1.0 if text is None else text] if node.texts else []
        below = [score[id(c)] for c in node.children if not c.frame]
        if below:
            weight = DECAY ** len(below)
            # unlike children are a sign of content, like ones leave it to what they hold
            own.append(max(below) if build is None else max((1 - weight) * build + weight * max(below), max(below)))
        score[id(node)] = max(own, default=0.0)
    if any(n.main and not n.frame and (n.texts or n.children) for n in nodes):
        candidates = [n for n in nodes if not n.frame and n.main]
        chosen = _without_containers(candidates, score)
    else:
        candidates = [n for n in nodes if not n.frame]
        chosen = [n for n in candidates if score[id(n)] >= LEAST_IMPORTANCE]
    texts = sorted(t for n in chosen for t in n.texts) or sorted(t for n in candidates for t in n.texts)
    return " ".join(t for _, t in texts)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, nodes in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            texts.append(main_text(html or "", {n["node"]: (n["text"], n["build"]) for n in nodes or ()}))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row of ``pages`` (page_id, url,
    html), white space in it reduced to single spaces. Pages without a host
    are judged by themselves; a null page has an empty text."""
    ship_package(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host"))
    low = materialize(
        node_importance(hosted.where("host <> ''")).where(
            (F.coalesce("text", F.lit(1.0)) < 1) | (F.coalesce("build", F.lit(1.0)) < 1)
        )
    )
    trees = low.groupBy("host").agg(F.collect_list(F.struct("node", "text", "build")).alias("nodes"))
    page_type = pages.schema["page_id"].dataType.simpleString()
    return (
        hosted.join(trees, "host", "left")
        .select("page_id", "url", "html", "nodes")
        .mapInArrow(_extract, f"page_id {page_type}, url string, text string")
    )
