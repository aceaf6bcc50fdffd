"""The main text of web pages, by scoring the page's tree.

Each paragraph gives points for its length and its commas to its parent and,
halved, to its grandparent. A container's points are then discounted by its
link density, the share of its text that stands in links. The container with
the most points shows where the article is. All of the article element around
it is kept; on a page without one, all text but lists of links.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose content is never text of the article.
SKIPPED = frozenset(
    "script style noscript template svg iframe object canvas audio video nav header footer aside button select textarea menu dialog head".split()
)
# Elements whose content is raw: markup inside it doesn't count.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr"
    " html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPHS = frozenset("p pre td blockquote li dd".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A class, id or role marks what surrounds an article, unless the article is inside, if it has one of
# these words and no others than these and those below: "share-buttons" does, "share-price" doesn't.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer header"
    " masthead menu nav navbar navigation newsletter notice pager pagination popup promo promotion related replies respond share sharing sidebar social sponsor sponsored"
    " subscribe widget".split()
)
BESIDE = frozenset(
    "area articles bar block body bottom box button buttons container content footer form global has icons inner left links list main menu message outer page panel policy"
    " posts primary right secondary section signup site slot thread top unit wrap wrapper".split()
)
# Names of elements that hold other people's or other pages' texts, however long these are.
OTHERS = re.compile(r"(?:comments?|disqus|replies|respond|related)(?:[_-](?:area|articles|body|content|list|posts|section|thread))?")
# Possessive throughout, so that no text is read twice. A quote that is never closed is part of an unquoted value.
_VALUE = r"""\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))"""
_ATTRIBUTE = re.compile(rf"[\s/]*+([^\s/>][^\s/>=]*+)(?:{_VALUE})?+")
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:{_VALUE})?+)*+)(>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
_UNSHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def attributes(written: str) -> dict[str, str]:
    """The attributes of a start tag by lower-case name; the first of equal names counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def is_around(name: str) -> bool:
    """Whether a class, id or role names what surrounds an article."""
    words = set(re.split("[_-]+", name)) - {""}
    return not words.isdisjoint(AROUND) and words <= AROUND | BESIDE


@dataclass(eq=False)
class Node:
    """An element; `parts` holds its texts and elements in page order."""

    name: str
    parent: Node | None = None
    block: Node | None = None
    skipped: bool = False
    around: bool = False
    others: bool = False
    parts: list[str | Node] = field(default_factory=list)
    points: float = 0.0
    length: int = 0
    linked: int = 0
    commas: int = 0
    unlinked: int = 0

    def density(self) -> float:
        return self.linked / self.length if self.length else 0.0


def parse(page: str) -> list[Node]:
    """All elements of a page, each after its parent; the first is a root without a name.

    Takes time in proportion to the page, however broken its markup is. A tag
    that the page's end cuts off is left out.
    """
    root = Node("")
    root.block = root
    nodes, here, at = [root], root, 0
    unclosed: dict[str, list[Node]] = defaultdict(list)

    def close(node: Node) -> Node:
        """Close an element and all that is open inside it."""
        last = here
        while last is not node.parent:
            unclosed[last.name].pop()
            last = last.parent
        return last

    while True:
        token = _TOKEN.search(page, at)
        if text := page[at : token.start() if token else len(page)]:
            here.parts.append(html.unescape(text))
        if not token:
            return nodes
        at = token.end()
        if not token[2] or not token[7]:
            continue
        name = token[2].lower()
        if token[1]:
            if unclosed[name]:
                here = close(unclosed[name][-1])
            continue
        # A new paragraph, item or cell ends an open one of its kind.
        if name in BLOCKS and name != "br":
            block = here.block
            if block.name == "p" or name == block.name and name in ("li", "td", "th", "tr", "dd", "dt"):
                here = close(block)
        node = Node(name, here, None, here.skipped or name in SKIPPED, name == "form", here.others)
        node.block = node if name in BLOCKS else here.block
        if token[3]:
            found = attributes(token[3])
            node.skipped = node.skipped or "hidden" in found or bool(_UNSHOWN.search(found.get("style", "")))
            if name not in HEADINGS and name not in ("html", "body"):
                names = " ".join(found.get(key, "") for key in ("class", "id", "role")).lower().split()
                node.around = node.around or name not in ("article", "main") and any(map(is_around, names))
                node.others = node.others or any(map(OTHERS.fullmatch, names))
        here.parts.append(node)
        nodes.append(node)
        if name in RAW:
            end = re.compile(rf"</{name}(?:[\s/][^>]*+)?>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            unclosed[name].append(node)
            here = node


def skip_surroundings(nodes: list[Node]) -> None:
    """Skip forms and elements marked as surroundings, but not those around the article.

    These are the ones around the longest article or main element, and inside
    it, or on a page without one, those with more than half of the text.
    """
    if not any(node.around for node in nodes):
        return
    for node in reversed(nodes):
        if node.skipped or node.name == "a":
            node.unlinked = 0
            continue
        node.unlinked += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.parent and node.others == node.parent.others:
            node.parent.unlinked += node.unlinked
    # Comments may be article elements too.
    articles = [n for n in nodes if n.unlinked and (n.name == "main" or n.name == "article" and not (n.others and nodes[0].unlinked))]
    article = max(articles, key=lambda node: (not node.others, node.unlinked), default=nodes[0])
    node = article
    while node := node.parent:
        node.around = False
    inside = {article}
    for node in nodes[1:]:
        if node.parent in inside:
            inside.add(node)
            if node.others == article.others and 2 * node.unlinked > article.unlinked:
                node.around = False
        node.skipped = node.skipped or node.around or node.parent.skipped


def best_container(nodes: list[Node]) -> Node:
    """Measure and score all elements; the one with the most points."""
    for node in reversed(nodes):
        own = [re.sub(r"\s+", " ", part).strip() for part in node.parts if isinstance(part, str)]
        node.length += sum(map(len, own))
        node.commas += sum(map(str.count, own, "," * len(own)))
        if node.name == "a":
            node.linked = node.length
        if node.parent and not node.skipped:
            node.parent.length += node.length
            node.parent.linked += node.linked
            node.parent.commas += node.commas
    for node in nodes:
        if node.name in PARAGRAPHS and not node.skipped and node.parent and node.length:
            points = 1 + node.commas + node.length / 100
            holder = node.parent.block
            holder.points += points
            if holder.parent:
                holder.parent.points += points / 2
    return max(nodes, key=lambda node: (not node.skipped) * node.points * (1 - node.density()))


def _is_link_list(run: list[str | Node]) -> bool:
    """Whether more than half of the text stands in links. A linked main heading is still a heading."""
    elements = [part for part in run if isinstance(part, Node) and not part.skipped]
    length = sum(e.length for e in elements) + sum(len(part.strip()) for part in run if isinstance(part, str))
    return 2 * sum(e.linked for e in elements if e.name != "h1") > length


def whole_article(best: Node) -> Node:
    """The element that holds all of the article around its best container.

    That is the outermost article element around it, or else the main element.
    Without either it is the page, from which the lists of links beside the
    container and beside its ancestors are taken out.
    """
    line = [best]
    while line[-1].parent:
        line.append(line[-1].parent)
    for name in ("article", "main"):
        if around := [node for node in line if node.name == name]:
            return around[-1]
    for node, parent in zip(line, line[1:], strict=False):
        # Texts and inline elements in a row are judged as one.
        runs = [list(run) for _, run in groupby(parent.parts, lambda part: part if isinstance(part, Node) and part.name in BLOCKS else None)]
        parent.parts = [part for run in runs if node in run or not _is_link_list(run) for part in run]
    return line[-1]


def _blocks(top: Node) -> Iterator[str]:
    """The texts of the blocks in page order, white space reduced to single spaces."""
    held: list[str] = []
    stack: list[str | Node | None] = [top]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            held.append(part)
            continue
        if part is None or part.name in BLOCKS:
            yield " ".join("".join(held).split())
            held = []
        if part and not part.skipped:
            if part.name in BLOCKS:
                stack.append(None)
            stack.extend(reversed(part.parts))
    yield " ".join("".join(held).split())


def extract_main_text(page: str | None) -> str:
    """The article of one page; empty if the page is null or has no text outside what surrounds an article."""
    if not page:
        return ""
    nodes = parse(page)
    skip_surroundings(nodes)
    best = best_container(nodes)
    top = whole_article(best) if best.points > 0 else nodes[0]
    return " ".join(filter(None, _blocks(top)))


def add_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """`pages` with the main text of each page; a column named like `text_column` is replaced.

    A null or empty page has an empty text.
    """

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for page in batches:
            yield page.map(extract_main_text).astype(object)

    return pages.withColumn(text_column, extracted(F.col(html_column)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = add_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
