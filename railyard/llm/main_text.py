"""Main text of web pages, by scoring the tree of elements.

Each paragraph gives points for its length and commas to its ancestors, half as
many per level.  A container's points are discounted by the share of its text
that lies in links.  The best container is kept, together with all around it
that belongs to the same article: whatever isn't furniture or mostly links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from railyard.llm.staging import table

#: Elements whose content is never text of the page, and those that never hold the article.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "html", "li", "main",
          "nav", "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
CONTAINERS = {"article", "body", "div", "main", "section", "td", "blockquote", "html"}
#: Words in class or id that mark furniture around an article.
FURNITURE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|"
                       r"menu|nav\w*|newsletter|notice|popup|promo|related|replies|share|sidebar|social|sponsor\w*|"
                       r"subscribe|widget)(?:$|[\s_-])", re.I)
#: Those for readers' talk, which is prose as the article is.
TALK = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
#: Names that tell what a page has, not what the element is.
STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)-\S+|\S+-(?:open|closed|enabled|disabled))(?!\S)", re.I)
#: Share of its points that an element with such a name counts for.
NAMED = 0.25
#: Share of text in links from which an element beside the article is no part of it.
LINKED = 0.5
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = {"p", "pre", "li", "td", "blockquote"}
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SPACE = re.compile(r"\s+")


class Node:
    """An element with its children: elements and strings, in page order."""

    __slots__ = ("name", "parent", "children", "aside", "names", "score", "chars", "linked")

    def __init__(self, name: str, parent: Node | None, aside: bool = False, names: str = ""):
        self.name, self.parent, self.aside, self.names = name, parent, aside, names
        self.children: list[Node | str] = []
        self.score, self.chars, self.linked = 0.0, 0, 0

    def density(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def points(self) -> float:
        """Points of the element as a paragraph."""
        commas = sum(c.count(",") for c in self.children if isinstance(c, str) and not c.isspace())
        return (1 + commas + min(self.chars / 100, 3)) * (1 - self.density())


def furniture_names(name: str, named: str) -> str:
    """Class, id and role of an element if they hint at furniture, else nothing."""
    named = STATES.sub("", named)
    if name in HEADINGS or not FURNITURE.search(named):
        return ""
    # Sections are named after their topic, such as related-work.
    return named if name != "section" or any(FURNITURE.fullmatch(word) for word in named.split()) else ""


def parse(page: str) -> Node:
    """Build the tree of a page; open ends and stray end tags are tolerated."""
    root = here = Node("html", None)
    at = 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        here.children.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            open_node = here
            while open_node.parent and open_node.name != name:
                open_node = open_node.parent
            here = open_node.parent or here
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|$)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in VOID:
            here.children.append(" ")
        elif name not in ("html", "body"):
            if name in BLOCKS:
                # A new block ends an open paragraph, with whatever inline elements are open in it.
                inner = here
                while inner.parent and inner.name not in BLOCKS:
                    inner = inner.parent
                here = inner.parent if inner.name == "p" and inner.parent else (here if inner is here else inner)
                if name in ("li", "dd", "dt", "td", "th", "tr") and here.name == name and here.parent:
                    here = here.parent
            named = " ".join("".join(m) for m in NAMES.findall(tag[3])) if tag[3] else ""
            node = Node(name, here, name in ASIDE, named and furniture_names(name, named))
            here.children.append(node)
            if not tag[3].endswith("/"):
                here = node
    return root


def nodes(root: Node) -> list[Node]:
    """All elements outside furniture, parents first."""
    found, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        found.append(node)
        open_nodes += [c for c in reversed(node.children) if isinstance(c, Node) and not c.aside]
    return found


def blocks(root: Node) -> list[str]:
    """Text of each block in page order, white space made one space, without furniture."""
    found, text = [], []

    def close() -> None:
        line = SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if line:
            found.append(line)

    todo: list[Node | str | None] = [root]
    while todo:
        item = todo.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            text.append(item)
        elif not item.aside or item is root:
            edge = [None] if item.name in BLOCKS else []
            if edge:
                close()
            todo += edge + item.children[::-1]
    close()
    return found


def weigh(tree: list[Node]) -> None:
    """Count the characters of each element, and those in links."""
    for node in tree:
        node.chars = node.linked = 0
    for node in reversed(tree):
        node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.name == "a":
            node.linked = node.chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked


def without_furniture(root: Node) -> list[Node]:
    """All elements, weighed, after those named as furniture are set aside.

    A name counts against an element's paragraphs.  One that holds most of the
    page's paragraphs stays, and so does one with several full paragraphs.
    Readers' talk stays only if the page has no other paragraph.
    """
    tree = nodes(root)
    weigh(tree)
    if not any(node.names for node in tree):
        return tree
    held = dict.fromkeys(tree, 0.0)
    for node in reversed(tree):
        if node.name in PROSE and node.chars:
            held[node] += node.points()
        if node.parent:
            held[node.parent] += held[node]
    for node in tree:
        if node.names:
            rest = held[root] - held[node]
            if TALK.search(node.names):
                node.aside = rest > 0.01 or not held[node]
            else:
                node.aside = held[node] <= rest and NAMED * held[node] < 2 or not held[node]
            if held[node] > rest:
                node.names = ""
    tree = nodes(root)
    weigh(tree)
    return tree


def whole_article(best: Node) -> Node:
    """The element that holds all of the article of which ``best`` is the best part.

    Goes up while there is more text beside the part, and sets aside what is
    mostly links there.  Right under the body, text counts only if it is marked up
    as a paragraph, heading, list or table.
    """
    article = part = best
    while part.parent:
        beside = [c for c in part.parent.children if c is not part]
        part = part.parent
        more = [c for c in beside if isinstance(c, Node) and not c.aside and c.chars]
        for node in more:
            node.aside = node.density() >= LINKED
        more = [node for node in more if not node.aside]
        loose = more or any(isinstance(c, str) and c.strip() for c in beside)
        if any(holds_prose(node) for node in more) or loose and part.parent:
            article = part
    return article


def holds_prose(node: Node) -> bool:
    """Whether there is a paragraph, heading, list or table in the element."""
    return any(n.name in PROSE | HEADINGS and n.chars and n.density() < LINKED for n in nodes(node))


def main_text(page: str | None) -> str:
    """Main text of one page: its blocks joined by line feeds, empty if there is none."""
    if not page:
        return ""
    tree = without_furniture(parse(page))
    for node in tree:
        strings = [c for c in node.children if isinstance(c, str) and not c.isspace()]
        if node.name in ("p", "pre", "h1", "h2", "h3", "li", "td", "blockquote") or strings and node.name in CONTAINERS:
            points = node.points()
            holder = node if node.name in CONTAINERS else node.parent
            while holder and points > 0.01:
                if holder.name in CONTAINERS:
                    holder.score += points
                    points /= 2
                holder = holder.parent
    holders = [n for n in tree if n.name in CONTAINERS and n.chars]
    if not holders:
        return "\n".join(blocks(tree[0]))
    best = max(holders, key=lambda n: n.score * (1 - n.density()) * (NAMED if n.names else 1))
    return "\n".join(blocks(whole_article(best)))


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id",), html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Returns the columns named in ``keep`` and ``text``, one row per input row.
    Null, empty and text-free pages give an empty text; truncated pages are
    read as far as they go; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*keep, "text"])

    rows = pages.select(F.col(html_col).alias("html"), *keep)
    return rows.mapInArrow(extract, StructType([*rows.schema.fields[1:], StructField("text", StringType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its address and length in characters."""
    found = extract_main_text(table(spark, root, "pages"), ("page_id", "url"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
