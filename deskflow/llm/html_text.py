"""Main text of web pages.

The page becomes a tree. Each paragraph earns points for its length and its
commas and passes them to its ancestors, most to the nearest; links discount
them. The text is the container with the most points and what stands beside it, up
to the <article> or <main> around it, or else on the whole page. What is mostly
links there is left out, and so is an <article> with few points beside a long one.
Menus, notices, adverts, forms, comments and the like are left out before, by
their tag or by the words of their class, id and role, unless they wrap the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.workers import map_batches

# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
# Elements whose text is a block of its own.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose content is no text of the page.
NO_TEXT = {"button", "head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template",
           "textarea", "title"}
# What may stand in a head; anything else ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Elements for parts around the article.
AROUND_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
# Words in a class, id or role that mark parts around the article.
AROUND = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
          "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead",
          "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
          "popup", "promo", "promoted", "recommended", "related", "replies", "reply", "respond", "share", "sharing", "sidebar",
          "signup", "social", "sponsor", "sponsored", "subscribe", "teaser", "teasers", "toolbar"}
# Words that add nothing to such a name: "comments-area" is named as clearly as "comments".
FILLERS = {"area", "bar", "block", "body", "box", "container", "inner", "item", "items", "links", "list", "main",
           "post", "posts", "section", "site", "top", "widget", "widgets", "wrap", "wrapper"}
# Words that tell what an element has beside it or in it, as in "has-sidebar".
HAVING = {"has", "no", "with", "without"}
# How surely a name or tag marks a part around the article.
MAYBE, SURELY = 1, 2
WORD = re.compile(r"[a-z]+")
# What an opening tag ends if it is still open, up to the nearest list or table.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}


class Node:
    __slots__ = ("tag", "parent", "children", "around", "mark", "points", "prose", "unmarked")

    def __init__(self, tag: str, parent: Node | None, around: bool = False, mark: int = 0):
        self.tag, self.parent, self.around, self.mark = tag, parent, around, mark
        self.children: list[Node | str] = []
        self.points = 0.0
        # Points of all paragraphs inside, and of those outside marked elements inside.
        self.prose = self.unmarked = 0.0

    def ancestors(self) -> Iterator[Node]:
        """The elements around this one, innermost first."""
        node = self.parent
        while node:
            yield node
            node = node.parent


def name_mark(names: str) -> int:
    """How surely the class, id and role name a part around the article."""
    mark = 0
    for name in names.lower().split():
        words = set(WORD.findall(name))
        if words & HAVING:
            continue
        if words & AROUND or words >= {"widget", "area"}:
            mark = max(mark, SURELY if words <= AROUND | FILLERS else MAYBE)
    return mark


class TreeBuilder(HTMLParser):
    """The page as a tree of nodes and strings; unclosed tags end where HTML ends them.

    Open elements are also listed per tag, so no tag has to search through them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", None)
        self.nodes = [self.root]  # each after its parent
        self.path = [self.root]   # open elements, outermost first
        self.places: dict[str, list[int]] = defaultdict(list, html=[0])

    @property
    def open(self) -> Node:
        return self.path[-1]

    def _innermost(self, tags: set[str]) -> int:
        """Where the innermost open element of these tags is in the path, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _close(self, place: int) -> None:
        """End the element at ``place`` and all in it; the root stays open."""
        while len(self.path) > max(1, place):
            self.places[self.path.pop().tag].pop()

    def _end(self, tags: set[str], within: set[str]) -> None:
        place = self._innermost(tags)
        if place > self._innermost(within):
            self._close(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end({"head"}, NO_TEXT - {"head"} | {"body"})
        if tag in BLOCKS:
            self._end({"p"}, {"td", "th", "li", "blockquote", "div", "article", "section"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        mark = name_mark(named) if named and tag not in ("html", "body") else 0
        if tag in AROUND_TAGS or tag == "header" and not self._innermost({"article", "main"}):
            mark = SURELY
        elif tag == "form":
            mark = mark or MAYBE
        node = Node(tag, self.open, tag in NO_TEXT, mark)
        self.nodes.append(node)
        self.open.children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.path))
            self.path.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash, except for void elements

    def handle_endtag(self, tag: str) -> None:
        if place := self._innermost({tag}):
            self._close(place)

    def handle_data(self, data: str) -> None:
        if self.open.tag == "head" and not data.isspace():
            self._close(len(self.path) - 1)
        self.open.children.append(data)


def walk(node: Node) -> Iterator[tuple[Node, str | None]]:
    """Nodes and strings in page order, without the parts around the article.
    Each node comes again with None after its content."""
    stack: list[tuple[Node, Iterator]] = [(node, iter(node.children))]
    yield node, ""
    while stack:
        top, rest = stack[-1]
        for child in rest:
            if isinstance(child, str):
                yield top, child
            elif not child.around:
                yield child, ""
                stack.append((child, iter(child.children)))
                break
        else:
            stack.pop()
            yield top, None


def blocks(node: Node) -> Iterator[tuple[Node, str, int]]:
    """The blocks of text under ``node``: their element, text, and characters in links."""
    owner, parts, linked, links = node, [], 0, 0

    def done() -> Iterator[tuple[Node, str, int]]:
        text = " ".join("".join(parts).split())
        if text:
            yield owner, text, linked

    for at, text in walk(node):
        if at.tag in BLOCKS and not text:
            yield from done()
            owner, parts, linked = (at.parent or at) if text is None else at, [], 0
            if text is None and at is node:
                return
        elif at.tag == "a" and not text:
            links += 1 if text == "" else -1
        elif at.tag == "br":
            parts.append(" ")
        elif text:
            parts.append(text)
            linked += len(text) if links else 0
    yield from done()


def worth(text: str, linked: int) -> float:
    """The points of a paragraph."""
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, linked / len(text)))


def ancestors(nodes: list[Node]) -> set[Node]:
    """All elements that hold one of ``nodes``."""
    found: set[Node] = set()
    for node in nodes:
        while node.parent and node.parent not in found:
            node = node.parent
            found.add(node)
    return found


def leave_out(nodes: list[Node]) -> None:
    """Leave out the marked elements, except those that wrap the article.

    An element wraps it if it holds the longest <article> or <main>, or most of
    the page's prose. Comments or a consent form can be longer than the article:
    where the mark is sure, the element must hold most of the prose and also that
    <article>, a main heading, or several paragraphs while no other prose is left.
    """
    root = nodes[0]
    for owner, text, linked in blocks(root):
        if len(text) >= 25 and owner.tag not in HEADINGS:
            points = worth(text, linked)
            owner.prose += points
            owner.unmarked += points
    articles = []
    for node in reversed(nodes):
        if node.tag in ("article", "main") and not node.mark and node.prose:
            articles.append(node)
        if node.parent:
            node.parent.prose += node.prose
            node.parent.unmarked += 0 if node.mark else node.unmarked
    holds_article = ancestors([max(articles, key=lambda node: node.prose)] if articles else [])
    holds_heading = ancestors([node for node in nodes if node.tag == "h1"])
    outside = root.unmarked
    for node in nodes:
        if not node.mark:
            continue
        most = node.prose > root.prose / 2
        if node.mark == SURELY:
            wraps = most and (node in holds_article or node in holds_heading or not outside and node.prose >= 10)
        else:
            wraps = most or node in holds_article
        if wraps:
            outside += node.unmarked
        else:
            node.around = True


def article(root: Node) -> list[Node]:
    """The nodes that hold the main text, in page order."""
    scored: dict[int, Node] = {}
    for owner, text, linked in blocks(root):
        points = worth(text, linked)
        container, share = (owner if owner.tag in ("div", "section", "article", "main", "body", "html")
                            else owner.parent or owner), 1.0
        for depth in range(1, 5):
            container.points += points * share
            scored[id(container)] = container
            if container.parent is None:
                break
            container, share = container.parent, 1 / (2 * depth)
    if not scored:
        return []
    node = max(scored.values(), key=lambda node: node.points)
    around = [node, *node.ancestors()]
    top = next((n for tag in ("article", "main") for n in reversed(around) if n.tag == tag), root)
    # Introductions and chapters may stand in elements of their own, at any level.
    while node is not top:
        leave_out_beside(node)
        node = node.parent
    if top.tag != "article":
        return [top]
    leave_out_beside(top)
    return [n for n in top.parent.children if isinstance(n, Node) and n.tag == "article" and not n.around]


def leave_out_beside(node: Node) -> None:
    """Leave out lists of links next to ``node``, and an <article> with less than a
    fifth of its points, such as a teaser."""
    for beside in node.parent.children:
        if isinstance(beside, Node) and beside is not node and not beside.around:
            beside.around = _is_link_list(beside) or beside.tag == "article" and beside.prose < node.prose / 5


def _is_link_list(node: Node) -> bool:
    """Whether most of a block's text is in links; a heading or a paragraph may be one link."""
    if node.tag not in BLOCKS or node.tag in HEADINGS or node.tag == "p":
        return False
    found = list(blocks(node))
    return 2 * sum(linked for _, _, linked in found) > sum(len(text) for _, text, _ in found)


def main_text(html: str) -> str:
    """The article's blocks, one per line; empty if the page has no text."""
    tree = TreeBuilder()
    tree.feed(html)
    tree.close()
    leave_out(tree.nodes)
    return "\n".join(text for node in article(tree.root) for _, text, _ in blocks(node))


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The main text of every page: (id, text), one row per input row.

    White space inside a block becomes one space and character references are
    decoded. A null or empty page, and one without text outside menus and the
    like, has an empty text. Broken markup is read as browsers read it: open tags
    end with their container and a page may stop anywhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=[id_col, "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    read = pages.select(F.col(id_col), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return map_batches(read, run, f"`{id_col}` {kind}, text string")
