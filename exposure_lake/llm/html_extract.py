"""Extract the main text of web pages by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, fewer the further away they are. Points shrink with the
share of an element's text that is links. The element with the best score is the
article; neighbours that score well or read like paragraphs of it are added.
Menus, forms, adverts, comments and the like are left out wherever they stand; of
a form that holds the article only the controls are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3
 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
SKIPPED = frozenset("""aside audio button canvas datalist dialog embed footer head iframe input menu nav noscript object
 option script select style svg template textarea title video""".split())
#: Elements that can stand in a head; any other ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that a new one of the same kind ends, and the elements that keep them open.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
#: Words in class, id and role that mark what isn't part of an article, and what is.
BOILERPLATE = frozenset("""ad ads advert adverts advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments complementary consent
 contentinfo cookie cookies copyright disqus feedback footer footnav gdpr login masthead menu modal nav navbar navigation newsletter notice notices
 notification outbrain pagination pager paywall popup privacy promo promoted promotion recommended related replies reply respond search share sharing shoutbox
 sidebar signup social sponsor sponsored subscribe taboola tags toolbar topbar widget widgets""".split())
#: Those among them that also hold beside a word such as "article" or "main", as in "article-comments".
NEVER_CONTENT = frozenset("comment comments disqus menu nav navbar navigation replies".split())
CONTENT = frozenset("article body content entry main post story text".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """An element with its children, which are texts and elements in page order."""

    __slots__ = ("tag", "children", "parent", "skipped", "score", "length", "link_length", "bonus")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, bonus: float = 0.0):
        self.tag, self.parent, self.skipped, self.bonus = tag, parent, skipped, bonus
        self.children: list[Node | str] = []
        self.score, self.length, self.link_length = 0.0, 0, 0


def _marks(tag: str, attrs: list[tuple[str, str | None]], parent: Node) -> tuple[bool, float]:
    """Whether an element is left out, and the points that its names are worth."""
    if tag in SKIPPED:
        return True, 0.0
    names = set()
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            names |= {x.lower() for x in _NAME.findall(value)}
        elif key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and value and "display:none" in value.replace(" ", "").lower():
            return True, 0.0
    if tag in ("label", "legend"):
        while parent and parent.tag != "form":
            parent = parent.parent
        return parent is not None, 0.0
    if tag == "header":
        while parent and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None, 0.0
    if names & BOILERPLATE and tag not in ("html", "body", "article", "main") and (names & NEVER_CONTENT or not names & {"article", "content", "main"}):
        return True, 0.0
    return False, 25.0 * (tag in ("article", "main") or bool(names & CONTENT))


class _Tree(HTMLParser):
    """Builds the tree, ending elements whose end tags are missing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)
        self.forms: list[Node] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if tag == "body" or self.open.tag == "head" and tag not in IN_HEAD:
            self._end("head", ("html",))
        if tag in BLOCKS:
            self._end("p", BLOCKS)
        if tag in SIBLINGS:
            for other in ("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,):
                self._end(other, SIBLINGS[tag])
        node = Node(tag, self.open, *_marks(tag, attrs, self.open))
        self.open.children.append(node)
        if tag == "form" and not node.skipped:
            self.forms.append(node)
        if tag not in VOID:
            self.open = node

    def _end(self, tag: str, borders) -> None:
        """Close the nearest open ``tag`` unless one of ``borders`` lies between."""
        node = self.open
        while node.parent and node.tag != tag and node.tag not in borders:
            node = node.parent
        if node.parent and node.tag == tag:
            self.open = node.parent

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end(tag, BLOCKS - {tag} if tag in INLINE else ("html",))

    def handle_data(self, data: str) -> None:
        if self.open.tag == "head" and data.strip():
            self._end("head", ("html",))
        self.open.children.append(data)


def _walk(node: Node) -> Iterator[tuple[Node, bool]]:
    """Each kept element twice, before and after its children, without recursion."""
    stack = [(node, False)]
    while stack:
        node, done = stack.pop()
        yield node, done
        if not done:
            stack.append((node, True))
            stack += [(c, False) for c in reversed(node.children) if isinstance(c, Node) and not c.skipped]


def _leave_out_forms(root: Node, forms: list[Node]) -> None:
    """Skip all forms but one that holds more than half of the page's text outside links."""
    sizes: dict[Node, int] = {}
    for node, done in _walk(root):
        if done:
            sizes[node] = 0 if node.tag == "a" else sum(len(c.strip()) if isinstance(c, str) else sizes.get(c, 0) for c in node.children)
    for form in forms:
        form.skipped = 2 * sizes.get(form, 0) <= sizes[root]


def _measure(root: Node) -> list[Node]:
    """Count texts and links, then let paragraphs pass points upwards."""
    containers = []
    for node, done in _walk(root):
        if not done:
            continue
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        inner = [c for c in node.children if isinstance(c, Node) and not c.skipped]
        node.length = own + sum(c.length for c in inner)
        node.link_length = node.length if node.tag == "a" else sum(c.link_length for c in inner)
        text = [c for c in node.children if isinstance(c, str)] + [t for c in inner if c.tag in INLINE for t in c.children if isinstance(t, str)]
        size = sum(len(t.strip()) for t in text)
        if node.tag in BLOCKS:
            containers.append(node)
            if size >= 25:
                points = 1 + sum(t.count(",") for t in text) + min(size / 100, 3)
                above, share = (node.parent if node.tag in ("p", "pre", "blockquote", "td") else node), 1.0
                while above and share > 0.1:
                    above.score += points * share
                    above, share = above.parent, share / 2
    for node in containers:
        node.score = (node.score + node.bonus) * (1 - node.link_length / max(1, node.length)) if node.length else 0.0
    return containers


def _blocks(node: Node) -> list[str]:
    """The texts of the blocks below an element, in page order."""
    out, line = [], []

    def end() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            out.append(text)

    stack: list = [node]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        elif not item.skipped:
            block = item.tag in BLOCKS
            if block:
                end()
                stack.append(None)
            stack += reversed(item.children)
    end()
    return out


def main_text(html: str | None) -> str:
    """The article of one page, its blocks two line breaks apart; empty if there is none."""
    html = html or ""
    comment = html.rfind("<!--")
    if comment >= 0 and "-->" not in html[comment:]:  # without an end it would swallow the rest or show its tags
        html = html[:comment] + html[comment + 4:]
    tree = _Tree()
    tree.feed(html)
    tree.close()
    if tree.forms:
        _leave_out_forms(tree.root, tree.forms)
    containers = _measure(tree.root)
    best = max(containers, key=lambda n: n.score, default=tree.root)
    if not best.score:
        best = tree.root
    if best.parent is None or best.tag in ("article", "main", "body"):
        return "\n\n".join(_blocks(best))
    texts = []
    for node in best.parent.children:
        if isinstance(node, str) or node.skipped:
            continue
        links = node.link_length / max(1, node.length)
        heading = node.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        if node is best or node.tag in BLOCKS and (node.score >= max(10, 0.2 * best.score) or (node.tag == "p" or heading) and links < 0.25):
            texts += _blocks(node)
    return "\n\n".join(texts)


def extract(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page; returns ``(page_id, url, text)``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    The whole page is read. Character references are decoded, white space inside
    a block is one space, and blocks are two line breaks apart. A null or blank
    page, or one without an article, has an empty text.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string")
