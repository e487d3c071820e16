"""Parse HTML into a tree of element and text nodes, with browser-style error recovery."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements start a new line. Containers can wrap arbitrary content, while the other blocks
# make up body text. All remaining elements are treated as inline formatting.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section"
    " td".split()
)
BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre"
    " summary table tbody tfoot th thead tr ul".split()
).union(HEADING_TAGS, CONTAINER_TAGS)

# Elements with no end tag, and elements whose content is excluded from the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_IGNORED_TAGS = frozenset("body head html link meta".split())

# Elements implicitly closed by each start tag. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False, slots=True)
class Node:
    """An HTML element or, if ``tag`` is empty, a text node with its output ``line`` number.

    Nodes are indexed in document order, so a subtree spans ``first`` to ``last`` inclusive. Counts
    include all descendants. Whitespace is collapsed and trimmed before counting characters.
    """

    tag: str
    parent: "Node | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    line: int = 0
    first: int = 0
    last: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0

    def holds(self, other: "Node") -> bool:
        """Return whether ``other`` is this node or one of its descendants."""
        return self.first <= other.first <= self.last

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def parse(html: str) -> list[Node]:
    """Parse HTML and return the visible nodes in document order, starting with the body."""
    parser = _PageParser()
    # Browsers treat marked sections as comments, but some Python versions reject them.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    for node in reversed(parser.nodes[1:]):
        parent = node.parent
        parent.last = max(parent.last, node.last)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.links += node.links + (node.tag == "a")
    return parser.nodes


class _PageParser(HTMLParser):
    """Tree builder that automatically closes unclosed elements."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body")]
        # Stack of open elements: (tag, node or None if ignored, enclosing block tag).
        self._open: list[tuple[str, Node | None, str]] = [
            ("body", self.nodes[0], "body")
        ]
        self._n_open: Counter[str] = Counter()
        self._line = self._n_links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in BLOCK_TAGS:
            while (block := self._open[-1][2]) == "p" or block in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(block)
        _, parent, block = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        node = None
        if parent and not _is_ignored_element(tag, attributes):
            # Named anchors without an href do not count as links.
            is_named_anchor = "href" not in attributes and attributes.keys() & {
                "id",
                "name",
            }
            node = self._add(
                Node(
                    "span" if tag == "a" and is_named_anchor else tag,
                    parent,
                    attributes,
                )
            )
            self._line += tag in BLOCK_TAGS or tag in ("br", "hr")
            self._n_links += node.tag == "a"
        if tag not in _VOID_TAGS:
            self._open.append(
                (
                    tag,
                    node,
                    tag if tag in BLOCK_TAGS or tag in _NON_CONTENT_TAGS else block,
                )
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, node, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            if node:
                self._line += closed_tag in BLOCK_TAGS
                self._n_links -= node.tag == "a"

    def handle_data(self, data: str) -> None:
        if parent := self._open[-1][1]:
            chars = len(" ".join(data.split()))
            node = self._add(Node("", parent, text=data, line=self._line, chars=chars))
            node.link_chars = chars if self._n_links else 0

    def _add(self, node: Node) -> Node:
        node.first = node.last = len(self.nodes)
        node.parent.children.append(node)
        self.nodes.append(node)
        return node


def _is_ignored_element(tag: str, attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", ""))
    return tag in _NON_CONTENT_TAGS or bool(hidden)
