"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

1. Compute each node's density: characters per tag, penalized by its proportion of links.
2. Find the node with the largest sum of child densities. Its nearest container is the *core*.
3. Use the minimum density on the path from the core to the body as the page's *threshold*.
4. Along that path, include siblings that meet the threshold if they are between the title and the
   core, or continue the core. Drop link lists below the threshold.

Density alone cannot distinguish a long ad or comment from a paragraph, so nodes labeled as
boilerplate are down-weighted in step 2 and excluded in step 4 unless they contain the core.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.html_labels import (
    Label,
    find_boilerplate_by_heading,
    classify_node,
    label_of_name,
)
from traitlens.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Node,
    parse,
)
from traitlens.llm.rows import sanitize_text

_WEIGHTS = {Label.NONE: 1.0, Label.HINT: 0.5, Label.HEADER: 1e-6, Label.FRAME: 1e-6}

# Without this floor, a single word could score as high as a paragraph on pages with few links.
_MIN_PAGE_LINK_RATIO = 0.25

# To count as a continuation, a node needs this fraction of the core's density sum. A section
# instead needs one paragraph with this fraction of the core's density.
_CONTINUATION_RATIO = 0.5

# Within the article, subtrees containing any of these tags are exempt from the density threshold.
_LOW_DENSITY_TAGS = HEADING_TAGS | {"blockquote", "figure", "pre", "table"}

# Minimum link text ratio and, for non-containers, minimum link count to treat a block as a menu.
_MENU_LINK_RATIO = 2 / 3
_MENU_LINKS = 3


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace the ``text`` column with each page's ``main_text``.

    Pages are parsed one at a time, in full and without a shuffle, regardless of size, nesting depth
    or malformed markup. Null or empty pages, and pages with only links and boilerplate, produce an
    empty string. Density ties go to the first node. Duplicate rows are preserved, and empty input
    returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in batch), pa.string())

    return pages.withColumn("text", extract(sanitize_text(html_col)))


def main_text(html: str) -> str:
    """Return the article text in document order, one block per line, with whitespace collapsed."""
    lines = groupby(Page(html).content(), attrgetter("line"))
    normalized = (
        " ".join("".join(node.text for node in line).split()) for _, line in lines
    )
    return "\n".join(filter(None, normalized))


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that falls to 0 for link-only nodes."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    plain_chars = max(node.chars - node.link_chars, 1)
    link_weight = node.chars * (node.link_chars / plain_chars + page_link_ratio)
    text_to_links = node.chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return node.chars / tags * math.log(text_to_links, math.log(link_weight + math.e))


class Page:
    """A parsed page whose ``nodes`` are scored by ``density`` and ``density_sum`` for extraction."""

    def __init__(self, html: str) -> None:
        self.nodes = parse(html)
        body = self.nodes[0]
        link_ratio = max(body.link_chars / max(body.chars, 1), _MIN_PAGE_LINK_RATIO)
        self.density = {
            node: composite_density(node, link_ratio) for node in self.nodes
        }
        self._label = self._find_labels()
        self._weight = self._weigh()
        self.density_sum = dict.fromkeys(self.nodes, 0.0)
        for node in self.nodes[1:]:
            self.density_sum[node.parent] += self._weight[node] * self.density[node]

        densest = max(self.nodes, key=self.density_sum.get)
        self.core = next(node for node in densest.path() if node.tag in CONTAINER_TAGS)
        self.threshold = min(map(self.density.get, self.core.path()))

    def content(self) -> list[Node]:
        """Return the article's text nodes in document order."""
        core = self.core
        in_boilerplate = any(self._label[node] > Label.HINT for node in core.path())
        if core.chars == core.link_chars or (
            in_boilerplate and not self._has_title(core)
        ):
            return []
        text_nodes = {
            node for subtree in self._parts() for node in self._texts_of(subtree)
        }
        return sorted(text_nodes, key=attrgetter("first"))

    def _find_labels(self) -> dict[Node, Label]:
        """Label nodes, ignoring markup in code and capping likely article wrappers at ``HINT``."""
        labels = {}
        in_code = set()
        in_article = set()
        has_content = set()
        for node in self.nodes:
            labels[node] = (
                classify_node(node)
                if node.tag and node.parent not in in_code
                else Label.NONE
            )
            if node.tag in ("pre", "code") or node.parent in in_code:
                in_code.add(node)
            if node.tag == "article" or node.parent in in_article:
                in_article.add(node)
        labels |= dict.fromkeys(find_boilerplate_by_heading(self.nodes), Label.FRAME)
        for node in reversed(self.nodes):
            maybe_title = (
                node.tag in ("h1", "h2") and node in in_article and not labels[node]
            )
            if (
                (maybe_title and self._is_title(node))
                or node.tag == "main"
                or node in has_content
            ):
                has_content.add(node.parent)
                if node.parent not in in_article:
                    labels[node] = min(labels[node], Label.HINT)
        return labels

    def _weigh(self) -> dict[Node | None, float]:
        """Assign each node the minimum label weight among itself and its ancestors.

        If an ``article`` or ``main`` element contains the first title, everything outside that
        element is down-weighted as boilerplate.
        """
        weights = {None: 1.0}
        for node in self.nodes:
            weights[node] = min(weights[node.parent], _WEIGHTS[self._label[node]])
        articles = (node for node in self.nodes if node.tag in ("article", "main"))
        articles = [node for node in articles if weights[node] > _WEIGHTS[Label.FRAME]]
        headings = (
            node for tag in ("h1", "h2") for node in self.nodes if node.tag == tag
        )
        for title in filter(self._is_title, headings):
            if article := next(
                (node for node in reversed(articles) if node.holds(title)), None
            ):
                for node in (
                    *self.nodes[: article.first],
                    *self.nodes[article.last + 1 :],
                ):
                    weights[node] *= _WEIGHTS[Label.FRAME]
            if article or weights[title] > _WEIGHTS[Label.FRAME]:
                break
        return weights

    def _parts(self) -> Iterator[Node]:
        """Yield the article's subtrees, selecting siblings at each level from core to body."""
        core = self.core
        article = next((node for node in core.path() if node.tag == "article"), None)
        title = self._title_of(article or core)
        paragraph = max(
            core.children, key=lambda node: self._weight[node] * self.density[node]
        )
        yield from filter(None, (paragraph, title))
        for node in list(paragraph.path())[:-1]:
            siblings = node.parent.children
            if not (article and article.holds(node.parent)):
                siblings = self._row_around(node, title)
            yield from (sibling for sibling in siblings if sibling is not node)

    def _row_around(self, node: Node, title: Node | None) -> list[Node]:
        """Return siblings confirmed as article content, plus eligible siblings between them."""
        siblings = [
            sib
            for sib in node.parent.children
            if sib is node or not self._is_frame(sib)
        ]
        # Anything before the title is not article text.
        candidates = [
            sib
            for sib in siblings
            if sib.chars and not (title and sib.last < title.first)
        ]
        intro = [
            sib for sib in candidates if title and title.last < sib.first < node.first
        ]
        confirmed = {node, *filter(self._may_stand_within, intro)}
        confirmed.update(sib for sib in candidates if self._continues(sib, node, title))
        if node.parent is self.core or any(map(_is_running_text, intro)):
            confirmed.update(filter(_is_running_text, candidates))
        # Some pages use containers such as ``div`` as paragraphs.
        if (
            self.core in (node, node.parent)
            and node.parent.parent
            and self._is_one_line(node)
        ):
            lines = list(filter(self._is_one_line, candidates))
            if node.parent is self.core or len(lines) == len(candidates):
                confirmed.update(
                    sib for sib in lines if _tag_and_class(sib) == _tag_and_class(node)
                )
        start = min(sib.first for sib in confirmed)
        stop = max(sib.first for sib in confirmed)
        in_range = (sib for sib in siblings if start <= sib.first <= stop)
        return [
            sib for sib in in_range if sib in confirmed or self._may_stand_within(sib)
        ]

    def _is_one_line(self, root: Node) -> bool:
        if any(child.tag in BLOCK_TAGS for child in root.children):
            return False
        return (
            len({node.line for node in self._subtree(root) if node.text and node.chars})
            == 1
        )

    def _subtree(self, node: Node) -> list[Node]:
        return self.nodes[node.first : node.last + 1]

    def _may_stand_within(self, candidate: Node) -> bool:
        if _is_running_text(candidate) or self.density[candidate] >= self.threshold:
            return True
        return any(node.tag in _LOW_DENSITY_TAGS for node in self._subtree(candidate))

    def _continues(self, sibling: Node, node: Node, title: Node | None) -> bool:
        """Return whether a sibling continues the article with another section or more body text."""
        if sibling is node or sibling.tag not in CONTAINER_TAGS:
            return False
        same_selector = _tag_and_class(sibling) == _tag_and_class(node)
        if same_selector and sibling.tag == "section" and self._has_title(sibling):
            return True
        is_complete = title and node.holds(title) and node.tag != "article"
        if not (node.parent is self.core or (same_selector and not is_complete)):
            return False
        text_score = sum(
            self.density[child] for child in sibling.children if _is_running_text(child)
        )
        core_score = self.density_sum[self.core] / self._weight[self.core]
        # Siblings of the title that share a class form one article body, however it is split.
        is_fragment = (
            same_selector
            and "class" in sibling.attributes
            and title
            and title.parent is sibling.parent
        )
        has_enough_text = (
            text_score > 0
            if is_fragment
            else text_score >= _CONTINUATION_RATIO * core_score
        )
        is_body = has_enough_text and self.density[sibling] >= self.threshold
        return self._is_section(sibling) if _find_leading_heading(sibling) else is_body

    def _is_section(self, node: Node) -> bool:
        max_density = max(map(self.density.get, node.children), default=0)
        is_dense = max_density >= _CONTINUATION_RATIO * self.density[self.core]
        return is_dense and node.tag != "form" and self._has_title(node)

    def _is_frame(self, node: Node) -> bool:
        """Return whether to exclude a node as boilerplate. Headers still contribute headings."""
        if self._label[node] == Label.HINT and not self._is_section(node):
            return all(
                _tag_and_class(node) != _tag_and_class(ancestor)
                for ancestor in self.core.path()
            )
        return self._label[node] == Label.FRAME

    def _is_menu(self, node: Node) -> bool:
        return (
            node.tag in BLOCK_TAGS
            and node.links
            >= (1 if node.tag in CONTAINER_TAGS - {"td"} else _MENU_LINKS)
            and node.link_chars >= _MENU_LINK_RATIO * node.chars
            and self.density[node] < self.threshold
        )

    def _texts_of(self, root: Node) -> Iterator[Node]:
        stack = [root]
        while stack:
            node = stack.pop()
            if not (node.tag or self._label[node]):
                yield node
            elif self._label[node] == Label.HEADER:
                stack.extend(
                    elem for elem in self._subtree(node) if elem.tag in HEADING_TAGS
                )
            elif not (self._is_frame(node) or self._is_menu(node)):
                stack.extend(node.children)

    def _title_of(self, article: Node) -> Node | None:
        """Return the article's ``h1``, or a closer preceding heading of any level."""
        main_heading = self._main_heading_of(article)
        ancestor = next(
            (node for node in article.path() if node.chars > article.chars), None
        )
        heading = _find_leading_heading(ancestor)
        if (
            not heading
            or heading.parent is not ancestor
            or self._label[heading]
            or self._has_title(article)
        ):
            return main_heading
        is_closer = not main_heading or main_heading.first < heading.first
        return heading if is_closer and self._is_title(heading) else main_heading

    def _main_heading_of(self, article: Node) -> Node | None:
        """Return the article's first ``h1``, or the nearest earlier one outside the site header."""
        nearest_first = *self._subtree(article), *reversed(self.nodes[: article.first])
        for heading in (node for node in nearest_first if node.tag == "h1"):
            branch = [node for node in heading.path() if not node.holds(article)]
            label = max(map(self._label.get, branch), default=Label.NONE)
            in_site_header = label == Label.HEADER and not branch[-1].parent.parent
            if label == Label.FRAME or in_site_header:
                continue
            if article.holds(heading):
                return heading
            is_candidate = heading.parent.holds(article) or not self._has_title(article)
            return heading if is_candidate and self._is_title(heading) else None
        return None

    def _has_title(self, node: Node) -> bool:
        heading = _find_leading_heading(node)
        return heading is not None and self._is_title(heading)

    def _is_title(self, heading: Node) -> bool:
        """Return whether a heading is neither link-only nor boilerplate such as "3 comments"."""
        heading_text = " ".join(node.text for node in self._subtree(heading))
        return (
            heading.chars > heading.link_chars
            and label_of_name(heading_text) != Label.FRAME
        )


def _tag_and_class(node: Node) -> tuple[str, str]:
    return node.tag, node.attributes.get("class", "")


def _is_running_text(node: Node) -> bool:
    return node.tag not in CONTAINER_TAGS and node.tag != "tr"


def _find_leading_heading(node: Node | None) -> Node | None:
    while node and node.tag not in HEADING_TAGS:
        node = next((child for child in node.children if child.chars), None)
    return node
