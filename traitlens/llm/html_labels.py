"""Classify HTML elements as boilerplate from their tags, attributes and headings."""

import re
from collections.abc import Iterator
from enum import IntEnum

from traitlens.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, Node

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply respond responses share"
    " sidebar social sponsor sponsored subscribe widget".split()
)
# Neutral words that only describe an element's position or layout.
_LAYOUT_WORDS = frozenset(
    "a area article articles bar block body bottom box buttons container entry form global inline"
    " inner item leave left links list main media page post posts primary reader right section"
    " signup site slot stories text thread top unit user wrap wrapper".split()
)
# Prefixes of modifier names such as ``has-comments``, which describe state rather than purpose.
_MODIFIER_WORDS = frozenset(
    "category has hide is no show tag topic with without".split()
)

# Headings of comment sections and other boilerplate, matched against lowercased words.
_COMMENTS_HEADING = re.compile(
    r"((\d+|no|one|readers?|user) )?comments?( \d+)?|(add|leave|post|write) a (comment|reply)"
    r"|(\d+|one) (comments?|reply|replies|responses?)( (on|to) .*)?"
)
_BOILERPLATE_HEADING = re.compile(
    r"(more|related) (articles|links|posts|stories)|share this( \w+)?|advertisement|sponsored"
)

# A heading with more descendants than this is assumed to be unclosed and to contain body text.
_MAX_HEADING_NODES = 32

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_KNOWN_WORD = "|".join(
    sorted(word for word in _BOILERPLATE_WORDS | _LAYOUT_WORDS if len(word) > 1)
)
_TWO_KNOWN_WORDS = re.compile(f"({_KNOWN_WORD})({_KNOWN_WORD})")


class Label(IntEnum):
    """Confidence that an element is boilerplate, from ``NONE`` (lowest) to ``FRAME`` (highest).

    ``HINT`` marks a form, or a name that mixes boilerplate keywords with unrecognized words.
    """

    NONE = 0
    HINT = 1
    HEADER = 2
    FRAME = 3


def classify_node(node: Node) -> Label:
    """Return the highest-confidence label implied by an element's tag, role, classes and id."""
    tag, attributes = node.tag, node.attributes
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return Label.FRAME
    label = (
        Label.HEADER if tag == "header" else Label.HINT if tag == "form" else Label.NONE
    )
    if not attributes or tag in HEADING_TAGS:
        return label
    # Ignore partial matches on ids, which are usually section anchors such as ``related-work``.
    id_labels = {label_of_name(attributes.get("id", ""))} - {Label.HINT}
    label = max(
        [label, *id_labels, *map(label_of_name, attributes.get("class", "").split())]
    )
    return label if tag in CONTAINER_TAGS or label == Label.FRAME else Label.NONE


def label_of_name(name: str) -> Label:
    """Classify a single class name, id or heading text by its keywords."""
    words = list(_tokenize_name(name))
    keywords = set(words) - _LAYOUT_WORDS
    if keywords.isdisjoint(_BOILERPLATE_WORDS) or words[0] in _MODIFIER_WORDS:
        return Label.NONE
    if keywords == {"header"}:
        return Label.HEADER
    return Label.FRAME if keywords <= _BOILERPLATE_WORDS else Label.HINT


def find_boilerplate_by_heading(nodes: list[Node]) -> Iterator[Node]:
    """Yield nodes marked as boilerplate by a heading such as "3 comments" or "Related posts".

    A matching heading marks the container it opens. Since comments come after the article, a
    comments heading also marks its following siblings. Neither applies if another section of the
    same or a higher level follows. Any ``h1`` and the page's first heading are exempt, because
    they may be the title and can contain arbitrary text.
    """
    non_empty = (node for node in nodes if node.tag in HEADING_TAGS and node.chars)
    headings = [
        node for node in non_empty if node.last - node.first <= _MAX_HEADING_NODES
    ]
    # Scan backwards, tracking each parent's highest-level content heading and unmarked children.
    top_heading_tag: dict[Node, str] = {}
    unmarked: dict[Node, list[Node]] = {}
    for heading in reversed(headings[1:]):
        heading_text = " ".join(
            node.text for node in nodes[heading.first : heading.last + 1]
        )
        words = " ".join(re.findall(r"\w+", heading_text.lower()))
        wrapper = heading
        while wrapper.parent.parent and wrapper.parent.chars == heading.chars:
            wrapper = wrapper.parent
        parent, comments_match = wrapper.parent, _COMMENTS_HEADING.fullmatch(words)
        if heading.tag == "h1" or not (
            comments_match or _BOILERPLATE_HEADING.fullmatch(words)
        ):
            top_heading_tag[parent] = min(
                top_heading_tag.get(parent, heading.tag), heading.tag
            )
            continue
        is_last = parent not in top_heading_tag or top_heading_tag[parent] > heading.tag
        if is_last and wrapper is next(
            child for child in parent.children if child.chars
        ):
            yield parent
        elif is_last and comments_match:
            siblings = unmarked[parent] = unmarked.get(parent) or list(parent.children)
            while siblings and siblings[-1].first >= wrapper.first:
                yield siblings.pop()
        elif not comments_match:
            yield wrapper


def _tokenize_name(name: str) -> Iterator[str]:
    """Yield a name's lowercased words, splitting two-keyword compounds such as ``commentlist``."""
    for word in map(str.lower, _NAME_WORD.findall(name)):
        compound = _TWO_KNOWN_WORDS.fullmatch(word)
        yield from compound.groups() if compound else [word]
