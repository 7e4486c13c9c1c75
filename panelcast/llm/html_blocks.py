"""Parse an HTML page into text blocks and their containers, tolerating malformed markup as a browser would."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tr".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section "
    "table td th ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"br", "hr"}
# For elements with optional end tags: start tag -> (tags it implicitly closes, ancestor tags that bound the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Elements whose text is not part of the readable content.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label noscript object select svg template video".split()
)
# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal nav navbar navigation "
    "newsletter notice pagination popup recommended related replies reply share sharing sidebar social "
    "subscribe".split()
)
# Prefixes of classes that describe a state or topic rather than the element itself, e.g. "has-sidebar".
MODIFIER_PREFIXES = ("has-", "is-", "no-", "with-", "without-", "category-", "tag-")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Every branch can also terminate at end of input, so malformed markup is parsed in linear time.
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A decimal character reference that is too long to be a code point and may exceed Python's int conversion limit.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Node:
    """A container element. ``label`` is unique among its siblings, and ``style`` lists its direct child blocks."""

    parent: Node | None
    label: str
    style: list[str] = field(default_factory=list)
    seen: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A text block. ``furniture`` is the number of enclosing elements marked as boilerplate."""

    node: Node
    text: str
    link_chars: int
    furniture: int
    in_article: bool


class _Element(NamedTuple):
    """An open element and the state that its text inherits."""

    tag: str
    node: Node
    unseen: bool = False
    in_link: bool = False
    furniture: int = 0
    in_article: bool = False


class Page:
    """A parsed HTML page.

    ``nodes`` lists parents before children. ``blocks`` are in document order, with entities decoded and whitespace
    collapsed.
    """

    def __init__(self, html: str) -> None:
        self.nodes = [Node(None, "body")]
        self.blocks: list[Block] = []
        self._open = [_Element("", self.nodes[0])]
        self._depths: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            if "&" in text:
                text = unescape(
                    OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._text.append(text)
            if element.in_link:
                self._link_chars += len(text.strip()) + 1

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                element = self._open[-1]
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(
                    Block(
                        element.node,
                        text,
                        link_chars,
                        element.furniture,
                        element.in_article,
                    )
                )
            self._text, self._link_chars = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or tag in NON_CONTENT_TAGS
            and raw_attributes.endswith("/")
        ):
            return
        _, node, skip_text, in_link, boilerplate_depth, in_article = self._open[-1]
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        role = attributes.get("role")
        words = _extract_name_words(attributes) if attributes else []
        skip_text = (
            skip_text
            or tag in NON_CONTENT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if tag not in BLOCK_TAGS:
            skip_text = skip_text or not ADVERT_WORDS.isdisjoint(words)
        else:
            is_main = "main" in (tag, role)
            is_boilerplate = self._is_furniture(tag, role, words)
            # Lists and tables inside an article are part of its content, not of the site layout.
            if (
                words
                or tag in CONTAINER_TAGS
                and (not in_article or is_boilerplate or tag in ("article", "div"))
            ):
                node = self._add_node(node, tag, words)
            else:
                node.style.append(tag)
            boilerplate_depth = 0 if is_main else boilerplate_depth + is_boilerplate
            in_article = in_article or is_main or tag == "article"
        self._open.append(
            _Element(
                tag,
                node,
                skip_text,
                in_link or "href" in attributes,
                boilerplate_depth,
                in_article,
            )
        )
        self._depths[tag] += 1

    def _is_furniture(self, tag: str, role: str | None, words: list[str]) -> bool:
        """Return whether the element is boilerplate.

        A header inside an article holds its title, so it is content. A nested article is treated as a comment.
        """
        if (
            "header" in (tag, *words)
            and not self._open[-1].in_article
            or tag == "article"
            and self._depths[tag]
        ):
            return True
        return (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or not BOILERPLATE_WORDS.isdisjoint(words)
        )

    def _add_node(self, parent: Node, tag: str, words: list[str]) -> Node:
        """Add a child node, labeled by its tag, first two class or id words, and index among same-named siblings."""
        name = "-".join([tag, *words[:2]])
        parent.seen[name] = parent.seen.get(name, 0) + 1
        parent.style.append(name)
        self.nodes.append(Node(parent, f"{name}[{parent.seen[name]}]"))
        return self.nodes[-1]

    def _end_implied(self, tag: str) -> None:
        self._end_block()
        if tag != "br":
            self._end("p")
        tags_to_close, scope = IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and any(self._depths[name] for name in tags_to_close):
            nearest = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in tags_to_close | scope
            )
            if nearest in tags_to_close:
                self._end(nearest)

    def _end(self, tag: str) -> None:
        """Close the innermost matching element and its open descendants. Inline end tags never close a container."""
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._depths[tag] and (
            tag in BLOCK_TAGS
            or tag in NON_CONTENT_TAGS
            or self._open[-1].tag not in CONTAINER_TAGS
        ):
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _extract_name_words(attributes: dict[str, str]) -> list[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return [
        word.lower()
        for name in names
        if not name.startswith(MODIFIER_PREFIXES)
        for word in NAME_WORD_PATTERN.findall(name)
    ]
