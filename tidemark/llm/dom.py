"""Lenient HTML parser that extracts a page's block-level elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape

# Matches a comment, declaration, non-text element or tag. If unclosed, the match extends to the end of the page.
MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(script|style|title|textarea|noscript|iframe|template|svg)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Block-level elements are either text containers or layout containers. All other elements are inline.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote address caption figcaption summary".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
LAYOUT_TAGS = TABLE_TAGS.union(
    "html body main article section div center hgroup figure details".split(),
    "header footer nav aside menu form fieldset dialog button select".split(),
)
BREAK_TAGS = frozenset(["br", "hr"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


class Element:
    """A block element. ``names`` holds its lowercased id, classes and role; ``size`` is the length of its own text."""

    def __init__(self, tag: str, attribute_text: str, parent: Element | None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.names = ""
        self.is_hidden = False
        self.size = 0
        self.linked = 0
        if attribute_text:
            attributes = {
                name.lower(): "".join(value)
                for name, *value in ATTRIBUTE_PATTERN.findall(attribute_text)
            }
            names = " ".join(filter(None, map(attributes.get, ("id", "class", "role"))))
            style = attributes.get("style", "").replace(" ", "").lower()
            self.names = CAMEL_CASE_BOUNDARY.sub("-", names).lower()
            self.is_hidden = "hidden" in attributes or "display:none" in style


class Page:
    """A parsed page: ``elements`` in document order under a single root, and ``blocks`` of (element, text) pairs.

    Text is skipped inside inline elements that are hidden or whose names match ``is_boilerplate``, at most until the
    end of the current block. Names are ignored inside code, where they only control syntax highlighting.
    """

    def __init__(self, html: str, is_boilerplate: Callable[[str], bool]):
        self._is_insert = is_boilerplate
        self._muting_tag = ""
        self._muted = 0
        self.elements = [Element("", "", None)]
        self.blocks = []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._parts, self._in_link = [], False
        tokens = MARKUP_PATTERN.split(html)
        self._add_text(tokens[0])
        for slash, tag, attribute_text, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attribute_text)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._muted:
            return
        self._parts.append(unescape(text))
        if self._in_link:
            self._open[-1].linked += len(self._parts[-1].strip())

    def _add_tag(self, tag: str, is_end_tag: bool, attribute_text: str) -> None:
        if tag in TEXT_TAGS or tag in LAYOUT_TAGS:
            self._end_block()
            if is_end_tag:
                self._close(tag)
            else:
                self._start(tag, attribute_text)
        elif tag in BREAK_TAGS:
            self._parts.append(" ")
        elif tag not in VOID_TAGS:
            self._add_inline_tag(tag, is_end_tag, attribute_text)

    def _add_inline_tag(self, tag: str, is_end_tag: bool, attribute_text: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attribute_text.lower()
        elif tag == "code":
            self._open_tags[tag] = int(not is_end_tag)
        if self._muted:
            if tag == self._muting_tag:
                self._muted += -1 if is_end_tag else 1
        elif (
            attribute_text
            and not is_end_tag
            and not attribute_text.endswith(('"/', "'/", " /"))
        ):
            element = Element(tag, attribute_text, None)
            in_code = self._open_tags.get("pre") or self._open_tags.get("code")
            if element.is_hidden or (
                element.names and not in_code and self._is_insert(element.names)
            ):
                self._muting_tag, self._muted = tag, 1

    def _start(self, tag: str, attribute_text: str) -> None:
        if self._open[-1].tag == "p" and tag not in ("button", "select"):
            self._close("p")
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and any(map(self._open_tags.get, tags_to_close)):
            nearest_tag = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in tags_to_close + scope_tags
            )
            if nearest_tag in tags_to_close:
                self._close(nearest_tag)
        element = Element(tag, attribute_text, self._open[-1])
        element.parent.children.append(element)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and all of its open descendants, including links."""
        closed_tag = None
        while closed_tag != tag and self._open_tags.get(tag):
            closed_tag, self._in_link = self._open.pop().tag, False
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        self._muted = 0
        if self._parts:
            text, self._parts = " ".join("".join(self._parts).split()), []
            if text:
                self.blocks.append((self._open[-1], text))
                self._open[-1].size += len(text)
