"""A lenient HTML parser that builds an element tree and extracts visible text as blocks.

It parses any string in a single pass without recursion, even if malformed or deeply nested.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block-level elements: containers that only group other blocks, plus paragraph and list types.
CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
_BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)

# Void elements (no content), raw text elements (content is not markup), and non-prose elements.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title".split()
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Self-closing tag syntax only applies within these foreign elements.
_FOREIGN = ("math", "svg")

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_ENDS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
}

# In a table, a new cell or row closes everything open inside the nearest of these ancestors.
_TABLE_PARTS = ("table", "tbody", "tfoot", "thead")
_TABLE_PARENT_TAGS = {
    "td": (*_TABLE_PARTS, "tr"),
    "th": (*_TABLE_PARTS, "tr"),
    "tr": _TABLE_PARTS,
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?:[!?]|/(?![a-zA-Z]))[^>]*+>?
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in _RAW_TEXT
}


@dataclass(eq=False)
class Element:
    """A block-level element. The root element represents the body."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None


@dataclass(frozen=True)
class Block:
    """Whitespace-normalized text directly inside ``element``, with its link character count."""

    element: Element
    text: str
    linked_chars: int


@dataclass(frozen=True)
class _OpenTag:
    tag: str
    element: Element
    unread: bool
    in_link: bool


class Page:
    """A parsed page: its ``elements`` (parents first) and text ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", {}, None)]
        self.blocks = []
        self._open = [_OpenTag("body", self.elements[0], False, False)]
        self._depths = Counter()
        self._pieces = []
        self._linked = 0
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if markup["end"]:
                self._end(tag)
            elif tag in ("br", "hr"):
                self._end_block()
            elif (
                tag in _VOID
                or markup["attributes"].endswith("/")
                and self._is_foreign(tag)
            ):
                continue
            elif tag in _RAW_TEXT_ENDS:
                end_tag = _RAW_TEXT_ENDS[tag].search(html, position)
                position = end_tag.end() if end_tag else len(html)
            else:
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _is_foreign(self, tag: str) -> bool:
        return tag in _FOREIGN or any(
            self._depths[foreign_tag] for foreign_tag in _FOREIGN
        )

    def _start(self, tag: str, raw_attributes: str) -> None:
        pairs = _ATTRIBUTE.findall(raw_attributes)
        attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
        if tag == "a":
            self._end(tag)
        elif tag in _BLOCKS:
            self._end_block()
            if tag in _TABLE_PARENT_TAGS and self._depths["table"]:
                while self._open[-1].tag not in _TABLE_PARENT_TAGS[tag]:
                    self._end(self._open[-1].tag)
            while self._open[-1].element.tag in ("p", *_IMPLIED_ENDS.get(tag, ())):
                self._end(self._open[-1].element.tag)
        parent = self._open[-1]
        element = parent.element
        if tag in _BLOCKS:
            element = Element(tag, attributes, element)
            self.elements.append(element)
        skip_text = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        in_link = parent.in_link or tag == "a" and "href" in attributes
        self._open.append(_OpenTag(tag, element, skip_text, in_link))
        self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        while self._depths[tag]:
            innermost = self._open[-1].tag
            if innermost in _BLOCKS:
                self._end_block()
            self._open.pop()
            self._depths[innermost] -= 1
            if innermost == tag:
                break

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unread:
            self._pieces.append(_decode_character_references(text))
            if self._open[-1].in_link:
                self._linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1].element, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE.search(attributes.get("style", "")) is not None
    )


def _decode_character_references(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight digits.

    Eight digits already exceed the Unicode range, and Python raises an error when parsing an
    integer with thousands of digits.
    """
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
