"""Parse an HTML page into a balanced stream of start, text and end events.

Real-world pages omit end tags. The lookup tables below define when HTML5 implies them. A regular
expression alone cannot do this, because the rules depend on the stack of open elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from dataclasses import dataclass
from html import unescape
from itertools import groupby

START, TEXT, END = "start", "text", "end"
Event = tuple[str, str, str]

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote center dd details dir div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_TABLE_TAGS = frozenset(("table",))
_TABLE_PART_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
_SCOPE_TAGS = frozenset("button caption object table td template th".split())
_CONTAINER_TAGS = (_BLOCK_TAGS | _SCOPE_TAGS) - {"address", "div", "p"}

# Formatting elements implicitly closed by another tag are reopened at the next text, but not across cell boundaries.
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FORMATTING_MARKER_TAGS = _SCOPE_TAGS - {"button", "table"}
_NO_REFORMAT_TAGS = (
    _BLOCK_TAGS
    | _TABLE_PART_TAGS
    | _DOCUMENT_TAGS
    | frozenset("col colgroup link meta script style template title".split())
)
# Table structure tags allow only table content tags as children; anything else moves before the table (foster parenting).
_TABLE_STRUCTURE_TAGS = frozenset("table tbody tfoot thead tr".split())
_TABLE_CONTENT_TAGS = _TABLE_PART_TAGS | frozenset(
    "col colgroup script style template".split()
)

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _CONTAINER_TAGS),
    "dd": ({"dd", "dt"}, _CONTAINER_TAGS),
    "dt": ({"dd", "dt"}, _CONTAINER_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option"}, {"select"}),
    "table": (_TABLE_TAGS, _FORMATTING_MARKER_TAGS),
    "td": ({"td", "th"}, _TABLE_TAGS),
    "th": ({"td", "th"}, _TABLE_TAGS),
    "tr": ({"tr"}, _TABLE_TAGS),
    "tbody": ({"tr"}, _TABLE_TAGS),
    "tfoot": ({"tr"}, _TABLE_TAGS),
}

# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in ("script", "style", "title", "textarea", "iframe", "noframes")
}
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)(>?)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?!\Z))[^>]*+>?)",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Named entities in attributes require a semicolon: `&copy=1` is a URL parameter, not a copyright sign.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)", re.ASCII)
_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SPACES = re.compile("[ \t\n\f\r\xa0]{2,}|[\t\n\f\r\xa0]")


def events(html: str) -> Iterator[Event]:
    """Yield (START, tag, attribute text), (TEXT, '', decoded text) and (END, tag, '').

    Every START has a matching END, except for html, head and body. Comments, scripts and styles produce no text.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.add_text(_decode_entities(html[position : match.start()]))
        position = match.end()
        slash, name, attribute_text, closing_bracket = match.groups()
        tag = name.lower() if closing_bracket else ""
        if not tag:
            builder.add_comment()
        elif slash and tag != "br":
            builder.end(tag)
        else:
            builder.start(tag, attribute_text)
            if tag in _RAW_TEXT_END:
                end = _RAW_TEXT_END[tag].search(html, position).start()
                builder.add_text(
                    ""
                    if tag in ("script", "style")
                    else _decode_entities(html[position:end])
                )
                position = end
    builder.add_text(_decode_entities(html[position:]))
    return builder.events()


def get_attribute(attribute_text: str, name: str) -> str:
    """Return the decoded value of an attribute, or an empty string if it is missing."""
    for match in _ATTRIBUTE.finditer(attribute_text):
        if match[1].lower() == name:
            value = match[2] or match[3] or match[4] or ""
            return _ATTRIBUTE_ENTITY.sub(
                lambda entity: _decode_entities(entity.group()), value
            )
    return ""


def has_class(attribute_text: str, name: str) -> bool:
    return name in get_attribute(attribute_text, "class").split()


def collapse_spaces(text: str) -> str:
    return _SPACES.sub(" ", text).strip(" ")


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal character references to eight significant digits.

    Python rejects integers with thousands of digits, and eight digits are already outside the Unicode range.
    """
    return unescape(_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


@dataclass(slots=True)
class _Element:
    """An open element. Its events go to `output`; tables also collect foster-parented content in `in_front`."""

    tag: str
    attribute_text: str
    output: list
    in_front: list | None = None
    formatting_outside: dict[str, str] | None = None
    is_ended: bool = False


class _TreeBuilder:
    """Simplified HTML5 tree construction that only produces events. Stack depths are indexed by tag, so the stack
    of open elements is never scanned and parsing takes linear time regardless of nesting depth.
    """

    def __init__(self) -> None:
        self._open = [_Element("", "", [])]
        self._depths: dict[str, list[int]] = {}
        self._cut_short: dict[str, str] = {}

    def add_text(self, text: str) -> None:
        if not text or (self._open[-1].tag in _TABLE_STRUCTURE_TAGS and text.isspace()):
            return
        if self._open[-1].tag not in _RAW_TEXT_END:
            self._resume_formatting()
        self._output("").append((TEXT, "", text))

    def add_comment(self) -> None:
        self._open[-1].output.append(None)

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _TABLE_PART_TAGS and "table" not in self._depths:
            return
        if tag == "a":
            self.end(tag)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS and "p" in self._depths:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close_from(len(self._open) - 1)
        if tag in _TABLE_PART_TAGS:
            self._close_from(self._innermost(_TABLE_STRUCTURE_TAGS) + 1)
            if tag in ("td", "th") and self._open[-1].tag != "tr":
                self._push("tr", "")
        if tag not in _NO_REFORMAT_TAGS:
            self._resume_formatting()
        self._push(tag, attribute_text)

    def end(self, tag: str) -> None:
        if self._cut_short.pop(tag, None) is not None:
            return
        if self._open[-1].tag == tag:
            self._close_from(len(self._open) - 1)
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_TAGS)
        elif tag == "p":
            if not self._close({tag}, _SCOPE_TAGS):
                self._add_empty(tag, "")
        elif tag == "li":
            self._close({tag}, _SCOPE_TAGS | {"ol", "ul"})
        elif tag in _BLOCK_TAGS or tag in _SCOPE_TAGS:
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE_TAGS)
        elif (
            tag in self._depths
            and not self._close({tag}, _BLOCK_TAGS | _SCOPE_TAGS)
            and tag in _FORMATTING_TAGS
        ):
            self._end_inside_block(self._depths[tag][-1])

    def events(self) -> Iterator[Event]:
        """Yield all events in document order, merging text events separated only by ignored tags."""
        self._close_from(1)
        for is_text, group in groupby(
            _flatten_events(self._open[0].output),
            lambda event: event and event[0] == TEXT,
        ):
            yield from (
                [(TEXT, "", "".join(event[2] for event in group))]
                if is_text
                else filter(None, group)
            )

    def _output(self, tag: str) -> list:
        current = self._open[-1]
        needs_foster_parent = (
            current.tag in _TABLE_STRUCTURE_TAGS and tag not in _TABLE_CONTENT_TAGS
        )
        return (
            self._open[self._depths["table"][-1]].in_front
            if needs_foster_parent
            else current.output
        )

    def _add_empty(self, tag: str, attribute_text: str) -> None:
        self._output(tag).extend([(START, tag, attribute_text), (END, tag, "")])

    def _push(self, tag: str, attribute_text: str) -> None:
        if tag in _VOID_TAGS:
            self._add_empty(tag, attribute_text)
            return
        element = _Element(tag, attribute_text, self._output(tag))
        if tag == "table":
            element.in_front = []
            element.output.append(element.in_front)
        elif tag in _FORMATTING_MARKER_TAGS:
            element.formatting_outside, self._cut_short = self._cut_short, {}
        element.output.append((START, tag, attribute_text))
        if tag not in _DOCUMENT_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def _resume_formatting(self) -> None:
        while self._cut_short:
            self._push(*self._cut_short.popitem())

    def _end_inside_block(self, depth: int) -> None:
        """Close a formatting element opened outside the current block: emit an empty copy and defer its END to the block's."""
        element = self._open[depth]
        if not element.is_ended and depth > self._innermost(_SCOPE_TAGS):
            element.is_ended = True
            self._add_empty(element.tag, element.attribute_text)

    def _innermost(self, tags: Set[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if tag in self._depths], default=0
        )

    def _close(self, target_tags: Set[str], boundary_tags: Set[str]) -> bool:
        """Close the innermost target element and its descendants, unless a scope boundary lies in between."""
        depth = self._innermost(target_tags)
        if in_scope := depth > 0 and depth >= self._innermost(boundary_tags):
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].is_ended:
            element = self._open.pop()
            element.output.append((END, element.tag, ""))
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]
            if element.formatting_outside is not None:
                self._cut_short = element.formatting_outside
            elif (
                element.tag in _FORMATTING_TAGS
                and len(self._open) > depth
                and not element.is_ended
            ):
                self._cut_short[element.tag] = element.attribute_text


def _flatten_events(nested_events: list) -> Iterator[Event | None]:
    stack = [iter(nested_events)]
    while stack:
        for item in stack[-1]:
            if isinstance(item, list):
                stack.append(iter(item))
                break
            yield item
        else:
            stack.pop()
