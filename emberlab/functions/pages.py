"""Extract page content, search result links and leaderboard rows from HTML."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import takewhile

from pyspark.sql import Column

from emberlab.functions.batches import elementwise_udf
from emberlab.functions.expressions import ColumnLike
from emberlab.functions.markup import (
    END,
    HEADINGS,
    START,
    TEXT,
    Event,
    get_attribute,
    collapse_spaces,
    events,
    has_class,
)

# Closing one of these elements inserts a line break in the body text.
_LINE_BREAK_TAGS = HEADINGS | {
    "p",
    "li",
    "ol",
    "br",
    "hr",
    "tr",
    "td",
    "div",
    "pre",
    "option",
}
_HEAD_TAGS = frozenset(
    "html head base link meta noframes noscript script style template title".split()
)

_PAGE_SCHEMA = (
    "struct<title:string,body_text:string,all_headers:string,h1:string,h2:string,h3:string,"
    "header_count:int,link_count:int,declared_language:string>"
)


def extract_page_content(html: ColumnLike) -> Column:
    """Extract the title, body text, headers, element counts and declared language. Returns null for a frameset."""
    return elementwise_udf(read_page, _PAGE_SCHEMA)(html)


def extract_result_links(html: ColumnLike) -> Column:
    """Extract the hit URLs from a search results page, in order. A hit without a link yields an empty string."""
    return elementwise_udf(read_result_links, "array<string>")(html)


def extract_leaderboard_rows(html: ColumnLike) -> Column:
    """Extract the team and score strings from each row of a leaderboard table, in order."""
    return elementwise_udf(read_leaderboard, "array<struct<team:string,score:string>>")(
        html
    )


def read_page(html: str) -> dict | None:
    title, language, separator = None, "", ""
    body: list[str] = []
    headers: dict[str, list[str]] = {"all_headers": [], "h1": [], "h2": [], "h3": []}
    open_headers: list[str] = []
    header_count = link_count = 0
    in_body = False
    current_tag = ""
    for kind, tag, data in events(html):
        if kind == START:
            current_tag = tag
            if tag == "frameset" and not in_body:
                return None
            in_body = in_body or tag not in _HEAD_TAGS
            if tag == "a":
                link_count += 1
            elif tag in HEADINGS:
                header_count += 1
                open_headers.append(tag)
            elif tag == "html":
                language = language or get_attribute(data, "lang")
        elif kind == END:
            current_tag = ""
            if tag in HEADINGS:
                open_headers.pop()
            if body and tag in _LINE_BREAK_TAGS:
                separator = "\n"
        else:
            text = collapse_spaces(data)
            if current_tag == "title" and title is None:
                title = text
            if not text or (current_tag in ("title", "noframes") and not in_body):
                continue
            body += (separator, text)
            in_body, separator = True, " "
            if open_headers:
                for name in headers.keys() & {"all_headers", *open_headers}:
                    headers[name].append(text)
    return {
        "title": title or "",
        "body_text": "".join(body),
        **{name: " ".join(texts) for name, texts in headers.items()},
        "header_count": header_count,
        "link_count": link_count,
        "declared_language": language.strip().lower().partition("-")[0] or None,
    }


def read_result_links(html: str) -> list[str]:
    urls = []
    for results in _find_elements(
        events(html),
        lambda tag, data: tag == "ol" and get_attribute(data, "id") == "results",
    ):
        for hit in _find_elements(
            results, lambda tag, data: tag == "li" and has_class(data, "hit")
        ):
            heading_events = (
                event
                for heading in _find_elements(hit, lambda tag, _: tag == "h2")
                for event in heading
            )
            links = (
                data
                for kind, tag, data in heading_events
                if kind == START and tag == "a"
            )
            urls.append(get_attribute(next(links, ""), "href"))
    return urls


def read_leaderboard(html: str) -> list[tuple[str, str]]:
    rows = []
    for table in _find_elements(
        events(html), lambda _, data: get_attribute(data, "id") == "leaderboard-table"
    ):
        for row in _find_elements(table, lambda tag, _: tag == "tr"):
            cells = list(_find_elements(row, lambda tag, _: tag == "td"))
            if len(cells) >= 4:
                links = _find_elements(
                    cells[2],
                    lambda tag, data: tag == "a" and has_class(data, "team-link"),
                )
                rows.append((_extract_text(next(links, [])), _extract_text(cells[3])))
    return rows


def _find_elements(
    event_stream: Iterable[Event], predicate: Callable[[str, str], bool]
) -> Iterator[list[Event]]:
    """Yield the events inside each outermost element that satisfies `predicate(tag, attribute_text)`."""
    depth = 0

    def is_inside_element(event: Event) -> bool:
        nonlocal depth
        depth += (event[0] == START) - (event[0] == END)
        return depth > 0

    event_iter = iter(event_stream)
    for kind, tag, data in event_iter:
        if kind == START and predicate(tag, data):
            depth = 1
            yield list(takewhile(is_inside_element, event_iter))


def _extract_text(content: Iterable[Event]) -> str:
    return collapse_spaces("".join(data for kind, _, data in content if kind == TEXT))
