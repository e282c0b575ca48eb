"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors, decaying with distance.
A container's score is discounted by its link density. The top-scoring container and its qualifying siblings form the
article. Tags and attribute values that suggest boilerplate lower an element's score weight (`trust`): to zero for
definite boilerplate, or to a reduced weight that enough prose can offset in ambiguous cases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import elementwise_udf
from emberlab.functions.expressions import let
from emberlab.functions.markup import END, HEADINGS, TEXT, get_attribute, events
from emberlab.llm.frames import text_or_empty, with_struct_fields

_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption hr legend li p pre summary".split()
)
_INNER_CONTAINER_TAGS = frozenset(
    "blockquote details dl figure ol table tbody tfoot thead tr ul".split()
)
_TABLE_PART_TAGS = frozenset("tbody td tfoot th thead tr".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _INNER_CONTAINER_TAGS
    | _ARTICLE_TAGS
    | _BOILERPLATE_TAGS
    | {"center", "div", "hgroup", "section", "td", "th"}
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noframes noscript object script select style svg template textarea title "
    "video".split()
)

# Words in a class, id or role that mark an element as boilerplate, a header, or content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "commentlist complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus "
    "foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Boilerplate words that can also name article sections, and words that only describe position or layout.
_AMBIGUOUS_WORDS = frozenset("discussion reply side social".split())
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container left list right section site top wrap wrapper".split()
)
_HEADER_WORDS = frozenset(("header", "head"))
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Classes such as `has-sidebar`, `tag-cookies` or `comments-open` say nothing about the element itself.
_MODIFIER_CLASS = re.compile(
    r"(?:category|has|no|tag|with)[-_].*|.*[-_](?:allowed|closed|disabled|enabled|free|open)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ATTRIBUTE_VALUE = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|\S*)""")

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS, _HEADLINE_FACTOR = 25, 2
_SIBLING_SHARE, _LEAST_SIBLING_SCORE, _LONG_PARAGRAPH = 0.2, 10, 80
_PROSE_LINK_DENSITY, _MENU_LINK_DENSITY = 0.33, 0.75
_LOW_CONFIDENCE_WEIGHT = 0.25
_SENTENCE_TERMINATORS = tuple(".!?…。！？")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the article extracted from the `html` column, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a blank
    line in document order. Null, empty and boilerplate-only pages yield ''. Malformed or truncated markup is parsed
    best-effort, with no length or depth limit. Score ties resolve to the first container. Only `html` is read.
    """
    text = elementwise_udf(main_text, "string")(
        F.make_valid_utf8(text_or_empty("html"))
    )
    text_with_length = let(
        text,
        lambda value: F.struct(
            value.alias("text"), F.length(value).cast("long").alias("n_chars")
        ),
    )
    return with_struct_fields(pages, text_with_length)


@dataclass(slots=True, eq=False)
class _Block:
    """A block element or, if `text` is set, a text block directly inside one. Counts include all descendants."""

    tag: str
    parent: _Block | None
    names: frozenset[str] = frozenset()
    trust: float = 1.0
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose_blocks: int = 0
    headlines: int = 0
    points: float = 0.0
    all_points: float = 0.0
    has_headline: bool = False
    has_heading: bool = False
    has_own_prose: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_content(self) -> bool:
        return self.tag in _ARTICLE_TAGS or bool(self.names & _CONTENT_WORDS)

    @property
    def score(self) -> float:
        points = self.points * (_HEADLINE_FACTOR if self.has_headline else 1)
        return (points + _CONTENT_BONUS * self.is_content * self.trust) * (
            1 - self.link_density
        )

    @property
    def is_thread(self) -> bool:
        """Whether this looks like a comment thread or teaser list: multiple links and no direct prose."""
        return self.links > 1 and not self.has_own_prose

    @property
    def reads_as_section(self) -> bool:
        """Whether this looks like an article section rather than a notice or ad (one prose block, no heading)."""
        has_section_markup = (
            self.has_heading or self.is_content or self.tag == "section"
        )
        return (
            self.prose_blocks >= (1 if has_section_markup else 2) and not self.is_thread
        )

    def ancestors(self) -> Iterator[_Block]:
        block = self
        while block := block.parent:
            yield block


def main_text(html: str) -> str:
    blocks = _propagate_weights(_parse_blocks(html))
    _score_blocks(blocks)
    best = max(
        (block for block in blocks if block.points),
        key=lambda block: block.score,
        default=None,
    )
    if best is None:
        return ""
    best = _find_article_root(best)
    selected = {best}
    for block in blocks:
        if block.parent in selected or (
            block.parent is best.parent and _is_article_continuation(block, best)
        ):
            selected.add(block)
    return "\n\n".join(
        block.text for block in blocks if block.text and block in selected
    )


def _parse_blocks(html: str) -> list[_Block]:
    """Return the visible block elements and text blocks in document order, with parents before their children."""
    blocks = [current := _Block("body", None)]
    text_parts: list[str] = []
    link_stack: list[bool] = []
    skip_depth = link_chars = link_count = 0
    last_link, after_break = None, False

    def flush_text() -> None:
        nonlocal link_chars, link_count
        if text := " ".join("".join(text_parts).split()):
            blocks.append(
                _Block(
                    "",
                    current,
                    text=text,
                    chars=len(text),
                    link_chars=link_chars,
                    links=link_count,
                )
            )
        text_parts.clear()
        link_chars = link_count = 0

    for kind, tag, data in events(html):
        if tag in ("html", "head", "body"):
            continue
        if skip_depth:
            skip_depth += (kind != TEXT) * (-1 if kind == END else 1)
        elif kind == TEXT:
            text_parts.append(data)
            link_chars += (
                len(" ".join(data.split())) if link_stack and link_stack[-1] else 0
            )
            after_break = after_break and data.isspace()
        elif kind == END:
            if tag in _BLOCK_TAGS:
                flush_text()
                current = current.parent
            elif tag == "a":
                link_stack.pop()
        else:
            if tag in _BLOCK_TAGS or (tag == "br" and after_break):
                flush_text()
            # Ignore the id of a heading or inline element, since it usually just repeats the element's text.
            names, weight, is_hidden = _classify_attributes(
                data, tag in _BLOCK_TAGS and tag not in HEADINGS
            )
            if (
                is_hidden
                or tag in _IGNORED_TAGS
                or (tag not in _BLOCK_TAGS and not weight and current.tag != "pre")
            ):
                skip_depth = 1
            elif tag in _BLOCK_TAGS:
                blocks.append(current := _Block(tag, current, names, weight))
            elif tag == "br":
                text_parts.append(" ")
                after_break = True
            elif tag == "a":
                link_stack.append("href" in data.lower())
                link_count, last_link = link_count + (data != last_link), data
    flush_text()
    return blocks


@lru_cache(maxsize=1024)
def _classify_attributes(
    attribute_text: str, with_id: bool
) -> tuple[frozenset[str], float, bool]:
    """Return the words in an element's class, role and optionally id, the resulting weight, and a hidden flag."""
    lowercased = attribute_text.lower()
    names = [
        (attribute, frozenset(map(str.lower, _NAME_WORD.findall(name))))
        for attribute in (("class", "role", "id") if with_id else ("class", "role"))
        if attribute in lowercased
        for name in get_attribute(attribute_text, attribute).split()
        if not _MODIFIER_CLASS.fullmatch(name)
    ]
    has_content_name = any(words and words <= _CONTENT_WORDS for _, words in names)

    def compute_weight(attribute: str, words: frozenset[str]) -> float:
        """Return the weight for one name. Ids like `related-work` keep some weight, as they often repeat a heading."""
        if not (hints := words & _BOILERPLATE_WORDS):
            return 1.0
        extra_words = words - hints - _LAYOUT_WORDS - _CONTENT_WORDS
        return (
            _LOW_CONFIDENCE_WEIGHT
            if hints <= _AMBIGUOUS_WORDS
            or (extra_words and (attribute == "id" or has_content_name))
            else 0.0
        )

    has_hidden_attribute = (
        "hidden" in lowercased
        and "hidden" in _ATTRIBUTE_VALUE.sub(" ", lowercased).split()
    )
    has_hidden_style = (
        "style" in lowercased
        and _HIDDEN_STYLE.search(get_attribute(attribute_text, "style")) is not None
    )
    all_words = frozenset(word for _, words in names for word in words)
    return (
        all_words,
        min(starmap(compute_weight, names), default=1.0),
        has_hidden_attribute or has_hidden_style,
    )


def _aggregate_counts(blocks: list[_Block]) -> None:
    for block in blocks:
        if not block.text:
            block.chars = block.link_chars = block.links = block.prose_blocks = 0
            block.headlines = int(block.tag == "h1")
        elif (
            block.link_density <= _PROSE_LINK_DENSITY
            and block.parent.tag not in HEADINGS
        ):
            block.prose_blocks = int(
                block.chars > _LONG_PARAGRAPH
                or block.text.endswith(_SENTENCE_TERMINATORS)
            )
    for block in reversed(blocks[1:]):
        parent = block.parent
        parent.chars += block.chars
        parent.link_chars += block.link_chars
        parent.links += block.links
        parent.prose_blocks += block.prose_blocks
        parent.headlines += block.headlines
        parent.has_heading |= block.tag in HEADINGS
        if block.prose_blocks and (block.text or block.tag == "p"):
            parent.has_own_prose = True


def _propagate_weights(blocks: list[_Block]) -> list[_Block]:
    """Propagate each block's weight to its children and return the blocks with a nonzero weight.

    Headings and prose in an article's own header are retained, as are link lists that follow the article's prose.
    """
    _aggregate_counts(blocks)
    _adjust_weights_by_structure(blocks)
    in_article = set()
    in_header = set()
    after_prose = set()
    in_references = set()
    for block in blocks[1:]:
        parent = block.parent
        block.trust *= parent.trust
        if not block.trust:
            continue
        if (
            parent in in_article
            or block.is_content
            or (block.headlines and block.has_own_prose)
        ):
            in_article.add(block)
        if parent in in_references or (
            block.tag in _INNER_CONTAINER_TAGS
            and not after_prose.isdisjoint((parent, parent.parent))
        ):
            in_references.add(block)
        elif (
            block.links > 1
            and block.link_density > _MENU_LINK_DENSITY
            and "p" not in (block.tag, parent.tag)
        ):
            block.trust = 0.0
        if block.tag == "header" or (
            block.names & _HEADER_WORDS and block.tag not in _TABLE_PART_TAGS | HEADINGS
        ):
            in_header.add(block)
            block.trust *= parent in in_article
        elif parent in in_header and block.tag not in HEADINGS:
            in_header.add(block)
            block.trust *= bool(block.prose_blocks or not block.text)
        elif block.tag == "p" and block.prose_blocks and parent in in_article:
            after_prose.add(parent)
    return [block for block in blocks if block.trust]


def _adjust_weights_by_structure(blocks: list[_Block]) -> None:
    """Adjust the attribute-based weights using the page structure.

    Ambiguously named blocks are retained only if they contain prose. The article and the page wrappers get full
    weight regardless of their names.
    """
    for block in blocks[1:]:
        if block.tag in _BOILERPLATE_TAGS and block.tag != "header":
            block.trust = 0.0
        elif block.tag in _ARTICLE_TAGS and block.headlines and block.prose_blocks:
            block.trust = 1.0
        elif block.trust < 1:
            looks_like_article = block.headlines and block.prose_blocks > 1
            block.trust = (
                _LOW_CONFIDENCE_WEIGHT
                if looks_like_article
                else block.trust * block.reads_as_section
            )
    for block in _find_page_wrappers(blocks):
        block.trust, block.names = 1.0, block.names - _HEADER_WORDS
    _penalize_nested_articles(blocks)


def _find_page_wrappers(blocks: list[_Block]) -> set[_Block]:
    """Return the ancestors of the landmark element (`main`, `h1` or `article`) that hold most of the page's text."""
    landmarks = (
        block
        for tag in ("main", "h1", "article")
        for block in blocks
        if block.tag == tag
    )
    landmark = next((block for block in landmarks if block.trust), blocks[0])
    large_ancestors = (
        block for block in landmark.ancestors() if 2 * block.chars > blocks[0].chars
    )
    return {
        block
        for block in large_ancestors
        if block.tag == "form" or block.tag not in _BOILERPLATE_TAGS
    }


def _penalize_nested_articles(blocks: list[_Block]) -> None:
    """Zero the weight of articles nested in an article that has its own prose, treating them as comments.

    The same applies to inner containers whose prose comes entirely from those nested articles.
    """
    outermost_article: dict[_Block, _Block] = {}
    for block in blocks:
        if block.parent in outermost_article or block.tag == "article":
            outermost_article[block] = outermost_article.get(block.parent, block)
    nested_prose: dict[_Block, int] = {}
    for block, article in reversed(outermost_article.items()):
        if block is not article and block.tag == "article" and not block.headlines:
            nested_prose[block] = block.prose_blocks
        if block is not article and block in nested_prose:
            nested_prose[block.parent] = (
                nested_prose.get(block.parent, 0) + nested_prose[block]
            )
    for block, prose_count in nested_prose.items():
        article = outermost_article[block]
        if (
            prose_count == block.prose_blocks
            and not block.headlines
            and nested_prose[article] < article.prose_blocks
        ):
            block.trust = 0.0


def _score_blocks(blocks: list[_Block]) -> None:
    _aggregate_counts(blocks)
    for block in reversed(blocks[1:]):
        if block.text:
            block.all_points = (
                min(block.chars / 25, 1)
                + min(block.chars / 100, 3)
                + sum(map(block.text.count, ",，、"))
            )
            block.all_points *= block.trust
            paragraph = block.parent if block.parent.tag in _PARAGRAPH_TAGS else block
            for weight, ancestor in zip(
                _ANCESTOR_SCORE_WEIGHTS, paragraph.ancestors(), strict=False
            ):
                ancestor.points += weight * block.all_points
        elif block.tag == "h1" and block.chars and block.parent.parent:
            block.parent.has_headline = True
        block.parent.all_points += block.all_points


def _find_article_root(best: _Block) -> _Block:
    """Return the nearest `article` at or above `best`, or else walk up past lists, tables, paragraphs and wrappers."""
    if article := next(
        (block for block in (best, *best.ancestors()) if block.tag == "article"), None
    ):
        return article
    inner_tags = _INNER_CONTAINER_TAGS | _PARAGRAPH_TAGS
    while best.parent and (
        best.tag in inner_tags or (best.parent.chars == best.chars and best.tag != "td")
    ):
        best = best.parent
    return best


def _is_article_continuation(sibling: _Block, best: _Block) -> bool:
    """Return whether a sibling of the top-scoring container also belongs to the article."""
    if sibling.link_density > _PROSE_LINK_DENSITY or (
        sibling.trust < best.trust and sibling.tag != "section"
    ):
        return False
    has_same_markup = sibling.tag == best.tag and sibling.names == best.names
    if best.tag in _ARTICLE_TAGS:
        return sibling.tag == "h1" or (
            has_same_markup and sibling.all_points >= _SIBLING_SHARE * best.all_points
        )
    if sibling.text or sibling.tag in _PARAGRAPH_TAGS | _INNER_CONTAINER_TAGS:
        return (
            sibling.tag in HEADINGS
            or not best.is_content
            or sibling.chars > _LONG_PARAGRAPH
        )
    if sibling.is_content or (
        has_same_markup and (best.names or best.tag == "section")
    ):
        return True
    return not sibling.is_thread and sibling.score >= max(
        _LEAST_SIBLING_SCORE, _SIBLING_SHARE * best.score
    )
