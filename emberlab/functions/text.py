"""Column functions for tokenization, sentence splitting, n-grams and markup removal."""

from __future__ import annotations

import sys
from collections.abc import Callable, Collection
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike, column, constant_array, let

# Common English words that carry no topical information.
STOP_WORDS = tuple(
    "a an and are as at be but by for if in into is it m no not of on or s such t that the their then "
    "there these they this to was what which will with".split()
)

WHITESPACE = " \t\n\x0b\f\r"

ANY_TAG = r"<.+?>"
NAMED_TAG = r"</?\w+(\s.+?)?>"

# Maps each group of typographic characters to its ASCII replacement.
_PUNCTUATION_REPLACEMENTS = {"“”„«»": '"', "‘’": "'", "–—": "-"}

# ASCII replacements for typographic, invisible and control characters. Visually ambiguous ones are escaped.
_ASCII_REPLACEMENTS = {
    " ": "\x04\x08\t\n\x0b\f\r\x0e\x0f\x12\x15\x17\x19\x9b\xa0\u038d\u200b\u202f\u2060\ufeff\ufffd",
    '"': "«»ʺ“”„‟″‶〃〝〞\u030b\u030e",
    "'": "´ʹʼˈ‘’‛′‴‷\u0301",
    "-": "\xad\u2010\u2011\u2012\u2013\u2014\u2015\u2212",
    "/": "÷⁄∕\u0338",
    "\\": "\u20e5\u2216",
    "|": "ǀ‖∣❘\u05c0",
    "!": "ǃ❢\ue100",
    "^": "˄ˆ‸⌃\u0302",
    "`": "ˋ‵\u0300",
    "_": "ˍ‗\u0331\u0332",
    "~": "˜⁓∼〜\u0303",
    ":": "\u0589\u05c3\u2236",
    "%": "\u066a\u2052",
    "*": "⁎∗✱\u066d",
    "<": "‹≤≦⟨\u3008\u2329",
    ">": "›≥≧⟩\u3009\u232a",
    "...": "…",
    "?!": "⁈",
    ",": "\u201a",
    "?": "‽",
    "#": "♯",
    "[": "⟦",
    "]": "〛",
    "{": "⦃",
    "}": "⦄",
}

_ENTITY = r"\A&(#?[A-Za-z0-9]++);"


def trim_whitespace(text: ColumnLike) -> Column:
    """Strip leading and trailing whitespace. Unlike `trim`, this also removes tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: ColumnLike) -> Column:
    return ~F.coalesce(column(text).rlike(r"\S"), F.lit(False))


def is_word(token: ColumnLike) -> Column:
    """Return whether a token starts with a Unicode letter or digit, as opposed to punctuation."""
    return column(token).rlike(r"\A[\p{L}\p{Nd}]")


def tokenize(text: ColumnLike, stop_words: Collection[str] = ()) -> Column:
    """Extract lowercase tokens of at least three ASCII letters, digits or underscores. Null text has no tokens."""
    lowercased = F.lower(F.coalesce(column(text), F.lit("")))
    tokens = F.regexp_extract_all(lowercased, F.lit("[a-z0-9_]{3,}"), 0)
    excluded = sorted(word for word in stop_words if len(word) >= 3)
    return F.filter(tokens, lambda token: ~token.isin(excluded)) if excluded else tokens


def split_sentences(text: ColumnLike) -> Column:
    return F.split(text, r"[\n.!?]+")


def ngrams(tokens: ColumnLike, min_n: int, max_n: int) -> Column:
    """Return all n-grams of `min_n` to `max_n` tokens, joined by underscores."""

    def build_ngrams(words: Column, length: int) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))
        return F.transform(
            starts,
            lambda _, start: F.concat_ws(
                "_", *(words[start + i] for i in range(length))
            ),
        )

    return let(
        tokens,
        lambda words: F.concat(
            *(build_ngrams(words, n) for n in range(min_n, max_n + 1))
        ),
    )


def token_counts(tokens: ColumnLike) -> Column:
    """Return each row's term frequencies as (token, tf) structs in code point order, without a shuffle."""

    def run_length_encode(words: Column) -> Column:
        end_markers = F.transform(
            words, lambda word, i: F.when(~word.eqNullSafe(F.get(words, i + 1)), i)
        )
        return let(
            F.filter(end_markers, lambda end: end.isNotNull()),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    words[end].alias("token"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1)))
                    .cast("long")
                    .alias("tf"),
                ),
            ),
        )

    return let(F.sort_array(tokens), run_length_encode)


def strip_tags(text: ColumnLike, pattern: str = NAMED_TAG) -> Column:
    return F.regexp_replace(text, pattern, " ")


def normalize_punctuation(text: ColumnLike) -> Column:
    """Replace typographic quotes, dashes and ellipses with their ASCII equivalents."""
    ascii_chars = "".join(
        char * len(group) for group, char in _PUNCTUATION_REPLACEMENTS.items()
    )
    return F.replace(
        F.translate(text, "".join(_PUNCTUATION_REPLACEMENTS), ascii_chars),
        F.lit("…"),
        F.lit("..."),
    )


def normalize_to_ascii(text: ColumnLike) -> Column:
    """Replace typographic, invisible and control characters with ASCII, then decode named HTML 4 entities.

    Each step runs once, so decoded characters are not normalized or decoded again.
    """
    char_map = {
        char: target
        for target, chars in _ASCII_REPLACEMENTS.items()
        for char in chars
        if len(target) == 1
    }
    normalized = F.translate(text, "".join(char_map), "".join(char_map.values()))
    for target in (target for target in _ASCII_REPLACEMENTS if len(target) > 1):
        normalized = F.replace(
            normalized, F.lit(_ASCII_REPLACEMENTS[target]), F.lit(target)
        )
    return _replace_entities(normalized, _named_entity_code_point)


def decode_entities(text: ColumnLike) -> Column:
    """Decode numeric and named HTML 4 entities in a single pass, leaving unknown entities unchanged."""

    def to_code_point(entity: Column) -> Column:
        decimal = F.regexp_extract(entity, r"\A#0*([0-9]{1,7})\z", 1).try_cast("int")
        hexadecimal = F.conv(
            F.regexp_extract(entity, r"\A#[xX]0*([0-9a-fA-F]{1,6})\z", 1), 16, 10
        ).try_cast("int")
        return F.when(
            entity.startswith("#"), F.coalesce(decimal, hexadecimal)
        ).otherwise(_named_entity_code_point(entity))

    return _replace_entities(text, to_code_point)


def _named_entity_code_point(entity: Column) -> Column:
    names = constant_array(name2codepoint, "string")
    code_points = constant_array(name2codepoint.values(), "int")
    return F.try_element_at(F.map_from_arrays(names, code_points), entity)


def _replace_entities(
    text: ColumnLike, to_code_point: Callable[[Column], Column]
) -> Column:
    """Replace each entity with the character that `to_code_point` resolves it to.

    The text is split before every ampersand, so each segment contains at most one entity, at its start.
    """

    def decode_segment(segment: Column) -> Column:
        def replace_entity(code_point: Column) -> Column:
            # Prepend a byte order mark (BOM) so the decoder does not strip an entity that itself encodes a BOM.
            character = F.decode(
                F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32"
            )
            is_valid = (code_point <= sys.maxunicode) & ~code_point.between(
                0xD800, 0xDFFF
            )
            return F.when(
                is_valid,
                F.concat(character, F.substr(segment, F.instr(segment, ";") + 1)),
            ).otherwise(segment)

        return let(to_code_point(F.regexp_extract(segment, _ENTITY, 1)), replace_entity)

    return F.array_join(F.transform(F.split(text, "(?=&)"), decode_segment), "")
