"""Column functions for parsing URLs and HTTP messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike, column


def decode_utf8(content: ColumnLike) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(column(content).cast("string"))


def http_body(payload: ColumnLike) -> Column:
    """Return the text after the first blank line of an HTTP message, or null if there is no blank line."""
    return F.get(F.split(decode_utf8(payload), r"\n\r?\n", 2), 1)


def http_status(payload: ColumnLike) -> Column:
    """Return the status code (the first line's second space-separated field), or an empty string if missing."""
    return F.regexp_extract(
        decode_utf8(payload), r"\A[^ \n]*+ ([^ \n]*?)(?: |\r?\n|\z)", 1
    )


def query_parameter(url: ColumnLike, name: str) -> Column:
    """Return a query parameter's first value, form-decoded, or null if absent. An unescaped % is preserved."""
    query_string = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    value = F.get(
        F.regexp_extract_all(query_string, F.lit(rf"(?:\A|&)\Q{name}\E=([^&]*)"), 1), 0
    )
    return F.try_url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))


def url_features(url: ColumnLike) -> dict[str, Column]:
    """Return page features derived from the URL alone, keyed by column name."""
    url = column(url)
    return {
        "url_length": F.length(url),
        "is_https": url.startswith("https://"),
        "has_com": url.contains(".com"),
        "has_net": url.contains(".net"),
        "has_org": url.contains(".org"),
        "slash_count": F.length(url) - F.length(F.replace(url, F.lit("/"))),
    }
