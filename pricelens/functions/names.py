"""URL and file-name expressions.

Everything here is a native Column expression so it stays inside
whole-stage code generation.  Spark's URL built-ins differ from Python's
``urllib``: ``url_decode`` returns null (``try_url_decode``) on a stray ``%``
and ``url_encode`` is HTML form encoding, so the helpers below adjust for
both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that percent-encoding leaves alone besides ASCII letters and
# digits.  url_encode() already spares "_.-" and "*"; the rest are restored
# after encoding (their %XX form as produced by url_encode, then the literal).
_RESTORED = [("%7E", "~"), ("%3F", "?"), ("%3D", "="), ("%2F", "/"), ("%3A", ":"), ("%26", "&")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_query(url: Column | str) -> Column:
    """The URL without its query string (text from the first '?')."""
    return F.substring_index(_col(url), "?", 1)


def last_segment(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def _percent_decode(text: Column, plus_is_space: bool) -> Column:
    """Decode %XX escapes as UTF-8, bytes that aren't valid to U+FFFD; a '%'
    without two hex digits is kept."""
    safe = F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    if not plus_is_space:
        safe = F.regexp_replace(safe, r"\+", "%2B")
    return F.try_url_decode(safe)


def decode_query_value(value: Column | str) -> Column:
    """Decode a query-string value: %XX as UTF-8, '+' as space; null when the
    bytes are not valid UTF-8 (a replacement character that the input lacks)."""
    text = _col(value)
    decoded = _percent_decode(text, plus_is_space=True)
    valid = ~F.contains(decoded, F.lit("�")) | F.contains(text, F.lit("�"))
    return F.when(valid, decoded)


def decode_file_name(name: Column | str) -> Column:
    """Decode a percent-encoded file name: %XX as UTF-8, '+' stays '+'.  Bytes
    that aren't valid UTF-8 become U+FFFD, so that such a file keeps a name."""
    return _percent_decode(_col(name), plus_is_space=False)


def query_param(url: Column | str, key: str) -> Column:
    """First non-blank value of query parameter ``key``, decoded; null if none.

    A value runs to the next '&' or '#'.  ``parse_url`` is not used: it
    raises on characters such as spaces and does not decode.
    """
    values = F.regexp_extract_all(_col(url), F.lit(rf"[?&]{key}=([^&#]*)"), 1)
    non_blank = F.filter(values, lambda v: F.trim(v) != "")
    return decode_query_value(F.get(non_blank, 0))


def ascii_name(name: Column | str) -> Column:
    """Delete every non-ASCII character (no transliteration)."""
    return F.regexp_replace(_col(name), r"[^\x00-\x7F]", "")


def percent_encode(name: Column | str) -> Column:
    """UTF-8 percent-encoding with uppercase hex that spares ASCII letters,
    digits and the characters ``_.-~?=/:&``."""
    enc = F.url_encode(_col(name))
    # url_encode is form encoding: ' ' -> '+', '*' left alone, '~' encoded.
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    for code, char in _RESTORED:
        enc = F.replace(enc, F.lit(code), F.lit(char))
    return enc


def file_stem(name: Column | str) -> Column:
    """Base name minus its last suffix: text from the last '.' that is not
    the first character.  ``a.json.gz`` -> ``a.json``; ``.rc`` -> ``.rc``."""
    base = last_segment(name)
    return F.regexp_replace(base, r"(?<=.)\.[^./]*$", "")
