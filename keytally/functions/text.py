"""Text expressions: trimming, case folding, splitting and tokenising.

All helpers return ``pyspark.sql.Column`` objects built from JVM-side
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020: what the keyword count job treats as blank when
# it trims a line or a field (space and every control character below it).
WS_CHARS = "".join(chr(code) for code in range(0x21))

# A word for post analytics: a maximal run of Unicode letters, marks and
# decimal digits.  Everything else (punctuation, emoji, '#', '@', '_') splits.
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}]+"

# A token for the stock word count: a maximal run of characters other than
# space, tab, line feed, carriage return and form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove U+0000..U+0020 from both ends (a no-break space is kept)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when every character is U+0000..U+0020, or the string is empty."""
    return strip_ws(c) == F.lit("")


def lower_text(c: Column | str) -> Column:
    """Unicode default lower-casing, independent of any locale."""
    return F.lower(_col(c))


def fold(c: Column | str) -> Column:
    """Strip and lower-case a label-like value; empty becomes NULL."""
    folded = F.lower(strip_ws(c))
    return F.when(folded != F.lit(""), folded)


def split_fields(c: Column | str, delimiter: str) -> Column:
    """Split on a regular expression, dropping trailing empty fields.

    Quotes mean nothing.  Leading and inner empty fields are kept; a line made
    only of delimiters gives an empty array, and an empty line gives ``[""]``
    (the line itself, since the delimiter never matched).
    """
    value = _col(c)
    parts = F.split(value, delimiter, -1)
    last_filled = F.array_max(
        F.transform(parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(F.lit(0))))
    return F.when(value == F.lit(""), F.array(F.lit(""))).otherwise(
        F.slice(parts, F.lit(1), last_filled))


def normalized_field(c: Column | str, delimiter: str, index: int) -> Column:
    """Field ``index`` (zero-based) of a split line, trimmed and lower-cased.

    NULL when the line has no such field.  Trailing empty fields need no
    special handling here: a trailing field is empty, so it yields empty text
    exactly as if it had been dropped.
    """
    field = F.get(F.split(_col(c), delimiter, -1), F.lit(index))
    return F.lower(strip_ws(field))


def unicode_words(c: Column | str) -> Column:
    """Array of Unicode words (letters, marks, digits) of an already folded text."""
    return F.regexp_extract_all(_col(c), F.lit(UNICODE_WORD), 0)


def whitespace_tokens(c: Column | str) -> Column:
    """Array of whitespace-separated tokens, case and punctuation kept."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)
