"""Column expressions shared by every job (all built from Spark's own functions)."""

from keytally.functions.text import (
    WS_CHARS, fold, is_blank, lower_text, normalized_field, split_fields,
    strip_ws, unicode_words, whitespace_tokens,
)
from keytally.functions.time import parse_utc, utc_day, utc_floor, utc_hour
