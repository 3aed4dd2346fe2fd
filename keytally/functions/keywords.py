"""Keyword matching expressions for short, fixed keyword lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytally.functions.text import WS_CHARS


def clean_keywords(keywords: Iterable[str]) -> list[str]:
    """Strip, lower-case and de-duplicate a keyword list, keeping first order.

    Raises ``ValueError`` for an empty list or a blank entry, before any
    Spark job runs.
    """
    if isinstance(keywords, str):
        raise ValueError("keywords must be a list of strings, not one string")
    cleaned: list[str] = []
    for word in keywords:
        if not isinstance(word, str):
            raise ValueError(f"keyword {word!r} is not a string")
        folded = word.strip(WS_CHARS).lower()
        if not folded:
            raise ValueError("keyword list holds a blank entry")
        if folded not in cleaned:
            cleaned.append(folded)
    if not cleaned:
        raise ValueError("keyword list is empty")
    return cleaned


def keyword_hits(text: Column, keywords: Iterable[str]) -> Column:
    """Array with one NULL-or-keyword slot per keyword.

    Slot k holds keyword k when ``text`` contains it as a substring, else
    NULL.  Exploding this array and dropping NULLs tags a record with each
    keyword at most once; the matching is a plain byte-wise substring test.
    """
    return F.array(*[F.when(text.contains(F.lit(k)), F.lit(k)) for k in keywords])


def matched_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Array of the keywords contained in ``text`` (in list order, no NULLs)."""
    return F.filter(keyword_hits(text, keywords), lambda x: x.isNotNull())


def first_matched_keyword(text: Column, keywords: Iterable[str], default: str | None = None) -> Column:
    """The first keyword of the list contained in ``text``, else ``default``."""
    out = F.lit(default)
    for k in reversed(list(keywords)):
        out = F.when(text.contains(F.lit(k)), F.lit(k)).otherwise(out)
    return out
