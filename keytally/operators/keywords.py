"""Keyword tagging (one row per record and matching keyword) and counting.

Two tagging strategies:

* a short keyword *list* becomes literal ``contains`` tests inside a
  ``Generate`` (explode), evaluated in the same code-generated stage as the
  scan, with no join at all;
* a keyword *dictionary table* of any size is matched through one short anchor
  per keyword: an equality join with the text's pieces of that length finds the
  few keywords that are then looked for.  Spark broadcasts the keywords when
  their bytes are under its threshold and shuffles on the anchor otherwise; no
  record is paired with every keyword.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.functions.keywords import clean_keywords, keyword_hits
from keytally.functions.text import strip_ws
from keytally.session import reliable_checkpoint

#: Characters of the piece by which a keyword is found.
ANCHOR_LENGTH = 3


def tag_keywords(df: DataFrame, keywords: Iterable[str], text_col: str = "text",
                 out_col: str = "keyword") -> DataFrame:
    """One row per input row and listed keyword contained in its text."""
    words = clean_keywords(keywords)
    tagged = df.withColumn(out_col, F.explode(keyword_hits(F.col(text_col), words)))
    return tagged.where(F.col(out_col).isNotNull())


def dictionary_keywords(dictionary: DataFrame, keep_topic: bool = False) -> DataFrame:
    """Usable keywords of a dictionary table.

    Active entries only; each keyword is stripped of U+0000..U+0020 and
    lower-cased, blank ones dropped and duplicates merged.  With
    ``keep_topic`` the result is distinct (keyword, topic) pairs for entries
    with a non-NULL topic, so a keyword listed under two topics keeps both.
    """
    kw = F.lower(strip_ws("keyword"))
    active = dictionary.where(F.col("active")).select(kw.alias("keyword"), "topic")
    active = active.where(F.col("keyword") != F.lit(""))
    if keep_topic:
        return active.where(F.col("topic").isNotNull()).distinct()
    return active.select("keyword").distinct()


def require_keywords(keywords: DataFrame) -> int:
    """Count the cleaned keywords; raise when none remains."""
    n = keywords.count()
    if n == 0:
        raise ValueError("the dictionary holds no usable keyword")
    return n


def _pieces(c: Column, places: Iterable[str]) -> Column:
    """Distinct pieces of a text, overlapping ones included, that fit one pattern per character."""
    return F.array_distinct(F.regexp_extract_all(c, F.lit(f"(?s)(?=({''.join(places)}))"), 1))


def _any_of(letters: Iterable[str]) -> str:
    """Pattern of one character out of ``letters``."""
    return f"[{''.join(f'\\x{{{ord(letter):x}}}' for letter in sorted(letters))}]"


def keyword_anchors(keywords: DataFrame) -> DataFrame:
    """``keywords`` with an ``anchor``: of each keyword's pieces the one that the fewest keywords hold.

    Anchors have ``ANCHOR_LENGTH`` characters, or a shorter keyword's own length.
    """
    length = F.length("keyword")
    pieces = F.when(length >= ANCHOR_LENGTH, _pieces(F.col("keyword"), "." * ANCHOR_LENGTH)).otherwise(F.array("keyword"))
    held = keywords.select("keyword").distinct().select("keyword", F.explode(pieces).alias("piece"))
    shared = held.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    anchors = held.join(shared, "piece").groupBy("keyword").agg(F.min(F.struct("n", "piece")).alias("rarest"))
    return keywords.join(anchors, "keyword").select(*keywords.columns, F.col("rarest.piece").alias("anchor"))


def tag_with_dictionary(df: DataFrame, keywords: DataFrame, text_col: str = "text") -> DataFrame:
    """Join records to every dictionary keyword their text contains.

    ``keywords`` must hold a ``keyword`` column of distinct, cleaned words
    (other columns such as ``topic`` ride along).  A text's short pieces find
    the keywords anchored at one of them by an equality join; only these are
    then looked for in the text.  The letters that anchors of each length have
    at each place are read first, so that most pieces are never made.
    """
    anchored = reliable_checkpoint(keyword_anchors(keywords))
    letters = anchored.groupBy(F.length("anchor").alias("length")).agg(*[
        F.collect_set(F.substring("anchor", place, 1)).alias(str(place)) for place in range(1, ANCHOR_LENGTH + 1)])
    pieces = [_pieces(F.col(text_col), map(_any_of, row[1:row["length"] + 1])) for row in letters.collect()]
    # Every piece of the concatenation is distinct already: its parts differ in length.
    found = df.withColumn("_piece", F.explode(F.concat(*pieces) if pieces else F.array().cast("array<string>")))
    return found.join(anchored, found["_piece"] == anchored["anchor"]).where(
        F.col(text_col).contains(F.col("keyword"))).drop("_piece", "anchor")


def count_by_keyword(tagged: DataFrame, keyword_col: str = "keyword",
                     count_col: str = "n_records") -> DataFrame:
    """Records per keyword; partial counts are combined before the shuffle."""
    return tagged.groupBy(keyword_col).agg(F.count(F.lit(1)).alias(count_col))


def order_by_keyword(counts: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Order a keyword report by keyword bytes, ascending."""
    return counts.orderBy(F.col(keyword_col).asc())
