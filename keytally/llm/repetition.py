"""Quality rules on repetition inside a text, found with suffix arrays.

Suffixes of a text's word sequence that start alike are neighbours in its
suffix array, so the longest common prefixes of neighbours give every
maximal repeated run of words.  A text is rejected when such runs cover too
much of it or when one of them is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.columns import with_text_columns
from keytally.llm.words import WHITE_SPACE, batch_words, window_hashes
from keytally.sources.lines import read_table

#: Characters whose frequent use marks markup and debris.
SYMBOLS = b"#*$%&|<>"
#: Deleting these bytes from UTF-8 leaves one byte per code point outside white space.
_NOT_COUNTED = WHITE_SPACE + bytes(range(0x80, 0xC0))


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``words`` and the common prefix length of each suffix with the one before it.

    Ranks of prefixes of 1, 2, 4, ... words are sorted until all differ; the
    kept ranks then give the prefix lengths from the longest power down.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    levels, width = [rank], 1
    while width < n and rank.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64)
        levels.append(rank)
        width *= 2
    order = np.argsort(rank, kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        padded = np.append(levels[level], -1)
        step = (padded[np.minimum(a, n)] == padded[np.minimum(b, n)]) * (1 << level)
        a, b = a + step, b + step
        common[1:] += step
    return order, common


def repeated_runs(words: np.ndarray, min_words: int) -> tuple[int, int]:
    """Words covered by runs of at least ``min_words`` that occur twice or more, and the longest such run."""
    windows = window_hashes(words, min_words)
    if len(np.unique(windows)) == len(windows):
        return 0, 0
    order, common = suffix_array(words)
    longest = np.zeros(len(words), np.int64)
    longest[order] = np.maximum(common, np.append(common[1:], 0))
    starts = np.flatnonzero(longest >= min_words)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + longest[starts], 1)
    return int((np.cumsum(edges[:-1]) > 0).sum()), int(longest.max())


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def with_repetition(docs: DataFrame, text_col: str = "text", min_run: int = 8) -> DataFrame:
    """``docs`` with counts that describe each text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in runs of ``min_run`` or more words that occur
    at least twice, the first included) and ``longest_repeat`` (words).
    Null and empty texts count nothing.  Every text is read whole.
    """

    def start():
        def compute(texts: pa.Array) -> dict:
            raw = texts.to_pylist()
            n_words, covered, longest = [], [], []
            for at, words in batch_words(texts):
                for i in range(len(words.offsets) - 1):
                    own = words.hashes[words.text(i)]
                    runs = repeated_runs(own, min_run)
                    n_words.append(len(own))
                    covered.append(runs[0])
                    longest.append(runs[1])
            return {"n_words": n_words, "word_chars": [len(t.translate(None, _NOT_COUNTED)) for t in raw],
                    "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in raw],
                    "n_dup_lines": [_duplicate_lines(t) for t in raw],
                    "n_repeat_words": covered, "longest_repeat": longest}
        return compute

    return with_text_columns(docs, text_col, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                             "n_repeat_words long, longest_repeat long", start)


def judge_repetition(docs: DataFrame, text_col: str = "text", min_words: int = 20, max_covered_pct: int = 30,
                     max_run: int = 150) -> DataFrame:
    """``with_repetition`` plus the verdict: ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or repeated runs cover
    more than ``max_covered_pct`` percent of them.  ``kept`` texts pass that
    and repeat no run longer than ``max_run`` words.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_covered_pct * F.col("n_words"))
    return with_repetition(docs, text_col).withColumns({
        "base_failed": failed, "kept": ~failed & (F.col("longest_repeat") <= max_run)})


def drop_repetitive(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes ``judge_repetition``, with all their columns."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(text_col).alias("text"))
    return judge_repetition(packed).where("kept").select("row.*")


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and verdict for every document."""
    return judge_repetition(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "longest_repeat")
