"""Remove passages that repeat an earlier document, sentence by sentence.

Every run of consecutive sentences is hashed and all runs are compared over
the whole corpus.  The first occurrence of a run stays; sentences that any
other occurrence covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.columns import send_package
from keytally.llm.words import Words, batch_words, byte_set, span_hashes
from keytally.sources.lines import read_table

_STOPS = byte_set(b".!?")
_CLOSING = byte_set(b"\"')]")
_LINE_END = byte_set(b"\n")


def sentence_starts(words: Words) -> np.ndarray:
    """Index of the first word of every sentence, in all texts of ``words``.

    A sentence ends after a word that ends in ``. ! ?`` (quotes or brackets
    may follow), at the end of a line and at the end of the text.
    """
    n = len(words.starts)
    if n == 0:
        return np.zeros(0, np.int64)
    last = words.data[words.ends - 1]
    before = words.data[np.maximum(words.ends - 2, words.starts)]
    lines = np.concatenate([[0], np.cumsum(_LINE_END[words.data])])
    starts = np.ones(n, bool)
    starts[1:] = (_STOPS[last] | (_CLOSING[last] & _STOPS[before]))[:-1] | (
        lines[words.starts[1:]] > lines[words.ends[:-1]])
    starts[words.first[:-1][words.first[:-1] < n]] = True
    return np.flatnonzero(starts)


def sentence_runs(docs: DataFrame, sentences: int, min_words: int) -> DataFrame:
    """Hash of every run of consecutive sentences: ``doc_id, key, at, n, hash``.

    A run starts at sentence ``at`` and takes ``n`` sentences: ``sentences``, or
    as many more as it needs to have ``min_words`` words.  The shortest run
    from each sentence on and the shortest one up to each sentence are taken,
    so that together they cover a repeated passage to both of its ends.  A
    sentence of twice that length is also a run by itself, and so is a text
    that is too short for any other run.
    """
    send_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in batch_words(batch.column(2).fill_null(b""), True):
                starts = sentence_starts(words)
                bounds = np.searchsorted(starts, words.first)
                cuts = np.append(starts, len(words.starts))
                at = np.arange(len(starts))
                text = np.searchsorted(bounds, at, side="right") - 1
                low, high = bounds[text], bounds[text + 1]
                end = np.maximum(at + sentences, np.searchsorted(cuts, starts + min_words))
                begin = np.minimum(at + 1 - sentences, np.searchsorted(cuts, cuts[1:] - min_words, side="right") - 1)
                pairs = [(at, end, end <= high), (begin, at + 1, begin >= low),
                         (at, at + 1, np.diff(cuts) >= 2 * min_words), (at, high, (at == low) & (end > high))]
                # Each run once, in order.
                at, end = np.divmod(np.unique(np.concatenate(
                    [(a * len(cuts) + b)[good] for a, b, good in pairs])), len(cuts))
                text = np.searchsorted(bounds, at, side="right") - 1
                rows = pa.array(first + text)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at - bounds[text]),
                    pa.array(end - at), pa.array(span_hashes(words.hashes, cuts[at], cuts[end]).view(np.int64))],
                    names=["doc_id", "key", "at", "n", "hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "key", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, key long, at long, n long, hash long")


def _without_runs(docs: DataFrame) -> DataFrame:
    """``docs`` without the sentences that its ``runs`` (first sentence and number of sentences) cover."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null(b"")
            runs = batch.column("runs").to_pylist()
            out, total, removed = [], [], []
            for first, words in batch_words(texts):
                starts = sentence_starts(words)
                bounds = np.searchsorted(starts, words.first)
                for i in range(len(words.offsets) - 1):
                    cut = np.append(words.starts[starts[bounds[i]:bounds[i + 1]]], words.offsets[i + 1])
                    gone = np.zeros(len(cut) - 1, bool)
                    for run in runs[first + i]:
                        gone[run["at"]:run["at"] + run["n"]] = True
                    whole = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes()
                    cut -= words.offsets[i]
                    out.append(whole[:cut[0]] + b"".join(
                        whole[a:b] for a, b, g in zip(cut[:-1], cut[1:], gone, strict=True) if not g))
                    total.append(len(gone))
                    removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out, pa.binary()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64()), batch.column("first_doc_ids")],
                names=["doc_id", "text", "n_sentences", "n_removed", "first_doc_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary"), "runs", "first_doc_ids").mapInArrow(
        cut_out, f"doc_id {kind}, text binary, n_sentences long, n_removed long, first_doc_ids array<{kind}>").withColumn(
        "text", F.col("text").cast("string"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: int = 2,
                   min_words: int = 20) -> DataFrame:
    """Documents that repeat passages of earlier ones, without those passages.

    Returns ``doc_id``, the remaining ``text``, ``n_sentences``,
    ``n_removed`` and ``first_doc_ids`` (where the removed passages stay).
    Earlier means a smaller ``doc_id`` (null first), then an earlier place in
    the text, so a passage repeated inside one text also goes.  Documents
    that repeat nothing are not returned; null and empty texts never are.
    Rows that are equal in id and text are one document.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("key"))
    runs = sentence_runs(docs, sentences, min_words)
    place = F.struct("doc_id", "key", "at")
    repeated = runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first != last").drop("last")
    later = runs.join(repeated, "hash").where(place != F.col("first")).groupBy("doc_id", "key").agg(
        F.collect_set(F.struct("at", "n")).alias("runs"), F.sort_array(F.collect_set("first.doc_id")).alias("first_doc_ids"))
    hit = docs.alias("d").join(later.alias("l"), F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) &
                               (F.col("d.key") == F.col("l.key"))).select("d.doc_id", "text", "runs", "first_doc_ids")
    return _without_runs(hit)


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of earlier documents, and what is left of them."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
