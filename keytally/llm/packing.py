"""Concatenate tokenized texts and cut the stream into sequences of one length.

Two passes replace a global running sum: every task numbers the tokens it
writes, then the totals per task are summed over the few tasks, which gives
each document its place in the whole stream.  A document that crosses the end
of a sequence goes on in the next one.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keytally.llm.columns import kept_in_stage, with_text_columns
from keytally.session import scratch_path
from keytally.sources.lines import read_table

WORDS_KEPT = 250_000
#: Words that a tokenizer's normaliser and splitter treat letter by letter.
_PLAIN = regex.compile(r"[!-;=-~À-ÖØ-öø-įı-ž]+")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one after U+00FF."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class _Kept(dict):
    """A dict that makes missing values; when full, it keeps those that are asked for again."""

    def __init__(self, make, most: int):
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class WordTokenizer:
    """Token ids of a text, word by word, as packed little-endian 32-bit numbers.

    For vocabularies that drop white space a text's ids are its words' ids one
    after the other, so each distinct word is encoded once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.letters = dict(enumerate(_byte_letters()))
        self.pieces = _Kept(self._piece, WORDS_KEPT)
        self.words = _Kept(self._word, WORDS_KEPT)

    def _piece(self, piece: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
        return np.array([t.id for t in tokens], "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if _PLAIN.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, self.split(text.lower())))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: bytes) -> bytes:
        if b"<|" not in text:  # special tokens are the only words whose capitals count
            text = text.lower()
        return b"".join(map(self.words.__getitem__, text.split()))


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a stage in a Python worker, with the words it has seen."""
    return kept_in_stage(WordTokenizer, path)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (packed 32-bit, ending in ``end_id``), ``doc_tokens`` and ``tokens_before``.

    ``tokens_before`` counts the tokens that the same task made earlier.
    """
    end = np.array([end_id], "<u4").tobytes()

    def start():
        tokenizer = word_tokenizer(tokenizer_file)
        total = 0

        def compute(texts: pa.Array) -> dict:
            nonlocal total
            ids = [tokenizer.ids(t) + end for t in texts.to_pylist()]
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            return {"ids": ids, "doc_tokens": sizes, "tokens_before": before}
        return compute

    return with_text_columns(docs, text_col, "ids binary, doc_tokens long, tokens_before long", start)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, length: int = 4096,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all texts, laid end to end in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset`` (its
    place in the sequence) and ``continues`` (its document goes on in the next
    sequence).  Only the last sequence can be shorter.  A null or empty text is
    its end token alone; repeated rows are packed each.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "tokens")
    tokenize(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), tokenizer_file,
             end_id).drop("text").withColumn("task", F.spark_partition_id()).write.option(
        "compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    # One row per task that wrote tokens, whatever the number of documents.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tokens.groupBy("task").agg(F.sum("doc_tokens").alias("n")).select(
        "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("task_start"))
    placed = tokens.join(F.broadcast(tasks), "task").withColumn("at", F.col("task_start") + F.col("tokens_before"))
    at, size = F.col("at"), F.col("doc_tokens")

    def piece(sequence):
        first = F.greatest(sequence * length, at)
        last = F.least((sequence + 1) * length, at + size)
        return F.struct((first - at).alias("start"), (last - first).alias("length"),
                        F.substring("ids", ((first - at) * 4 + 1).cast("int"), ((last - first) * 4).cast("int"))
                        .alias("ids"),
                        sequence.alias("sequence_id"), (first - sequence * length).alias("offset"),
                        (last < at + size).alias("continues"))

    sequences = F.sequence(F.floor(at / length), F.floor((at + size - 1) / length))
    return placed.select("doc_id", "doc_tokens", F.explode(F.transform(sequences, piece)).alias("piece")).select(
        "doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset",
        "piece.continues")


def default_tokenizer() -> str:
    """Path of the word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    return pack(read_table(spark, tables_dir, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "continues")
