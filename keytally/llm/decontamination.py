"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, units and names turn into typed
placeholders.  Windows of template words are joined by hash, and a match
counts only if the values behind the placeholders correspond one to one
along the question.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.columns import send_package
from keytally.llm.words import Words, batch_words, byte_set, window_hashes
from keytally.session import reliable_checkpoint
from keytally.sources.lines import read_table

#: Bits (a power of two) of the fixed-size filter that keeps windows no question has out of the shuffle.
FILTER_BITS = 1 << 22
#: Words that say what a number before them counts.
UNITS = ("mm cm m km metre metres meter meters mile miles inch inches ft foot feet yard yards mg g kg gram grams "
         "kilogram kilograms ton tons lb lbs pound pounds ounce ounces ml l litre litres liter liters gallon gallons s "
         "second seconds minute minutes h hour hours day days week weeks month months year years percent degree "
         "degrees dollar dollars cent cents euro euros kmh mph").split()

_DIGITS = b"0123456789"
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_BETWEEN = ~byte_set(_DIGITS + _LETTERS)
_IS_DIGIT = byte_set(_DIGITS)
_IS_CAPITAL = byte_set(bytes(range(65, 91)))
_ENDS_SENTENCE = byte_set(b".!?:|\n\"")
_JOINS_DIGITS = byte_set(b".,:/")
_NUMBER, _UNIT, _NAME = (np.uint64(n) for n in (1, 2, 3))
_UNIT_HASHES = next(batch_words(pa.array([" ".join(UNITS).encode()]), True))[1].hashes


def _sums(marks: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(marks)])


def template(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template of each text: word codes, the value hash of each placeholder (0 elsewhere), word places, text starts.

    Words are runs of letters and digits, A-Z as a-z.  Runs of digits, joined
    by single ``. , : /``, are numbers; a listed unit after a number is a
    unit; a capitalised word inside a sentence is a name.
    """
    data, starts, ends, n = words.data, words.starts, words.ends, len(words.starts)
    if n == 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64), np.zeros(len(words.first), np.int64))
    digits, capitals = _sums(_IS_DIGIT[data]), _sums(_IS_CAPITAL[data])
    number = digits[ends] - digits[starts] == ends - starts
    head = np.zeros(n, bool)
    head[words.first[:-1][words.first[:-1] < n]] = True
    before = np.concatenate([[0], ends[:-1]])
    joined = number & ~head & (starts == before + 1) & _JOINS_DIGITS[data[before]]
    joined[1:] &= number[:-1]
    joined[0] = False
    stops = _sums(_ENDS_SENTENCE[data])
    inside = ~head & (stops[starts] == stops[before])
    name = inside & _IS_CAPITAL[data[starts]] & (capitals[ends] - capitals[starts] == 1) & (ends - starts > 1)
    unit = np.zeros(n, bool)
    after = np.flatnonzero(number[:-1] & ~head[1:]) + 1
    unit[after] = np.isin(words.hashes[after], _UNIT_HASHES)
    codes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words.hashes)))
    # A number's value is all its digits.
    kept = np.flatnonzero(~joined)
    values = np.where(number | unit | name, words.hashes, np.uint64(0))
    if len(kept) < n:
        values = np.add.reduceat(values * (1 + 2 * joined.astype(np.uint64)), kept)
    return codes[kept], values, kept, np.searchsorted(kept, words.first)


def _hashed_windows(codes: np.ndarray, values: np.ndarray, bounds: np.ndarray, size: int,
                    width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, text and hash of every window of ``size`` template words inside one text.

    Templates with fewer plain words than half of ``width`` fit almost
    anything, so the hashes of such windows cover the values too: only exact
    copies are equal.
    """
    at = np.arange(max(0, len(codes) - size + 1))
    text = np.searchsorted(bounds, at, side="right") - 1
    plain = _sums(values == 0)
    vague = 2 * (plain[at + size] - plain[at]) < width
    hashes = np.where(vague, window_hashes(codes + values, size), window_hashes(codes, size))
    inside = at + size <= bounds[text + 1]
    return at[inside], text[inside], hashes[inside]


def _other_heads(codes: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The templates with the first word of each text as a name and as a unit, which it can be after other words."""
    heads = bounds[:-1][np.diff(bounds) > 0]
    heads = heads[values[heads] == 0]
    for kind in (_NAME, _UNIT):
        other, held = codes.copy(), values.copy()
        other[heads], held[heads] = kind, codes[heads]
        yield other, held


def template_windows(texts: DataFrame, id_col: str, text_col: str, width: int, sizes: list[int] | None = None,
                     allowed: np.ndarray | None = None) -> DataFrame:
    """Windows of template words: ``id``, ``at``, ``hash``, ``values``, ``n_words`` of the text and ``same_head``.

    ``values`` holds a hash for each placeholder of the window, in order.
    Documents have windows of all ``sizes``; ``allowed`` are the filter bits
    of the hashes worth returning.  Without ``sizes`` the texts are questions:
    their windows have ``width`` words, or all words of a shorter question.
    The first window then also comes with its first word as a placeholder;
    ``same_head`` says that only the same word may stand there.
    """
    send_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, words in batch_words(batch.column(1).fill_null(b""), True, _BETWEEN):
                codes, values, _, bounds = template(words)
                n_words = np.diff(bounds)
                forms = [(codes, values, False)]
                if sizes is None:
                    forms += [(*form, True) for form in _other_heads(codes, values, bounds)]
                for size in range(1, width + 1) if sizes is None else sizes:
                    for codes, values, same_head in forms:
                        at, text, hashes = _hashed_windows(codes, values, bounds, size, width)
                        good = np.ones(len(at), bool)
                        if sizes is None:
                            good = np.minimum(n_words[text], width) == size
                        if same_head:
                            good &= at == bounds[text]
                        if allowed is not None:
                            slot = hashes & np.uint64(FILTER_BITS - 1)
                            good &= (allowed[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
                        at, text, hashes = at[good], text[good], hashes[good]
                        held = [values[a:a + size] for a in at]
                        yield pa.RecordBatch.from_arrays([
                            ids.take(pa.array(first + text)), pa.array(at - bounds[text], pa.int64()),
                            pa.array(hashes.view(np.int64)),
                            pa.array([v[v != 0].view(np.int64) for v in held], pa.list_(pa.int64())),
                            pa.array(n_words[text], pa.int64()), pa.array(np.full(len(at), same_head))],
                            names=["id", "at", "hash", "values", "n_words", "same_head"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, f"id {kind}, at long, hash long, values array<long>, n_words long, same_head boolean")


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """The fixed-size filter that holds every hash of ``windows``."""
    slot = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = windows.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for row in rows:
        bits[row["part"]] = row["bits"]
    return bits.view(np.uint64)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               width: int = 8, min_words: int = 13, least_words: int = 1) -> DataFrame:
    """Documents that hold benchmark questions, with the questions' ids.

    Returns ``doc_id``, ``item_ids``, ``matched_words`` (of the best match)
    and ``changed`` (a number, name or unit differs in it).  A question
    counts when at least ``min_words`` of its template words, or all if it has
    fewer, occur in one piece and each placeholder value of the question
    stands for one value of the document and the other way round.  Where a
    question has fewer than ``width / 2`` plain words in a window, only the
    same values count.  Questions of fewer than ``width`` words match as a
    whole, however short; those of fewer than ``least_words`` are not looked for.
    Null and empty texts match nothing.  Rows with one ``doc_id`` are one document.
    """
    items = reliable_checkpoint(template_windows(benchmark, "item_id", "text", width).where(
        F.col("n_words") >= least_words))
    size = F.least(F.lit(width), F.col("n_words"))
    sizes = [row["size"] for row in items.select(size.alias("size")).distinct().collect()]  # at most ``width`` rows
    found = template_windows(docs, id_col, text_col, width, sizes, _filter_bits(items))
    same_head = F.get("d.values", F.lit(0)) == F.get("i.values", F.lit(0))
    pairs = found.alias("d").join(
        items.alias("i"), (F.col("d.hash") == F.col("i.hash")) & (~F.col("i.same_head") | same_head)).select(
        F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), F.col("i.at").alias("at"), "i.n_words",
        (F.col("d.at") - F.col("i.at")).alias("shift"),
        F.arrays_zip(F.col("i.values").alias("asked"), F.col("d.values").alias("said")).alias("slots"))
    # Windows of one piece share the distance between the places in document and question, and leave no gap.
    by_place = Window.partitionBy("doc_id", "item_id", "shift").orderBy("at")
    pieces = pairs.withColumn("piece", F.col("at") - F.dense_rank().over(by_place))
    runs = pieces.groupBy("doc_id", "item_id", "shift", "piece", "n_words").agg(
        (F.count_distinct("at") + F.first(size) - 1).alias("matched_words"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    n = F.size("slots")
    one_to_one = (F.size(F.array_distinct(F.col("slots.asked"))) == n) & (
        F.size(F.array_distinct(F.col("slots.said"))) == n)
    changed = F.exists("slots", lambda s: s["asked"] != s["said"])
    leaks = runs.where(one_to_one & (F.col("matched_words") >= F.least(F.lit(min_words), F.col("n_words"))))
    return leaks.withColumn("changed", changed).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("matched_words").alias("matched_words"),
        F.max_by("changed", "matched_words").alias("changed"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question, with all their columns.

    Questions of fewer than ``least_words`` template words, such as "Yes", also
    stand in ordinary texts and remove nothing.  Rows are judged by their texts,
    so ids may be null or repeated.
    """
    digest = F.md5("text")
    leaks = find_leaks(docs.select(digest.alias("digest"), "text"), benchmark, "digest", least_words=least_words)
    return docs.join(leaks.select(F.col("doc_id").alias("leaked")), F.md5(docs["text"]) == F.col("leaked"), "left_anti")


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold questions of the benchmark."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
