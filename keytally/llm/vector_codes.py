"""Compress vectors to one byte per part by codebooks learned from all of them.

Components are whole numbers.  A batch keeps a dictionary of the distinct
values of each dimension, and tabulates the squared difference of every such
value to all codebook entries once.  A part's distances to all entries are then
rows of these tables, gathered by the components' dictionary codes and added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.columns import send_package
from keytally.session import reliable_checkpoint
from keytally.sources.lines import read_table

#: Rows whose distances to all entries are held at a time.
ROWS_AT_ONCE = 1024


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the components as whole numbers ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), vector.alias("vector")).where(
        finite).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))


def _matrix(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of ``width`` components as rows, and which rows of the batch they are.

    Components so large that squared distances would pass 64 bits are held at
    the largest that don't.
    """
    sizes = np.diff(column.offsets.to_numpy())
    fitting = np.flatnonzero(sizes == width)
    most = isqrt(2**62 // max(width, 1)) // 2
    flat = column.flatten().to_numpy()[np.repeat(sizes == width, sizes)]
    return np.clip(flat.reshape(len(fitting), width), -most, most), fitting


def nearest_entries(rows: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest codebook entry (the first of equals) and its squared distance.

    ``codebooks`` has the axes part, entry and position within the part.
    """
    parts, entries, width = codebooks.shape
    codes, errors = np.zeros((len(rows), parts), np.int64), np.zeros((len(rows), parts), np.int64)
    if not width or not len(rows):
        return codes, errors
    spread = max(int(rows.max()), int(codebooks.max())) - min(int(rows.min()), int(codebooks.min()))
    kind = np.int32 if spread * spread * width < 2**31 else np.int64
    sums, gathered = np.empty((2, ROWS_AT_ONCE, entries), kind)
    for part in range(parts):
        coded = []
        for place in range(width):
            values, value_codes = np.unique(rows[:, part * width + place], return_inverse=True)
            table = (values[:, None] - codebooks[part, :, place]).astype(kind)
            coded.append((value_codes, table * table))
        for at in range(0, len(rows), ROWS_AT_ONCE):
            n = min(ROWS_AT_ONCE, len(rows) - at)
            total, added = sums[:n], gathered[:n]
            for place, (value_codes, table) in enumerate(coded):
                np.take(table, value_codes[at:at + n], axis=0, out=added if place else total, mode="clip")
                if place:
                    total += added
            best = total.argmin(axis=1)
            codes[at:at + n, part], errors[at:at + n, part] = best, total[np.arange(n), best]
    return codes, errors


def _improved(kept: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            rows, _ = _matrix(batch.column(0), parts * width)
            codes, _ = nearest_entries(rows, codebooks)
            for part in range(parts):
                order = np.argsort(codes[:, part], kind="stable")
                used, first, n = np.unique(codes[order, part], return_index=True, return_counts=True)
                if len(used):
                    own = rows[order, part * width:(part + 1) * width]
                    counts[part * entries + used] += n
                    sums[part * entries + used] += np.add.reduceat(own, first, axis=0)
        used = np.flatnonzero(counts)
        values = np.column_stack([counts[used], sums[used]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))),
             pa.array(values.reshape(-1))], names=["entry", "place", "value"])

    sums = kept.select("vector").mapInArrow(add_up, "entry long, place long, value long").groupBy(
        "entry", "place").agg(F.sum("value").alias("value")).toPandas()
    table = np.zeros((parts * entries, width + 1), np.int64)
    table[sums["entry"], sums["place"]] = sums["value"]
    used = table[:, 0] > 0
    better = codebooks.reshape(parts * entries, width).copy()
    better[used] = table[used, 1:] // table[used, :1]
    return better.reshape(codebooks.shape)


def learn_codebooks(kept: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks from the vectors with the smallest ids, improved ``rounds`` times over all vectors.

    The driver holds ``entries`` vectors at most.
    """
    first = [row["vector"] for row in kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    width = len(first[0]) if first else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    first = [vector for vector in first if len(vector) == width]
    most = isqrt(2**62 // max(width, 1)) // 2
    codebooks = np.clip(np.array(first, np.int64).reshape(len(first), parts, width // parts), -most, most)
    codebooks = codebooks.transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = _improved(kept, codebooks)
    return codebooks


def encode_vectors(kept: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error`` of every vector."""
    parts, _, width = codebooks.shape
    types = {field.name: field.dataType.simpleString() for field in kept.schema}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, fitting = _matrix(batch.column(2), parts * width)
            codes, errors = nearest_entries(rows, codebooks)
            texts, totals = np.full(batch.num_rows, None), np.full(batch.num_rows, None)
            texts[fitting] = [code.tobytes().hex() for code in codes.astype(np.uint8)]
            totals[fitting] = errors.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(totals, pa.int64())],
                names=["vec_id", "label", "code", "error"])

    return kept.select("vec_id", "label", "vector").mapInArrow(
        encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks to read them with (part, entry, position).

    Codebooks start as the vectors with the smallest ids and take ``rounds``
    rounds over all vectors; an entry that no part is nearest to stays.  Rows
    with a null vector, or null or non-finite components in it, are left out.
    A vector of another length than that with the smallest id takes no part and
    has a null code.  Repeated rows count each; other columns are not kept.  An
    empty table gives no rows and empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code of one byte names 256 entries at most")
    send_package(vectors.sparkSession)
    kept = reliable_checkpoint(whole_vectors(vectors, id_col, vector_col, label_col, scale))
    codebooks = learn_codebooks(kept, parts, entries, rounds)
    return encode_vectors(kept, codebooks), codebooks


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    codes = reliable_checkpoint(codes)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of_label"]), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
