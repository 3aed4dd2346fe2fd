import math
import random

import numpy as np
import pytest

from keytally.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """Codes and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, _, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    codes, books, errors = [""] * len(kept), [], [0] * len(kept)
    for part in range(parts):
        cut = [v[part * width:(part + 1) * width] for _, v in kept]
        book = [list(v) for v in cut[:entries]]
        for turn in range(rounds + 1):
            far = [[sum((x - y) ** 2 for x, y in zip(v, entry)) for entry in book] for v in cut]
            near = [d.index(min(d)) for d in far]
            for k in range(len(book) if turn < rounds else 0):
                own = [v for v, n in zip(cut, near) if n == k]
                book[k] = [sum(column) // len(own) for column in zip(*own)] if own else book[k]
        codes = [code + f"{n:02x}" for code, n in zip(codes, near)]
        errors = [error + min(d) for error, d in zip(errors, far)]
        books.append(book)
    return [(i, code, error) for (i, _), code, error in zip(kept, codes, errors)], books


def vectors():
    pick = random.Random(5)
    rows = [(i, [pick.gauss(0, 0.2) for _ in range(8)], i % 3, "x") for i in range(160)]
    rows += [(200 + i, rows[7][1], None, None) for i in range(60)]
    return rows + [(-1, None, 1, None), (-2, [float("nan")] * 8, 1, None), (-3, [None] * 8, 1, None),
                   (-4, [float("-inf")] + [0.0] * 7, 1, None), (300, [-0.0] * 8, 1, None)]


@pytest.mark.parametrize("entries", [5, 256])
def test_codes_equal_a_plain_search(spark, entries):
    frame = spark.createDataFrame(vectors(), SCHEMA)
    rows = [(r.vec_id, r.embedding, r.label, r.code) for r in frame.collect()]
    codes, books = compress_vectors(frame, parts=2, entries=entries, rounds=3)
    expected, expected_books = plain_codes(rows, 2, entries, 3)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == expected
    assert books.tolist() == expected_books


def test_huge_components_and_other_lengths(spark):
    rows = [(1, [1e38, -1e38], 0, None), (2, [-1e38, 1e38], 0, None), (3, [1.0], 0, None)]
    codes, _ = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=1)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == [(1, "00", 0), (2, "01", 0), (3, None, None)]


def test_no_vectors(spark):
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.collect() == [] and not np.size(books)
