"""Reports over export lines against a plain sequential reader."""

import re
from collections import Counter

import pytest

from compare import rows_of
from csv_reference import WS, read_table_rows
from keytally.plans import exports


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def lines_of(spark, tables, name):
    rows = spark.read.parquet(f"{tables}/{name}.parquet").select("file_name", "byte_offset", "value").collect()
    return [tuple(row) for row in rows]


def test_split_divergence(spark, tables):
    expected = {}
    records = read_table_rows(lines_of(spark, tables, "tweet_lines"), ",".join(exports.TWEET_HEADER))
    for (file_name, _), (fields, first_line) in records.items():
        if len(fields) == 16:
            naive = re.sub(",+$", "", first_line).split(",")
            same = len(naive) > 10 and naive[10].strip(WS).lower() == fields[10].strip(WS).lower()
            n, apart = expected.get(file_name, (0, 0))
            expected[file_name] = n + 1, apart + (not same)
    assert rows_of(exports.split_divergence_audit(spark, tables).collect()) == rows_of(
        (name, *counts) for name, counts in expected.items())


def test_attack_type_frequency(spark, tables):
    records = read_table_rows(lines_of(spark, tables, "attack_log_lines"), ",".join(exports.ATTACK_HEADER))
    expected = Counter(fields[10].strip(WS).lower() or None for fields, _ in records.values() if len(fields) == 17)
    assert rows_of(exports.attack_type_frequency(spark, tables).collect()) == rows_of(expected.items())
