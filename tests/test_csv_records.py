"""Quote-aware record rebuilding against a sequential brute-force reader."""

import pytest
from pyspark.sql import functions as F

from csv_reference import read_table_rows
from keytally.plans.exports import ATTACK_HEADER, TWEET_HEADER, attack_records, tweet_records
from keytally.sources.csv_records import rebuild_records, split_record

HEADER = "a,b,c"


def _rebuild(spark, rows, header=HEADER, chunk_bytes=64 << 20):
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, value string")
    recs = rebuild_records(df, header, chunk_bytes).withColumn("fields", split_record(F.col("record")))
    return {(r.file_name, r.byte_offset): (list(r.fields), r.first_line) for r in recs.collect()}


# Invented export lines covering quoting corner cases.
ODD_ROWS = [
    ("f1", 0, "﻿a,b,c"),
    ("f1", 6, '1,"x, y",z'),
    ("f1", 17, '2,"multi'),
    ("f1", 25, ""),
    ("f1", 26, 'line",end'),
    ("f1", 36, "   "),
    ("f1", 40, '3,"say ""hi""",ok'),
    ("f1", 58, '3,"say ""hi""",ok'),
    ("f1", 58, '3,"say ""hi""",ok'),
    ("f1", 80, '4,lone"quote,x'),
    ("f1", 95, '5,"a"b",c'),
    ("f1", 105, '",'),
    ("f1", 108, "tail,"),
    ("f1", 114, '6,"never closed'),
    ("f1", 130, "more text"),
    ("f2", 0, "a,b,c"),
    ("f2", 6, '7,"",'),
    ("f2", 12, '8,"""",x'),
]


@pytest.mark.parametrize("chunk", [64 << 20, 16, 1])
def test_hand_cases_match_brute_force(spark, chunk):
    got = _rebuild(spark, ODD_ROWS, chunk_bytes=chunk)
    assert got == read_table_rows(ODD_ROWS, HEADER)


def test_hand_cases_fields(spark):
    got = _rebuild(spark, ODD_ROWS)
    assert got[("f1", 6)][0] == ["1", "x, y", "z"]
    assert got[("f1", 17)][0] == ["2", "multi\n\nline", "end"]
    assert got[("f1", 58)][0] == ["3", 'say "hi"', "ok"]
    assert got[("f1", 80)][0] == ["4", 'lone"quote', "x"]
    assert got[("f2", 6)][0] == ["7", "", ""]
    assert got[("f2", 12)][0] == ["8", '"', "x"]
    assert ("f1", 0) not in got and ("f1", 36) not in got


@pytest.mark.parametrize("table,header", [("tweet_lines", TWEET_HEADER), ("attack_log_lines", ATTACK_HEADER)])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_tables_match_brute_force(spark, small_dir, odd_dir, table, header, which):
    tables = small_dir if which == "small" else odd_dir
    lines = spark.read.parquet(f"{tables}/{table}.parquet")
    rows = [tuple(r) for r in lines.select("file_name", "byte_offset", "value").collect()]
    for chunk in (64 << 20, 4096):
        recs = rebuild_records(lines, ",".join(header), chunk).withColumn("fields", split_record(F.col("record")))
        got = {(r.file_name, r.byte_offset): (list(r.fields), r.first_line) for r in recs.collect()}
        assert got == read_table_rows(rows, ",".join(header))


def test_typed_parse_and_quarantine(spark):
    # Made-up export records: one valid, one with a bad boolean, one too short.
    head = ",".join(TWEET_HEADER)
    good = ('1,u,,d,2020-01-02 03:04:05,5,6,7,True,2021-08-01 10:00:00,"Hi, all",'
            "\"['A', 'b']\",src,1,2,False")
    bad_type = good.replace("True", "yes")
    rows = [("f", 0, head), ("f", 200, good), ("f", 400, bad_type), ("f", 600, "1,2,3")]
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, value string")
    out = {r.byte_offset: r for r in tweet_records(df).collect()}
    assert out[200].reason is None and out[200].text == "Hi, all" and out[200].hashtags == ["A", "b"]
    assert out[200].user_location is None and out[200].user_verified is True
    assert str(out[200].posted_at) == "2021-08-01 10:00:00"
    assert out[400].reason == "cannot convert user_verified"
    assert out[600].reason.startswith("expected 16 fields")


def test_attack_time_formats(spark):
    # Made-up security events in both time formats and one unparseable date.
    head = ",".join(ATTACK_HEADER)
    base = "{t},10.0.0.1,10.0.0.2,1,2,TCP,60,HTTP,p,1.5,DDoS,sig,Blocked,High,dev,seg,fw"
    rows = [("f", 0, head), ("f", 100, base.format(t="2021-08-01 10:00:00")),
            ("f", 200, base.format(t="2021-08-01T11:00:00Z")), ("f", 300, base.format(t="08/01/2021"))]
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, value string")
    out = {r.byte_offset: r for r in attack_records(df).collect()}
    assert str(out[100].event_time) == "2021-08-01 10:00:00"
    assert str(out[200].event_time) == "2021-08-01 11:00:00"
    assert out[300].reason == "cannot convert event_time"


def test_file_job_matches_table_rebuild(spark, small_dir, tmp_out):
    """Real CSV files: write each export file's lines in offset order, split into
    small input splits, and count quote-aware; equal to the table-based count."""
    import glob
    import os

    from keytally.plans.exports import csv_keyword_count, run_csv_keyword_count_job
    lines = spark.read.parquet(f"{small_dir}/tweet_lines.parquet").dropDuplicates(["file_name", "byte_offset"])
    src = os.path.join(tmp_out, "files")
    os.makedirs(src)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.byte_offset, r.value))
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        with open(os.path.join(src, f"export_{i}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write("".join(v + "\n" for _, v in sorted(rows)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        out = os.path.join(tmp_out, "out")
        run_csv_keyword_count_job(spark, src, out)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {}
    for p in glob.glob(os.path.join(out, "part-*")):
        for line in open(p, encoding="utf-8").read().splitlines():
            k, n = line.split("\t")
            got[k] = int(n)
    expected = {r.keyword: r.n_records for r in csv_keyword_count(spark, small_dir).collect()}
    assert got == expected


def _py_tweet(fields):
    """Plain-Python typed conversion of one 16-field tweet record (None when it fails)."""
    import datetime as dt
    import re
    vals = [f if f != "" else None for f in fields]

    def integer(v):
        if v is None:
            return True, None
        if not re.fullmatch(r"-?[0-9]+", v) or not -2 ** 63 <= int(v) < 2 ** 63:
            return False, None
        return True, int(v)

    def boolean(v):
        return (v in (None, "True", "False")), {"True": True, "False": False}.get(v)

    def stamp(v):
        if v is None:
            return True, None
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
            return False, None
        try:
            return True, dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    conv = {0: integer, 4: stamp, 5: integer, 6: integer, 7: integer, 8: boolean, 9: stamp,
            13: integer, 14: integer, 15: boolean}
    out = []
    for i, v in enumerate(vals):
        if i == 11:
            out.append(re.findall(r"'([^']*)'", v) if v is not None and v.strip(" \t\r\n") else [])
        elif i in conv:
            ok, x = conv[i](v)
            if not ok:
                return None
            out.append(x)
        else:
            out.append(v)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_typed_tweets_match_python(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    lines = spark.read.parquet(f"{tables}/tweet_lines.parquet")
    rows = [tuple(r) for r in lines.select("file_name", "byte_offset", "value").collect()]
    expected = {}
    for key, (fields, _) in read_table_rows(rows, ",".join(TWEET_HEADER)).items():
        typed = _py_tweet(fields) if len(fields) == 16 else None
        if typed is not None:
            expected[key] = typed
    got = {}
    for r in tweet_records(lines).where("reason IS NULL").collect():
        d = r.asDict()
        got[(d["file_name"], d["byte_offset"])] = [d[c] for c in (
            "tweet_id", "user_name", "user_location", "user_description", "user_created", "user_followers",
            "user_friends", "user_favourites", "user_verified", "posted_at", "text", "hashtags", "source",
            "retweets", "favorites", "is_retweet")]
    assert got == expected
