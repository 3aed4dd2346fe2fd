"""The keyword count job through real files: semantic cases, report bytes, failures."""

import glob
import os

import pytest

from keytally.operators.records import regex_field_split
from keytally.operators.text import trim_text
from keytally.plans.line_jobs import run_keyword_count_job, run_word_count_job
from keytally.sources.lines import read_text_lines

# Hand-derived cases: lines of an invented comma-separated export, the text
# field index, an optional delimiter, and the whole expected result.
CASES = [
    {"case": "documented_shape", "index": 10, "lines": ["a,b,c,d,e,f,g,h,i,j,Swimming final,boxing", "a,b,c,d,e,f,g,h,i,j,swimming and CYCLING"], "expect": {"cycling": 1, "swimming": 2}},
    {"case": "multiline_record", "index": 1, "lines": ["1,\"great day", "swimming, then boxing\""], "expect": {"boxing": 1}},
    {"case": "header_is_data", "index": 1, "lines": ["id,football_text", "1,football"], "expect": {"football": 2}},
    {"case": "comma_truncates_text", "index": 1, "lines": ["1,\"boxing, then cycling\""], "expect": {"boxing": 1}},
    {"case": "comma_shifts_columns", "index": 2, "lines": ["1,\"Osaka, football fan\",swimming"], "expect": {"football": 1}},
    {"case": "tab_delimiter", "index": 1, "delimiter": "\t", "lines": ["1\tboxing, cycling", "\tboxing"], "expect": {"boxing": 2, "cycling": 1}},
    {"case": "regex_delimiter", "index": 1, "delimiter": "[;:]+", "lines": ["1;:;boxing:cycling"], "expect": {"boxing": 1}},
    {"case": "escaped_pipe", "index": 1, "delimiter": "\\|", "lines": ["1|boxing"], "expect": {"boxing": 1}},
    {"case": "bare_pipe", "index": 1, "delimiter": "|", "lines": ["1|boxing"], "expect": {}},
    {"case": "bare_dot", "index": 1, "delimiter": ".", "lines": ["1.boxing"], "expect": {}},
    {"case": "index_zero", "index": 0, "lines": ["boxing", "cycling,football"], "expect": {"boxing": 1, "cycling": 1}},
    {"case": "short_record", "index": 1, "lines": ["boxing", "1,boxing"], "expect": {"boxing": 1}},
    {"case": "leading_empty_fields", "index": 2, "lines": [",,boxing"], "expect": {"boxing": 1}},
    {"case": "trailing_empty_fields", "index": 2, "lines": ["1,boxing,,", ",,,"], "expect": {}},
    {"case": "blank_lines", "index": 1, "lines": ["", " \t ", "1,cycling"], "expect": {"cycling": 1}},
    {"case": "blank_field", "index": 1, "lines": ["1,,boxing", "2, \t ,boxing"], "expect": {}},
    {"case": "unicode_case", "index": 1, "lines": ["1,BAS\u212aETBALL", "2,BOX\u0130NG", "3,f\u00f3otball"], "expect": {"basketball": 1}},
    {"case": "inside_words", "index": 1, "lines": ["1,unboxing", "2,recycling", "3,troubleshooting", "4,#Footballer"], "expect": {"boxing": 1, "cycling": 1, "football": 1, "shooting": 1}},
    {"case": "no_stemming", "index": 1, "lines": ["1,swim", "2,basket ball"], "expect": {}},
    {"case": "once_per_record", "index": 1, "lines": ["1,boxing boxing BOXING"], "expect": {"boxing": 1}},
    {"case": "duplicate_records", "index": 1, "lines": ["1,boxing", "1,boxing"], "expect": {"boxing": 2}},
    {"case": "all_seven", "index": 1, "lines": ["1,football cycling swimming boxing shooting badminton basketball"], "expect": {"badminton": 1, "basketball": 1, "boxing": 1, "cycling": 1, "football": 1, "shooting": 1, "swimming": 1}},
    {"case": "no_match", "index": 1, "lines": ["1,tennis"], "expect": {}},
    {"case": "empty_file", "index": 1, "lines": [], "expect": {}},
]


def _write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def _report(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return b"".join(open(p, "rb").read() for p in parts)


@pytest.mark.parametrize("case", CASES, ids=[c["case"] for c in CASES])
def test_semantic_case(spark, tmp_out, case):
    src = os.path.join(tmp_out, "in")
    _write(src, "export.csv", "\n".join(case["lines"]).encode("utf-8"))
    out = os.path.join(tmp_out, "out")
    run_keyword_count_job(spark, src, out, case["index"], case.get("delimiter", ","))
    got = {}
    for line in _report(out).decode("utf-8").splitlines():
        k, n = line.split("\t")
        got[k] = int(n)
    assert got == case["expect"]
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_report_bytes_sorted_by_keyword(spark, tmp_out):
    # Made-up export lines from the documented shape.
    src = os.path.join(tmp_out, "in")
    _write(src, "a.csv", "a,b,c,d,e,f,g,h,i,j,Swimming final,boxing\na,b,c,d,e,f,g,h,i,j,swimming and CYCLING".encode())
    out = os.path.join(tmp_out, "out")
    run_keyword_count_job(spark, src, out, 10)
    assert _report(out) == b"cycling\t1\nswimming\t2\n"
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1


def test_existing_output_fails_without_writing(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    _write(src, "a.csv", b"1,boxing")
    out = os.path.join(tmp_out, "out")
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        run_keyword_count_job(spark, src, out, 1)
    assert os.listdir(out) == []


def test_missing_input_fails(spark, tmp_out):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        run_keyword_count_job(spark, os.path.join(tmp_out, "missing"), os.path.join(tmp_out, "out"), 1)


@pytest.mark.parametrize("bad", [None, -1, "x", 1.5, True])
def test_bad_index_rejected_before_reading(spark, tmp_out, bad):
    with pytest.raises(ValueError):
        run_keyword_count_job(spark, os.path.join(tmp_out, "missing"), os.path.join(tmp_out, "out"), bad)


@pytest.mark.parametrize("bad", [[], [" "], "boxing"])
def test_bad_keywords_rejected(spark, tmp_out, bad):
    with pytest.raises(ValueError):
        run_keyword_count_job(spark, os.path.join(tmp_out, "missing"), os.path.join(tmp_out, "out"), 1,
                              keywords=bad)


def test_invalid_delimiter_regex_fails(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    _write(src, "a.csv", b"1,boxing")
    with pytest.raises(Exception):
        run_keyword_count_job(spark, src, os.path.join(tmp_out, "out"), 1, "(")


def test_line_scan_bytes(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    _write(src, "a.csv", bytes.fromhex("EFBBBF680D0A620D630A0A64FF65"))
    got = [r.value for r in read_text_lines(spark, src).collect()]
    assert got == ["h", "b", "c", "", "d\ufffde"]


def test_line_scan_skips_hidden_files(spark, tmp_out):
    import gzip
    src = os.path.join(tmp_out, "in")
    _write(src, "a.csv", b"one\n")
    _write(src, "g.gz", gzip.compress(b"two\n"))
    _write(src, "_x", b"three\n")
    _write(src, ".y", b"four\n")
    got = sorted(r.value for r in read_text_lines(spark, src).collect())
    assert got == ["one", "two"]


def test_regex_field_split_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a,b,,",), (",a",), (",,,",), ("",)], "value string")
    got = [r.fields for r in regex_field_split(df).collect()]
    assert got == [["a", "b"], ["", "a"], [], [""]]


def test_trim_strips_controls_not_nbsp(spark):
    df = spark.createDataFrame([("\t\x00 a\u00a0\x1f\n",)], "text string")
    assert trim_text(df).first().text == "a\u00a0"


def test_word_count_job(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    _write(src, "a.txt", "Boxing, boxing\tboxing\n\u00a0x x\n".encode())
    out = os.path.join(tmp_out, "out")
    run_word_count_job(spark, src, out)
    assert _report(out).decode() == "Boxing,\t1\nboxing\t2\nx\t1\n\u00a0x\t1\n"


def test_empty_result_writes_one_empty_part(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    _write(src, "a.csv", b"1,tennis\n")
    out = os.path.join(tmp_out, "out")
    run_keyword_count_job(spark, src, out, 1)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1 and os.path.getsize(parts[0]) == 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
