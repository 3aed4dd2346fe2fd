"""Property tests of the keyword count against a plain Python model of the job."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from keytally import DEFAULT_KEYWORDS
from keytally.plans.line_jobs import count_keyword_lines

WS = "".join(chr(c) for c in range(0x21))
# Made-up fragments that make keywords appear, break, change case or hide in words.
PIECES = ["boxing", "BOXING", "unboxing", "swim", "ming", "cycling", "Foot", "ball", "shooting",
          "badminton", "basketball", ",", ",,", " ", "\t", "\u00a0", "\u0130", "\u212a", "x", "\"", ""]

lines_strategy = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=40)


def expected_counts(lines, index):
    counts = Counter()
    for line in lines:
        parts = line.split(",")
        if len(parts) <= index:
            continue
        text = parts[index].strip(WS).lower()
        if not text:
            continue
        for k in DEFAULT_KEYWORDS:
            if k in text:
                counts[k] += 1
    return dict(counts)


def _counts(spark, lines, index, partitions=3):
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(partitions)
    return {r.keyword: r.n_records for r in count_keyword_lines(df, index=index).collect()}


@settings(max_examples=15, deadline=None)
@given(lines=lines_strategy, index=st.integers(min_value=0, max_value=3))
def test_counts_match_python_model(spark, lines, index):
    assert _counts(spark, lines, index) == expected_counts(lines, index)


@settings(max_examples=8, deadline=None)
@given(a=lines_strategy, b=lines_strategy)
def test_counts_add_over_concatenated_inputs(spark, a, b):
    left, right, both = _counts(spark, a, 1), _counts(spark, b, 1), _counts(spark, a + b, 1, 5)
    assert both == dict(Counter(left) + Counter(right))
    assert all(n <= len(a) + len(b) for n in both.values())


@settings(max_examples=8, deadline=None)
@given(lines=lines_strategy)
def test_repeating_a_keyword_changes_nothing(spark, lines):
    doubled = [line + " boxing boxing" if line.count(",") == 0 else line for line in lines]
    once = [line + " boxing" if line.count(",") == 0 else line for line in lines]
    assert _counts(spark, doubled, 0) == _counts(spark, once, 0)
