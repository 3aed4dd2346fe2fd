"""Dictionary matching against a plain substring test, for small, large and empty dictionaries."""

import random

import pytest

from keytally.operators.keywords import count_by_keyword, dictionary_keywords, tag_with_dictionary
from keytally.plans.line_jobs import count_dictionary_lines, keyword_coverage, topic_line_counts

DICTIONARY = "entry_id long, keyword string, topic string, active boolean"


def counts(spark, texts, words):
    text = spark.createDataFrame([(t,) for t in texts], "text string")
    tagged = tag_with_dictionary(text, spark.createDataFrame([(w,) for w in words], "keyword string"))
    return {r.keyword: r.n_records for r in count_by_keyword(tagged).collect()}


def plain_counts(texts, words):
    found = {word: sum(word in text for text in texts if text) for word in words}
    return {word: n for word, n in found.items() if n}


def test_odd_keywords(spark):
    texts = ["a", "aaaa", "x]^-\\y", "boxing and unboxing", "😀😀 ok", "line\nbreak", "", None, "水泳と水", "the the the"]
    words = ["a", "aa", "aaa", "aaaa", "]^", "^-\\", "-\\y", "😀", "😀😀", "😀 ok", "e\nb", "水", "水泳", "the", "box", "oxi"]
    assert counts(spark, texts, words) == plain_counts(texts, words)


def test_twenty_thousand_keywords(spark):
    pick = random.Random(1)
    syllables = ["ba", "ing", "tor", "ne", "swi", "l", "ou", "ß", "ré", "k "]
    words = list({"".join(pick.choices(syllables, k=pick.randrange(3, 7))) for _ in range(45_000)})[:20_000]
    texts = ["".join(pick.choices(syllables, k=30)) for _ in range(150)]
    assert len(words) == 20_000
    assert counts(spark, texts, words) == plain_counts(texts, words)


def test_no_usable_keyword(spark):
    lines = spark.createDataFrame([(",".join(["x"] * 12),)], "value string")
    for rows in ([], [(1, " ", "sport", True), (2, "x", "sport", False)]):
        dictionary = spark.createDataFrame(rows, DICTIONARY)
        assert keyword_coverage(lines, dictionary).collect() == []
        assert topic_line_counts(lines.withColumnRenamed("value", "text"), dictionary).collect() == []
        with pytest.raises(ValueError):
            count_dictionary_lines(lines, dictionary)
    untold = spark.createDataFrame([(1, "x", None, True)], DICTIONARY)
    assert topic_line_counts(lines.withColumnRenamed("value", "text"), untold).collect() == []
    assert dictionary_keywords(untold).count() == 1
