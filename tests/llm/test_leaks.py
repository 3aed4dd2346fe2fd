"""Leaked questions against a plain comparison of every document with every question."""

import random
import re
from itertools import groupby

from keytally.llm.decontamination import UNITS, drop_leaks, find_leaks

WIDTH, MIN_WORDS = 8, 13


def plain_template(text):
    """(code, value) of each word: placeholders have a value, other words none."""
    found, end = [], None
    for m in re.finditer(r"[A-Za-z0-9\x80-￿]+", text):
        word, between = m[0], "" if end is None else text[end:m.start()]
        end = m.end()
        if word.isdigit():
            if found and found[-1][0] == "#" and between in (".", ",", ":", "/"):
                found[-1] = "#", found[-1][1] + " " + word
            else:
                found.append(("#", word))
        elif found and found[-1][0] == "#" and word.lower() in UNITS:
            found.append(("unit", word.lower()))
        elif found and not set(between) & set('.!?:|\n"') and re.fullmatch("[A-Z][^A-Z]+", word):
            found.append(("name", word.lower()))
        else:
            found.append((word.lower(), None))
    return found


def plain_leak(text, question):
    """Most words of the question in one piece of the text, if enough."""
    said, asked = plain_template(text), plain_template(question)
    size, best = min(WIDTH, len(asked)), 0

    def same(i, j):
        a, b = said[i:i + size], asked[j:j + size]
        if j == 0 and b[0][1] is None and a[0][0] in ("name", "unit") and a[0][1] == b[0][0]:
            b = [a[0], *b[1:]]
        vague = 2 * sum(value is None for _, value in b) < WIDTH
        return (a == b if vague else [c for c, _ in a] == [c for c, _ in b]) and [(y[1], x[1]) for x, y in zip(a, b) if y[1]]

    for shift in range(-len(asked), len(said)):
        places = [j for j in range(len(asked) - size + 1) if 0 <= j + shift <= len(said) - size
                  and same(j + shift, j) is not False]
        for _, piece in groupby(enumerate(places), lambda p: p[1] - p[0]):
            piece = [j for _, j in piece]
            slots = {slot for j in piece for slot in same(j + shift, j)}
            words = len(piece) + size - 1
            if len({a for a, _ in slots}) == len({b for _, b in slots}) == len(slots) and \
                    words >= min(MIN_WORDS, len(asked)):
                best = max(best, words)
    return best


def made_up_quiz(seed):
    """Questions and texts made up for this test, with changed values, cuts and gaps."""
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in "klmnprst" for b in ("a", "ero", "ini")]

    def phrase(n):
        return [draw.choice([*words * 3, "Paris", "Rome", "Oslo", "7", "12", "3.5", "12 km", "40 hours"]) for _ in range(n)]

    questions = [" ".join(phrase(draw.choice([3, 6, 9, 14, 20, 30]))) for _ in range(12)]
    texts = []
    for _ in range(120):
        asked = draw.choice(questions).split()
        if draw.random() < 0.5:
            asked = [{"Paris": "Rome", "Rome": "Paris", "12": "77", "7": "8"}.get(w, w) for w in asked]
        if draw.random() < 0.5:
            cut = draw.randrange(len(asked))
            asked[cut:cut + draw.randrange(2)] = phrase(draw.randrange(3))
        texts.append(" ".join([*phrase(draw.randrange(9)), *asked, *phrase(draw.randrange(9))]))
    return questions, texts


def test_leaks_equal_a_plain_search(spark):
    questions, texts = made_up_quiz(11)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        found = {j: n for j, question in enumerate(questions) if (n := plain_leak(text, question))}
        if found:
            expected[i] = sorted(found), max(found.values())
    assert {r.doc_id: (r.item_ids, r.matched_words) for r in find_leaks(docs, benchmark).collect()} == expected
    assert 30 < len(expected) < 120


QUESTION = " ".join(f"word{i}" for i in range(30))


def test_separate_pieces_are_not_added_up(spark):
    words = QUESTION.split()
    text = " ".join([*words[:10], *[f"gap{i}" for i in range(10)], *words[20:]])
    docs = spark.createDataFrame([(1, text), (2, " ".join(words[:13]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert [(r.doc_id, r.matched_words) for r in find_leaks(docs, benchmark).collect()] == [(2, 13)]


def test_short_items_and_rows_without_id_remove_nothing_else(spark):
    rows = [(None, "he said yes and went home"), (None, QUESTION), (3, QUESTION), (3, "clean"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, QUESTION), (3, None)], "item_id long, text string")
    kept = [tuple(r) for r in drop_leaks(docs, benchmark).collect()]
    assert sorted(kept, key=repr) == sorted([rows[0], *rows[3:]], key=repr)
    assert {i for r in find_leaks(docs, benchmark).collect() for i in r.item_ids} == {1, 2}
