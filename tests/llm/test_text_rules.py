"""Repetition rules, leaked questions and repeated passages on small made-up texts."""

import random
from collections import defaultdict

import numpy as np

from keytally.llm.decontamination import drop_leaks, find_leaks
from keytally.llm.repeated_passages import remove_repeats
from keytally.llm.repetition import drop_repetitive, judge_repetition, repeated_runs, suffix_array


def test_suffix_array_equals_sorting():
    draw = random.Random(1)
    for _ in range(50):
        words = [draw.randrange(3) for _ in range(draw.randrange(1, 40))]
        order, common = suffix_array(np.array(words, np.uint64))
        suffixes = sorted(range(len(words)), key=lambda i: words[i:])
        assert list(order) == suffixes
        for a, b, n in zip(suffixes, suffixes[1:], common[1:], strict=False):
            x, y = words[a:], words[b:]
            assert n == next((i for i, (p, q) in enumerate(zip(x, y, strict=False)) if p != q), min(len(x), len(y)))


def test_repeated_runs_equal_repeated_windows():
    draw = random.Random(2)
    for _ in range(100):
        words = [draw.randrange(2) for _ in range(draw.randrange(40))]
        seen = defaultdict(list)
        for i in range(len(words) - 3):
            seen[tuple(words[i:i + 4])].append(i)
        covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(4)}
        assert repeated_runs(np.array(words, np.uint64), 4)[0] == len(covered)


def test_repetition_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(1, clean, 5), (2, "buy now and save a lot today only " * 9, 5), (3, "too short", 5), (4, None, 5), (5, "", 5),
            (6, "é#\n é#\né#", 5), (7, clean, 5), (8, (clean + " ") * 2000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    got = {r.doc_id: r for r in judge_repetition(docs).collect()}
    assert [i for i in got if got[i].kept] == [1, 7]
    assert (got[2].n_repeat_words, got[8].n_repeat_words) == (72, 120_000)
    six = got[6]
    assert (six.n_words, six.word_chars, six.n_symbols, six.n_dup_lines) == (3, 6, 3, 1)
    kept = drop_repetitive(docs)
    assert kept.columns == docs.columns and sorted(tuple(r) for r in kept.collect()) == [(1, clean, 5), (7, clean, 5)]
    assert judge_repetition(docs.limit(0)).count() == 0


QUESTION = ("A train leaves Paris at 9 and covers 120 km in 2 hours while another train from Berlin covers 120 km in "
            "3 hours so which train is faster")
CHANGED = QUESTION.replace("Paris", "Rome").replace("120", "450").replace("km", "miles")
MIXED_UP = QUESTION.replace("covers 120", "covers 77", 1)  # one number of the question became two


def test_leaks_with_other_numbers_and_names(spark):
    filler = "some text that goes on and on before the question comes "
    rows = [(1, filler + QUESTION + " and after it"), (2, filler + CHANGED), (3, filler + MIXED_UP), (4, filler * 5),
            (5, None), (6, ""), (None, QUESTION), (1, filler), (7, QUESTION.upper())]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, hash string")
    benchmark = spark.createDataFrame([(10, QUESTION), (11, None), (12, "too short"), (10, QUESTION)],
                                      "item_id long, text string")
    got = {r.doc_id: (r.item_ids, r.changed) for r in find_leaks(docs, benchmark).collect()}
    assert got[1] == ([10], False) and got[2] == ([10], True) and got[None] == ([10], False)
    assert not {3, 4, 5, 6} & set(got)
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} >= {3, 4, 5, 6}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and find_leaks(docs.limit(0), benchmark).count() == 0


def test_questions_full_of_numbers_leak_as_exact_copies(spark):
    question = "Find the mean of 4, 8, 15, 16, 23 and 42."
    rows = [(1, f"Homework. {question} Show your work."), (2, "It lists 4, 8, 15, 16, 23 and 42."),
            (3, "Find the mean of 5, 8, 15, 16, 23 and 40.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_leaks(docs, spark.createDataFrame([(10, question)], "item_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, [10], 11, False)]


def test_short_questions_leak_wherever_they_stand(spark):
    planets, president = "Which planet in our solar system has the most moons?", "Who was the first president of the United States?"
    days, short = "Days on which planet last longer than its whole year?", "Who wrote the Decameron?"
    rows = [(1, f"Quiz: (a) {planets} (b) none"), (2, f"As we know George {president[4:]}"), (3, f"No 7) {days}"),
            (4, f"then they ask {short} and"), (5, "Who wrote the Odyssey?"), (6, f"(b) {president}"), (7, planets)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate([planets, president, days, short])), "item_id long, text string")
    got = {r.doc_id: (r.item_ids, r.changed) for r in find_leaks(docs, benchmark).collect()}
    assert got == {1: ([0], False), 3: ([2], False), 4: ([3], False), 6: ([1], False), 7: ([0], False)}


def test_repeated_passages_go_except_the_first(spark):
    draw = random.Random(4)
    sentence = lambda: "S" + " ".join(f"w{draw.randrange(10**6)}" for _ in range(12)) + "."
    passage = [sentence() for _ in range(5)]
    own = {i: [sentence() for _ in range(4)] for i in range(4)}
    rows = [(i, " ".join(own[i][:2] + passage * (i < 3) + own[i][2:])) for i in own]
    rows += [(9, None), (10, ""), (3, rows[3][1])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, at int")
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert set(got) == {1, 2}
    for i, row in got.items():
        assert row.text == " ".join(own[i]) and (row.n_sentences, row.n_removed, row.first_doc_ids) == (9, 5, [0])
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_go_to_their_last_sentence(spark):
    draw = random.Random(5)
    sentence = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) + "."
    copied = [[66, 3], [15, 15, 4, 2], [3, 4, 30], [50], [30], [5, 3], [1]]
    for i, lengths in enumerate(copied):
        copied[i] = " ".join(map(sentence, lengths))
    inner = " ".join(map(sentence, [12, 12, 3, 2]))
    own = [sentence(25) for _ in range(4)]
    texts = copied * 2 + [f"{own[0]} {inner} {own[1]}", f"{own[2]} {inner} {own[3]}", " ", " "]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    n = len(copied)
    assert {i: r.text for i, r in got.items()} == {i: "" for i in range(n, 2 * n)} | {2 * n + 1: f"{own[2]} {own[3]}"}
    assert all(got[i].first_doc_ids == [i - n] for i in range(n, 2 * n))
