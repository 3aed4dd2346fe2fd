"""Personal data in made-up texts: places against Python's regular expressions, votes, masking."""

import re

from keytally.llm.personal_data import accepted_votes, mask_personal_data, with_personal_data

#: The patterns in their plain form.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = ["a@b.c_d@e.f x@y@z.de ..@a.b", "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3.400", None, "", "é ü +1 (171) 555-2028x",
         "4111 1111-1111 1111  4111111111111111, +49 30 12345678 +1 2 4111111111111112", "1" * 30_000 + " " + "a" * 100_000]


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return kind == "email" or 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_certain_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pii string")
    for row in with_personal_data(docs).collect():
        text = TEXTS[row.doc_id] or ""
        want = {(m.start(), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0])}
        assert {(s.start, s.stop, s.kind) for s in row.pii if s.sure} == want
    assert with_personal_data(docs.limit(0)).count() == 0


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "ask jo@a.example or +1 (171) 555-2028!", "k"), (2, None, "k"), (3, "", "k")],
                                 "doc_id long, text string, pii string")
    got = mask_personal_data(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(1, "ask [EMAIL] or [PHONE]!", "k"), (2, None, "k"), (3, "", "k")}


def test_uncertain_spans_need_support():
    counts = {"phone:+++a2": 500, "phone:+-0a1": 20, "phone:0++c1": 60, "phone:0--c1": 300, "phone:---a2": 300}
    assert accepted_votes(counts) == ["phone:0++c1"]
    assert accepted_votes({}) == []


def test_one_vote_is_enough_for_uncertain_spans(spark):
    # Addresses and numbers made up for the test.
    texts = {"ask for (212) 555-0187 tonight": "ask for [PHONE] tonight",
             "from 2001:db8:0:0:0:0:0:17 at noon": "from [IP] at noon",
             "contact jane (at) uni (dot) dk": "contact [EMAIL]",
             "look at the dot in the middle": None, "look at the dot product": None, "order 212 555 0188": None}
    sure = ["mail jo@a.com", "phone +1 (171) 555-2028", "+1 (171) 555-2029", "server 8.8.8.8", "8.8.4.4"]
    for more in ([], sure * 20):
        docs = spark.createDataFrame([(t, t) for t in [*texts, *more]], "was string, text string")
        got = {r.was: r.text for r in mask_personal_data(docs).collect()}
        assert {t: got[t] for t in texts} == {t: masked or t for t, masked in texts.items()}
