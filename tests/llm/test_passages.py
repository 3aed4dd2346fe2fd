"""Repeated passages against a plain search over all runs of sentences."""

import random
import re
from collections import defaultdict

from keytally.llm.repeated_passages import remove_repeats

SENTENCES, MIN_WORDS = 2, 20


def plain_sentences(text):
    found, end = [], None
    for word in re.finditer(r"[^ \t\n\x0b\x0c\r]+", text or ""):
        if end is None or "\n" in text[end:word.start()] or re.search(r"[.!?][\"')\]]?$", text[:end]):
            found.append([])
        found[-1].append(word[0].lower())
        end = word.end()
    return found


def plain_runs(sentences):
    """First sentence and end of every run that is compared."""
    n = len(sentences)

    def size(a, b):
        return sum(map(len, sentences[a:b]))

    runs = set()
    for i in range(n):
        runs |= {next(((i, e) for e in range(i + SENTENCES, n + 1) if size(i, e) >= MIN_WORDS), None),
                 next(((b, i + 1) for b in range(i + 1 - SENTENCES, -1, -1) if size(b, i + 1) >= MIN_WORDS), None),
                 (i, i + 1) if len(sentences[i]) >= 2 * MIN_WORDS else None}
    if n and (n < SENTENCES or size(0, n) < MIN_WORDS):
        runs.add((0, n))
    return runs - {None}


def test_removed_sentences_equal_a_plain_search(spark):
    """Texts made up for this test: few words, so that runs repeat in many places."""
    draw = random.Random(6)
    pool = [" ".join(draw.choice("abcdefgh") for _ in range(draw.choice([1, 3, 9, 15, 25, 45]))) for _ in range(14)]
    texts = {i: "".join(draw.choice(pool) + draw.choice([". ", "! ", '." ', "\n", ".\n"])
                        for _ in range(draw.randrange(9))) for i in range(150)}
    sentences = {i: plain_sentences(text) for i, text in texts.items()}
    places = defaultdict(list)
    for i, found in sentences.items():
        for a, b in plain_runs(found):
            places[tuple(word for s in found[a:b] for word in s)].append((i, a, b))
    gone, first = defaultdict(set), defaultdict(set)
    for found in places.values():
        found.sort()
        for i, a, b in found[1:]:
            gone[i] |= set(range(a, b))
            first[i].add(found[0][0])
    expected = {i: (len(sentences[i]), len(gone[i]), sorted(first[i]),
                    [w for n, s in enumerate(sentences[i]) if n not in gone[i] for w in s]) for i in gone}
    got = remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_sentences, r.n_removed, r.first_doc_ids, r.text.lower().split()) for r in got} == expected
    assert len(expected) > 50
