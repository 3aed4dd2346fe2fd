"""Groups of similar documents against all pairs compared in plain Python."""

import random
from pathlib import Path

import pytest

from keytally.llm.similarity_join import keep_one_of_each, link_similar
from keytally.session import checkpoint_root

SCHEMA = "doc_id long, text string, set_id string, component string"


def expected(rows, width=4, percent=85):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # smallest id spreads along the links
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_texts():
    """Random words: a chain of texts that each differ by a little, near and exact copies, and odd rows."""
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(500)}"
    texts, chain = [], [word() for _ in range(80)]
    for i in range(12):
        chain = list(chain)
        chain[i * 6] = word()
        texts.append(" ".join(chain))
    base = [word() for _ in range(120)]
    for _ in range(25):
        near = list(base)
        for _ in range(draw.randrange(4)):
            near[draw.randrange(120)] = word()
        texts.append(" ".join(near))
    passage = " ".join(word() for _ in range(60))
    texts += [passage + " " + " ".join(word() for _ in range(draw.randrange(5, 40))) for _ in range(20)]
    texts += [None, "", " \n", "One", "one", "two words", "TWO words", "a b c d", "a b c d", "a b c e", texts[0].upper()]
    return texts


def test_groups_equal_all_pairs(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(made_up_texts())]
    got = link_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Texts made up for this test: 120 that share rare words, some of them just alike enough."""
    monkeypatch.setattr("keytally.llm.similarity_join.BLOCK_SETS", 7)
    monkeypatch.setattr("keytally.llm.similarity_join.CENTRAL_ROUNDS", 0)
    draw = random.Random(8)
    base = [f"rare{i}" for i in range(90)]
    rows = []
    for i in range(120):
        words = list(base)
        for _ in range(draw.randrange(1, 4)):
            words[draw.randrange(90)] = f"own{draw.randrange(400)}"
        rows.append((i, " ".join(words), None, None))
    got = link_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in got}
    assert found == expected(rows) and len({group for _, group in found.values()}) > 1


def test_one_of_each_group_stays(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(made_up_texts())]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "set_id", "component"]
    want = expected(rows, 5, 80)
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, group) in want.items() if group == i}


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)], [(None, "a b c d e", None, None)] * 2])
def test_empty_and_null_rows(spark, rows):
    got = link_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.component_id for r in got] == [None] * len(rows)


def test_large_tables_are_removed(spark):
    """Only small tables stay when groups are known; those with shingles are larger than the texts."""
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "tables"
    before = set(folder.glob("run-*"))
    docs = spark.createDataFrame([(i, f"one two three four five {i // 2} six seven") for i in range(20)],
                                 "doc_id long, text string")
    assert keep_one_of_each(docs).count() == 10
    left = set(folder.glob("run-*")) - before
    assert left and not [f for f in left if "shingles" in spark.read.parquet(str(f)).columns]
