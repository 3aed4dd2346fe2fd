import hashlib
from collections import defaultdict

import pytest

from keytally.llm.conversation_trie import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_nodes(rows, without_turns=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in without_turns})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv_id: [step[2:] for step in sorted(steps)] for conv_id, steps in conversations.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
            if depth:
                children[tuple(path[:depth - 1])].add(tuple(path[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(",".join(
                       str(i) for i in sorted(ids) if len(paths[i]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def nodes_of(spark, rows, **options):
    found = shared_beginnings(spark.createDataFrame(rows, SCHEMA), **options).collect()
    return sorted(tuple(-1 if value is None else value for value in row) for row in found)


def made_up_turns():
    """Chats made up for this test: a common opening, copies, a long one, nulls and repeated turns."""
    rows = []
    for conv_id in range(240):
        if conv_id % 3 == 0:
            path = ["hello", "hi", "how are you"]
        else:
            path = ["hello", "hi"][:conv_id % 4] + [f"turn {conv_id % 7}", f"answer {conv_id % 11}", f"end {conv_id}"]
        rows += [(conv_id, n, "user" if n % 2 == 0 else "assistant", text, "x") for n, text in enumerate(path)]
    rows += [(500, n, "user", "again", None) for n in range(300)]
    rows += [(501, None, None, None, None), (501, 3, "user", "same", None), (501, 3, "user", "same", None),
             (502, 0, None, "", None), (None, 0, "user", "nobody's", None)]
    return rows


@pytest.mark.parametrize("shard_turns", [1, 60, 400_000])
def test_nodes_equal_a_plain_trie(spark, shard_turns):
    rows = made_up_turns()
    assert nodes_of(spark, rows, shard_turns=shard_turns) == plain_nodes(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = made_up_turns()[:9]
    ids = spark.createDataFrame([(i,) for i in (0, 1, 2, 900)], "conv_id long")
    assert nodes_of(spark, rows, conversations=ids) == plain_nodes(rows, (0, 1, 2, 900))


def test_no_turns_give_no_nodes(spark):
    assert nodes_of(spark, []) == []
