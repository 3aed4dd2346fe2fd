"""Graph reports against plain Python: union-find and numpy power iteration."""

import numpy as np

from keytally.operators import graph
from keytally.plans.posts import feed_posts
from keytally.session import reliable_checkpoint


def _post_rows(spark, tables):
    return [r.asDict(recursive=True) for r in feed_posts(spark, tables).select(
        "author", "hashtags", "mentions").collect()]


def test_components_on_long_chains(spark):
    import random
    from keytally.operators.graph import connected_components
    rnd = random.Random(11)
    labels = [f"n{i:04d}" for i in range(400)]
    rnd.shuffle(labels)
    edges = []
    # A 150-node path (diameter 149), a 100-node path closed into a ring,
    # a random tree of 100 nodes, and 50 isolated nodes.
    edges += [(labels[i], labels[i + 1]) for i in range(149)]
    edges += [(labels[150 + i], labels[150 + (i + 1) % 100]) for i in range(100)]
    edges += [(labels[250 + i], labels[250 + rnd.randrange(i)]) for i in range(1, 100)]
    nodes = spark.createDataFrame([(x,) for x in labels], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, e).collect()}
    parent = {x: x for x in labels}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in labels:
        groups.setdefault(find(x), []).append(x)
    expected = {x: min(groups[find(x)]) for x in labels}
    assert got == expected


def test_ranks_are_not_sent_through_the_driver(spark, monkeypatch, capsys):
    def explained(df):
        df.explain()
        return reliable_checkpoint(df)

    monkeypatch.setattr(graph, "reliable_checkpoint", explained)
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0)], "src string, dst string, weight double")
    ranks = graph.pagerank(edges.selectExpr("src as id"), edges, tol=1.0)
    last_round = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    assert ranks.count() == 3 and "Join" in last_round and "Broadcast" not in last_round
