"""Iterative graph algorithms on DataFrames.

Each iteration is a join of the edge list with the current node values and
an aggregation by node; the node table is checkpointed (to the folder named
by ``spark.checkpoint.dir``) every round so lineage stays short and a lost
executor only recomputes one round.  Only scalars (a change count, a
dangling mass) come back to the driver.  Hub nodes make some join keys hot;
adaptive execution splits such skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.session import reliable_checkpoint


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node of its closed neighbourhood."""
    low = edges.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = edges.where(F.col("dst") > F.col("src")).join(low, "src").select(
        F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.

    Every edge is handled from its larger end, so edges to larger neighbours
    need no step of their own.
    """
    smaller = edges.where(F.col("dst") < F.col("src"))
    low = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    out = smaller.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        low.select("src", F.col("m").alias("dst")))
    return _undirected(out)


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes``: column ``id``.  ``edges``: columns ``src``, ``dst`` (treated as
    undirected).  Returns ``id, component``.  Alternating large-star and
    small-star rounds (Kiveris et al., 2014) turn every component into a
    star around its smallest node in O(log^2 n) rounds, independent of the
    component's diameter; no step gathers a node's neighbours into one list.
    """
    current = reliable_checkpoint(_undirected(edges))
    for _ in range(max_iter):
        after = reliable_checkpoint(_small_star(_large_star(current)))
        # Converged when the round changed no edge (both are sets of distinct pairs).
        a, b = current.alias("a"), after.alias("b")
        diff = a.join(b, (F.col("a.src") == F.col("b.src")) & (F.col("a.dst") == F.col("b.dst")), "full_outer")
        changed = diff.where(F.col("a.src").isNull() | F.col("b.src").isNull()).limit(1).count()
        current = after
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_iter} rounds")
    # Converged: every edge joins a node to its component's smallest node.
    link = current.groupBy("src").agg(F.min("dst").alias("m"))
    ids = nodes.select("id").distinct()
    labelled = ids.join(link, ids["id"] == link["src"], "left")
    return labelled.select("id", F.least(F.col("id"), F.coalesce("m", F.col("id"))).alias("component"))


def follow_to_end(links: DataFrame) -> DataFrame:
    """Where each chain of links ends: ``node, end, steps``.

    ``links``: columns ``node`` and ``next``, one row per node.  A chain ends at
    the first node without a link.  Every round lets each open pointer jump to
    where its target points, which doubles its length, so chains of n links take
    log2(n) rounds.  As long as a chain is open, the round also closes the part
    of it that is next to be reached; when a round closes nothing, what is left
    runs into a loop, has no end and is left out.
    """
    current = reliable_checkpoint(links.select(
        "node", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("closed")))
    n_open = current.count()
    while n_open:
        target = current.select(F.col("node").alias("end"), F.col("end").alias("further"),
                                F.col("steps").alias("more"), F.col("closed").alias("ends_there"))
        moved = current.where(~F.col("closed")).join(target, "end", "left").select(
            "node", F.coalesce("further", "end").alias("end"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("ends_there", F.lit(True)).alias("closed"))
        current = reliable_checkpoint(current.where("closed").unionByName(moved))
        before, n_open = n_open, current.where(~F.col("closed")).count()
        if n_open == before:
            break
    return current.where("closed").drop("closed")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 200) -> DataFrame:
    """Stationary PageRank over weighted directed edges; ranks sum to 1.

    ``nodes``: column ``id``.  ``edges``: ``src, dst, weight``.  Each step a
    node passes ``damping`` of its rank along its out-edges in proportion to
    weight; nodes without out-edges spread theirs over all nodes; ``1 -
    damping`` is spread uniformly.  Iterates until the L1 change is below
    ``tol``.  Ranks are shuffled to their links, not broadcast, as over a
    hundred rounds would each send them all through the driver.
    """
    node_ids = reliable_checkpoint(nodes.select("id").distinct())
    n = node_ids.count()
    if n == 0:
        return node_ids.withColumn("rank", F.lit(0.0))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
    links = reliable_checkpoint(links)
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = reliable_checkpoint(node_ids.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")))
    dangling = 1.0 / n * ranks.where(~F.col("has_out")).count()
    for _ in range(max_iter):
        contrib = links.join(ranks.select(F.col("id").alias("src"), "rank").hint("merge"), "src").groupBy(
            F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = reliable_checkpoint(ranks.join(contrib.hint("merge"), "id", "left").select(
            "id", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old")))
        # One pass gives both the change and the next round's dangling mass.
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        delta, dangling = stats["delta"], stats["dangling"] or 0.0
        ranks = new.drop("_old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still moved by {delta} after {max_iter} iterations")
    return ranks.select("id", "rank")
