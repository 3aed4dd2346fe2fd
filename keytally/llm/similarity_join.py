"""Link documents whose sets of word shingles are alike, without comparing all pairs.

Two sets with a Jaccard similarity of ``t`` share a shingle among the first
``n - ceil(t * n) + 1`` of each, in whatever order all shingles are put.  Three
orders are used, all with rare shingles first:

1. Shingles of one hash class lead, rarest first.  A set whose prefix holds
   only shingles that no other set has is linked with nothing.  This takes
   counts of a quarter of the shingles and leaves few sets.
2. Among those, shingles by exact frequency give the candidates.
3. Shingles by order of magnitude of their frequency, then by another hash,
   must agree with the second order before two sets are compared.

Candidates are compared with one central set of each group first.  Sets that
are connected by then need no further comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.columns import with_text_columns
from keytally.llm.words import batch_words, span_hashes, window_hashes
from keytally.operators.graph import connected_components
from keytally.operators.matches import likely_matches
from keytally.session import reliable_checkpoint, temporary_table
from keytally.sources.lines import read_table

#: One shingle in so many belongs to the class that leads the first order.
CLASSES = 4
#: Rounds of comparisons with central sets before what is left is compared pair by pair.
CENTRAL_ROUNDS = 3
#: Sets of one group that are compared with each other in one task.
BLOCK_SETS = 3000


def shingle_sets(docs: DataFrame, width: int, whole: bool, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_shingles``, ``set_id`` (a hash of the set) and ``shingles``.

    ``shingles`` are the hashes of the distinct runs of ``width`` lower-cased
    words: all of them, or only the leading class.  A text with fewer words is
    one shingle; one without words has none.
    """

    def start():
        def compute(texts: pa.Array) -> dict:
            sizes, ids, kept = [], [], []
            for _, words in batch_words(texts, lower=True):
                for i in range(len(words.offsets) - 1):
                    own = words.hashes[words.text(i)]
                    if len(own) >= width:
                        found = np.unique(window_hashes(own, width))
                    else:
                        found = span_hashes(own, np.zeros(1, np.int64), np.array([len(own)]))[:len(own)]
                    sizes.append(len(found))
                    ids.append(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63))
                    kept.append((found if whole else found[found % np.uint64(CLASSES) == 0]).view(np.int64))
            return {"n_shingles": sizes, "set_id": ids, "shingles": kept}
        return compute

    return with_text_columns(docs, text_col, "n_shingles long, set_id long, shingles array<long>", start)


def _prefix(n: Column, percent: int) -> Column:
    """Length of the prefix in which two sets of that similarity share a shingle."""
    return n - F.ceil(n * percent / 100) + 1


def _may_have_partner(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` of the sets whose prefix in the first order holds a shingle of another set."""
    # Dealt out first: few shingles of a task are equal, so adding up before the shuffle would only widen the rows.
    owners = sets.select("set_id", F.explode("shingles").alias("shingle")).repartition("shingle").groupBy(
        "shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
    alone = owners.where("set_id = last").groupBy("set_id").agg(F.count("*").alias("n_alone"))
    distinct = sets.where("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles").alias("n"))
    return distinct.join(alone, "set_id", "left").where(
        F.coalesce("n_alone", F.lit(0)) < _prefix(F.col("n"), percent)).select("set_id")


def _prefix_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with a shared shingle in their prefixes: ``set_id, n, reach, keys, other_keys``.

    ``keys`` stand for the shared shingles in the prefix of the second order,
    ``other_keys`` for those of the third.  A key is a shingle's frequency and,
    below it, 40 bits of its hash; if two are equal, that only gives more
    candidates.  ``reach`` is the largest size of a set
    that can be alike, given the shingles that no other set has.
    """
    # A shingle has at most one row per set, so no window is much larger than the others.
    shared = sets.select("set_id", F.explode("shingles").alias("shingle")).withColumn(
        "n_sets", F.count("*").over(Window.partitionBy("shingle"))).where("n_sets > 1").select(
        "set_id", F.expr(f"shiftleft(least(n_sets, {(1 << 23) - 1}), 40) | (shingle & {(1 << 40) - 1})").alias("key"))
    by_set = Window.partitionBy("set_id")
    ranked = shared.select(
        "set_id", "key", F.count("*").over(by_set).alias("n_shared"),
        F.row_number().over(by_set.orderBy("key")).alias("place"),
        F.row_number().over(by_set.orderBy(F.floor(F.log2(F.shiftright("key", 40))), F.xxhash64("key"))).alias(
            "other_place")).join(
        sets.select("set_id", F.col("n_shingles").alias("n")), "set_id").withColumn(
        "n_alone", F.col("n") - F.col("n_shared"))
    room = _prefix(F.col("n"), percent) - F.col("n_alone")
    reach = F.floor((F.col("n") - F.col("n_alone")) * (100 + percent) / percent) - F.col("n")
    return ranked.where((F.col("place") <= room) | (F.col("other_place") <= room)).groupBy(
        "set_id", "n", reach.alias("reach")).agg(
        F.collect_list(F.when(F.col("place") <= room, F.col("key"))).alias("keys"),
        F.collect_list(F.when(F.col("other_place") <= room, F.col("key"))).alias("other_keys"))


def _links(pairs: DataFrame, candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``src``, ``dst``) of sets that are alike enough."""

    def side(name: str, frame: DataFrame, *columns: str) -> DataFrame:
        return frame.select(F.col("set_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    near = reliable_checkpoint(pairs.join(side("src", candidates, "n", "other_keys"), "src").join(
        side("dst", candidates, "n", "other_keys"), "dst").where(
        F.arrays_overlap("src_other_keys", "dst_other_keys")).select("src", "dst", "src_n", "dst_n"))
    sets = likely_matches(sets, "set_id", near.select(F.explode(F.array("src", "dst"))))
    common = F.size(F.array_intersect("src_shingles", "dst_shingles"))
    return near.join(side("src", sets, "shingles"), "src").join(side("dst", sets, "shingles"), "dst").where(
        100 * common >= percent * (F.col("src_n") + F.col("dst_n") - common)).select("src", "dst")


def _links_within_groups(rows: DataFrame, candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one ``key`` in ``rows`` that are not yet connected.

    By now most sets of a large group are connected, so only those outside its
    largest component are compared with all.  Both sides are dealt into blocks,
    which meet in cells of bounded size.  Shingles are shortened to half here; the
    pairs that may be alike are then compared in full.
    """
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    groups = parts.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n_sets")).select(
        "key", F.col("main.component").alias("main"),
        F.ceil((F.col("n_sets") - F.col("main.n")) / BLOCK_SETS).cast("int").alias("n_left"),
        F.ceil(F.col("n_sets") / BLOCK_SETS).cast("int").alias("n_right"))
    short = sets.select("set_id", F.array_distinct(F.transform(
        "shingles", lambda x: (x % (2**31 - 1)).cast("int"))).alias("shingles"))
    full = reliable_checkpoint(rows.select("key", "set_id", "n", "reach", "component").join(groups, "key").join(
        candidates.select("set_id", "keys", "other_keys"), "set_id").join(short, "set_id"))

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        # Dealt out here: cells have a bounded size, and splitting them further would only make tiny tasks.
        return frame.withColumn(own, F.pmod(F.hash("set_id"), f"n_{own}")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1))).repartition("key", "left", "right")

    outside = full.where("component != main")
    may_be_alike = F.expr(f"""
        a.key = b.key and a.left = b.left and a.right = b.right and a.component != b.component
        and (b.component = b.main or a.set_id < b.set_id) and a.n <= b.reach and b.n <= a.reach
        and case when not arrays_overlap(a.other_keys, b.other_keys) then false
                 when get(array_intersect(a.keys, b.keys), 0) != a.key then false
                 else {100 + percent} * (size(array_intersect(a.shingles, b.shingles)) + a.n - size(a.shingles)
                                         + b.n - size(b.shingles)) >= {percent} * (a.n + b.n) end""")
    pairs = dealt(outside, "left", "right").alias("a").join(
        dealt(full, "right", "left").alias("b"), may_be_alike).select(
        F.col("a.set_id").alias("src"), F.col("b.set_id").alias("dst"))
    return _links(pairs, candidates, sets, percent)


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``component`` of all sets that are linked with another."""
    candidates = reliable_checkpoint(_prefix_keys(sets, percent))
    waiting = candidates.select("set_id", "n", "reach", F.explode("keys").alias("key"))
    links = None
    components = candidates.select(F.col("set_id").alias("id"), F.col("set_id").alias("component"))
    for turn in range(CENTRAL_ROUNDS + 1):
        labelled = waiting.join(components.withColumnRenamed("id", "set_id"), "set_id")
        # The set with the fewest shingles of its own is the most central one.
        groups = labelled.groupBy("key").agg(
            F.min(F.struct((F.col("n") - F.col("reach")).alias("own"), "set_id", "component", "n", "reach"))
            .alias("central"), F.min("n").alias("least_n"), F.max("reach").alias("most_reach"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        # Sets that are too different in size from all others of a group have no partner there.
        open_rows = reliable_checkpoint(labelled.join(groups, "key").where(
            "reach >= least_n and n <= most_reach").select("key", "set_id", "n", "reach", "component", "central"))
        if open_rows.isEmpty():
            break
        if turn < CENTRAL_ROUNDS:
            pairs = open_rows.where("component != central.component and n <= central.reach and "
                                    "central.n <= reach").select(
                F.col("set_id").alias("src"), F.col("central.set_id").alias("dst"))
            found = _links(pairs.distinct(), candidates, sets, percent)
        else:
            found = _links_within_groups(open_rows, candidates, sets, percent)
        found = reliable_checkpoint(found)
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            components = reliable_checkpoint(connected_components(
                candidates.select(F.col("set_id").alias("id")), links))
        waiting = open_rows.where("set_id != central.set_id").select("set_id", "n", "reach", "key")
    return components.select(F.col("id").alias("set_id"), "component")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                 percent: int = 85) -> DataFrame:
    """Every document's group of similar documents.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``width`` words) and
    ``component_id``: the smallest ``doc_id`` that links reach, where two
    documents are linked if their sets have a Jaccard similarity of at least
    ``percent`` percent.  Documents without words are linked with nothing.
    Rows are compared by their texts, so repeated rows are in one group; a
    null ``doc_id`` is never the smallest unless the group has no other.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    with temporary_table(shingle_sets(docs, width, whole=False).drop("text")) as leading:
        first = reliable_checkpoint(leading.drop("shingles"))
        partners = reliable_checkpoint(_may_have_partner(leading, percent))
    of_partners = reliable_checkpoint(first.join(partners, "set_id").groupBy("set_id").agg(
        F.min("doc_id").alias("id")).select("id"))
    # Texts are the largest part of the data, so they are not shuffled; sets that slip through go below.
    texts = likely_matches(docs, "doc_id", of_partners)
    with temporary_table(shingle_sets(texts, width, whole=True).select("set_id", "n_shingles", "shingles").join(
            partners, "set_id", "left_semi").dropDuplicates(["set_id"])) as sets:
        linked = _linked_sets(sets, percent)
    rows = first.select("doc_id", "n_shingles", "set_id").join(linked, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component"))
    smallest = rows.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` without those that ``link_similar`` puts in the group of a smaller ``doc_id``.

    Rows with null ids and repeated ids stay or go together.
    """
    groups = link_similar(docs, id_col, text_col, width, percent)
    gone = reliable_checkpoint(groups.where("component_id != doc_id").select(F.col("doc_id").alias("gone")))
    # Only texts that may have to go are shuffled.
    return likely_matches(docs, id_col, gone, others=True).union(
        likely_matches(docs, id_col, gone).join(gone, docs[id_col] == gone["gone"], "left_anti"))


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of similar documents."""
    return link_similar(read_table(spark, tables_dir, "documents"))
