"""Place rows in shards by weighted draws down a tree of regions, racks and shards.

At each level a key draws a hash for every child and follows the child with
the best draw for its weight.  Draws of unchanged children stay as they are,
so a change of weights moves keys only into or out of the subtrees it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.session import reliable_checkpoint
from keytally.sources.lines import read_table

#: Region -> rack -> shard -> weight.
EIGHT_SHARDS = {"region-0": {"rack-0": {0: 1.0, 1: 1.0}, "rack-1": {2: 1.0, 3: 1.0}},
                "region-1": {"rack-0": {4: 1.0, 5: 1.0}, "rack-1": {6: 1.0, 7: 1.0}}}
#: The same tree with a ninth shard in a region of its own, so that keys move only to it.
NINE_SHARDS = EIGHT_SHARDS | {"region-2": {"rack-0": {8: 1.0}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def shard_of(key: Column, tree: dict, path: str = "") -> Column:
    """The shard that ``key`` reaches in ``tree``; shares follow the weights.  A null key is one more key."""
    scores = []
    for i, (name, node) in enumerate(tree.items()):
        bits = F.xxhash64(key, F.lit(f"{path}/{name}")).bitwiseAND(F.lit((1 << 53) - 1))
        draw = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((-F.log(draw) / F.lit(_weight(node))).alias("score"), F.lit(i).alias("child")))
    if len(scores) == 1:
        chosen = F.lit(0)
    else:
        chosen = F.array_min(F.array(*scores))["child"]
    result = None
    for i, (name, node) in enumerate(tree.items()):
        below = shard_of(key, node, f"{path}/{name}") if isinstance(node, dict) else F.lit(int(name))
        result = F.when(chosen == i, below) if result is None else result.when(chosen == i, below)
    return result


def assign_shards(docs: DataFrame, tree: dict, grown_tree: dict | None = None, id_col: str = "doc_id",
                  text_col: str = "text", buckets: int = 1024) -> DataFrame:
    """A shard and a place in it for every row of ``docs``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1, null as
    empty), ``text_crc32``, ``shard``, ``slot`` (0, 1, ... in each shard) and
    ``grown_shard`` (the shard under ``grown_tree``).  Slots are numbered in
    ``buckets`` groups of each shard, whose counts are then summed, so no task
    sorts a whole shard.  Repeated rows get slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = reliable_checkpoint(docs.select(
        key.alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(key, tree).alias("shard"),
        shard_of(key, grown_tree or tree).alias("grown_shard")).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("slot")), F.lit(buckets))))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards x buckets rows.
    starts = rows.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot"),
        "grown_shard")


def sharding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among eight, and among nine."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), EIGHT_SHARDS, NINE_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
