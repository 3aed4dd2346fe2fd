"""Every shared beginning of conversations, with what lies behind it.

Conversations are paths of turns.  Sorted paths are cut into shards, so that
conversations with a common beginning lie together.  A shard packs its trie into
two arrays over dense turn ids: the child of node ``s`` by turn ``c`` is cell
``t = base[s] + c`` if ``check[t] == s``.  Only nodes on a shard's first and last
path can go on in another shard; these few upper nodes are merged over all
shards, everything below them is final where it is made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.columns import send_package
from keytally.session import reliable_checkpoint

#: Turns in one shard's trie, and ids in one piece of a list, before the next begins.
SHARD_TURNS = 400_000
PIECE_IDS = 50_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, key binary, parent_key binary, n_chars long, chains array<long>")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (a digest per turn), ``chars`` (code points per turn) and ``path_key``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(
            F.col("turn").isNotNull().alias("numbered"), "turn",
            F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
            F.length(text).alias("chars")).alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")),
                                allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")).select(
        "conv_id", F.col("steps.digest").alias("path"), F.col("steps.chars").alias("chars"),
        F.md5(F.array_join(F.transform("steps.digest", F.hex), "")).alias("path_key"))


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each path, joined by commas, in pieces of bounded length."""
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        found = []
        for key, group in groupby(rows, lambda row: row[0]):
            ids = [conv_id for _, conv_id in group]
            found += [(key, ids[at], len(ids[at:at + PIECE_IDS]), ",".join(map(str, ids[at:at + PIECE_IDS])))
                      for at in range(0, len(ids), PIECE_IDS)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)],
                                         names=["path_key", "first", "n", "ids"]) if found else \
            pa.RecordBatch.from_pylist([], pa.schema([("path_key", pa.string()), ("first", pa.int64()),
                                                      ("n", pa.int64()), ("ids", pa.string())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its pieces in order; only the running digest is held."""
    names = ["path_key", "first", "n_convs", "ends_sha256"]
    current, first, n, digest = None, None, 0, None
    for batch in batches:
        done = []
        for key, begin, size, ids in zip(*[column.to_pylist() for column in batch.columns]):
            if key == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, first, n, digest.hexdigest()))
                current, first, n, digest = key, begin, 0, hashlib.sha256()
            digest.update(ids.encode())
            n += size
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names=names)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (current, first, n, digest.hexdigest())],
                                         names=names)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per distinct path: its conversations' number, smallest id and the digest of their ids.

    Copies of one conversation are joined into pieces wherever they lie, so a
    very common one is no large group.
    """
    pieces = paths.select("path_key", "conv_id").repartitionByRange("path_key", "conv_id").sortWithinPartitions(
        "path_key", "conv_id").mapInArrow(_id_pieces, "path_key string, first long, n long, ids string")
    ends = pieces.repartition("path_key").sortWithinPartitions("path_key", "first").mapInArrow(
        _digests, "path_key string, first long, n_convs long, ends_sha256 string")
    return ends.join(paths.select("conv_id", "path", "chars"), F.col("first") == F.col("conv_id")).select(
        "path", "chars", "n_convs", "conv_id", "ends_sha256")


class DoubleArray:
    """A trie in two arrays: node ``s`` has the child ``base[s] + c`` by turn ``c`` if ``check`` there is ``s``."""

    WINDOW = 1024

    def __init__(self, alphabet: int):
        self.alphabet = alphabet
        self.low, self.top = 1, 1  # every cell below ``low`` is taken, every cell from ``top`` on is free
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _reserve(self, n: int) -> None:
        """Room for ``n`` cells above ``top`` and the widest set of children behind them."""
        missing = self.top + n + self.alphabet + self.WINDOW - len(self.check)
        if missing > 0:
            missing += len(self.check)
            self.base = np.append(self.base, np.zeros(missing, np.int64))
            self.check = np.append(self.check, np.full(missing, -1, np.int64))

    def _take(self, parents: np.ndarray | int, turns: np.ndarray, cells: np.ndarray) -> None:
        self.base[parents] = cells[:1] - turns[:1] if np.isscalar(parents) else cells - turns
        self.check[cells] = parents
        self.top = max(self.top, int(cells[-1]) + 1)

    def add_only_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """One child for each parent, in the lowest free cells."""
        if len(parents):
            self._reserve(len(parents))
            free = self.low + np.flatnonzero(self.check[self.low:self.top + len(parents)] < 0)[:len(parents)]
            self._take(parents, turns, free)
            self.low = int(free[-1]) + 1

    def add_children(self, parent: int, turns: np.ndarray) -> None:
        """All children of one parent (ascending turn ids), at the lowest base that leaves them free cells."""
        self._reserve(0)
        apart, at = turns - turns[0], self.low
        while True:
            starts = at + np.flatnonzero(self.check[at:at + self.WINDOW] < 0)[:max(1, (1 << 16) // len(turns))]
            fits = (self.check[starts[:, None] + apart] < 0).all(axis=1)
            if fits.any():
                return self._take(parent, turns, starts[fits.argmax()] + apart)
            at = int(starts[-1]) + 1 if len(starts) else at + self.WINDOW

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``."""
        cells = self.base[nodes] + turns
        if (self.check[cells] != nodes).any():
            raise LookupError("a turn leads to no node")
        return cells


def _dense_ids(digests: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, int]:
    """Turn ids from 0 on, numbered level by level so that siblings lie close together."""
    by_level = np.argsort(depths, kind="stable")
    _, first, ids = np.unique(digests[by_level], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(digests), np.int64)
    out[by_level] = rank[ids]
    return out, len(first)


def shard_nodes(shard: pa.Table, name: int) -> pa.RecordBatch:
    """All nodes of the trie of sorted distinct paths.

    Nodes on the first and last path may go on in other shards: they come with
    their ``key``, the ``chains`` they lie on, and sums over the rest of their
    subtree.  ``name`` tells this shard's chains from others.
    """
    paths = shard["path"].combine_chunks()
    sizes = pa.compute.list_value_length(paths).to_numpy()
    starts = np.cumsum(sizes) - sizes
    flat = paths.flatten().cast(pa.binary(16))
    digests = np.frombuffer(flat.buffers()[1], "V16")[flat.offset:flat.offset + len(flat)]
    depths = np.arange(len(flat)) - np.repeat(starts, sizes)
    turns, alphabet = _dense_ids(digests, depths)
    chars = shard["chars"].combine_chunks().flatten().to_numpy()
    copies, ids = shard["n_convs"].to_numpy(), shard["conv_id"].to_numpy()
    ends = shard["ends_sha256"].to_pylist()

    trie = DoubleArray(alphabet)
    rows, cells = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    groups, levels = np.zeros(1, np.int64), []
    sides = [[0], [0]]
    while True:
        depth = len(levels)
        ended = rows[groups]
        digest = [ends[row] if sizes[row] == depth else NO_ENDS for row in ended.tolist()]
        levels.append({"cell": cells[groups], "conv_id": np.minimum.reduceat(ids[rows], groups),
                       "n_convs": np.add.reduceat(copies[rows], groups), "ends_sha256": digest,
                       "n_chars": chars[starts[ended] + depth - 1] if depth else np.zeros(1, np.int64)})
        going_on = sizes[rows] > depth
        rows, cells = rows[going_on], cells[going_on]
        if not len(rows):
            break
        next_turns = turns[starts[rows] + depth]
        new = np.append(True, (cells[1:] != cells[:-1]) | (next_turns[1:] != next_turns[:-1]))
        groups = np.flatnonzero(new)
        parents, children = cells[groups], next_turns[groups]
        firsts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        numbers = np.diff(np.append(firsts, len(parents)))
        for at, n in zip(firsts[numbers > 1].tolist(), numbers[numbers > 1].tolist()):
            trie.add_children(int(parents[at]), np.sort(children[at:at + n]))
        trie.add_only_children(parents[firsts[numbers == 1]], children[firsts[numbers == 1]])
        cells = trie.step(cells, next_turns)
        for side, row in zip(sides, (0, len(sizes) - 1)):
            if sizes[row] > depth:
                side.append(int(cells[0 if row == 0 else -1]))

    size = trie.top
    shared = np.zeros(size, bool)
    shared[[*sides[0], *sides[1]]] = True
    conv_of, n_children, n_leaves, saved = np.zeros((4, size), np.int64)
    for depth, level in reversed(list(enumerate(levels))):
        cell = level["cell"]
        own = ~shared[cell]
        conv_of[cell] = level["conv_id"]
        n_leaves[cell] += own & (n_children[cell] == 0)
        saved[cell] += own * (level["n_convs"] - 1) * level["n_chars"]
        if depth:
            parent = trie.check[cell]
            np.add.at(n_children, parent, own)
            np.add.at(n_leaves, parent, n_leaves[cell])
            np.add.at(saved, parent, saved[cell])

    keys, chains = {}, {}
    for side, row in enumerate((0, len(sizes) - 1)):
        digest = hashlib.md5()
        for depth, cell in enumerate(sides[side]):
            if depth:
                digest.update(digests[starts[row] + depth - 1].tobytes())
            keys[cell] = digest.digest()
            chains.setdefault(cell, []).append(2 * name + side)

    cell = np.concatenate([level["cell"] for level in levels])
    parent = np.where(cell > 0, trie.check[cell], -1)
    parent_shared = (parent < 0) | shared[parent]
    numbers = {name: np.concatenate([level[name] for level in levels]) for name in ("conv_id", "n_convs", "n_chars")}
    numbers |= {"depth": np.repeat(np.arange(len(levels)), [len(level["cell"]) for level in levels]),
                "n_children": n_children[cell], "n_leaves": n_leaves[cell], "saved_tokens": saved[cell]}
    columns = {name: pa.array(values, pa.int64()) for name, values in numbers.items()}
    columns["parent_conv_id"] = pa.array(conv_of[parent], pa.int64(), mask=parent_shared)
    columns["ends_sha256"] = pa.array([digest for level in levels for digest in level["ends_sha256"]])
    columns["key"] = pa.array([keys.get(c) for c in cell.tolist()], pa.binary())
    columns["parent_key"] = pa.array([keys.get(c) for c in parent.tolist()], pa.binary())
    columns["chains"] = pa.array([chains.get(c) for c in cell.tolist()], pa.list_(pa.int64()))
    names = [field.split()[0] for field in NODE.split(", ")]
    return pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)


def _tries(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard after the other; a shard ends when it has enough turns."""
    held, n_turns, name = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n_turns += len(batch.column(0).flatten())
        if n_turns > shard_turns:
            yield shard_nodes(pa.Table.from_batches(held), name)
            held, n_turns, name = [], 0, name + 1
    if held:
        yield shard_nodes(pa.Table.from_batches(held), name)


def _merged(shared: DataFrame) -> DataFrame:
    """The nodes that lie on shards' first or last paths, each once, with sums over all shards.

    A node's own share of the sums is given to the first chain that it lies on;
    running sums from a chain's end then give every node what lies behind it.
    """
    nodes = shared.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.first("n_chars").alias("n_chars"), F.flatten(F.collect_list("chains")).alias("chains"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS))
        .alias("ends_sha256"))
    children = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(
        F.count("*").alias("more"))
    nodes = reliable_checkpoint(nodes.join(children, "key", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more"))
    own = F.col("chain") == F.array_min("chains")
    behind = Window.partitionBy("chain").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = nodes.select("*", F.explode("chains").alias("chain")).select(
        "key", F.sum((own & (F.col("n_children") == 0)).cast("long")).over(behind).alias("leaves"),
        F.sum(F.when(own, (F.col("n_convs") - 1) * F.col("n_chars")).otherwise(0)).over(behind).alias("saved"))
    sums = sums.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    return nodes.join(sums, "key").withColumn("n_leaves", F.col("n_leaves") + F.col("leaves")).withColumn(
        "saved_tokens", F.col("saved_tokens") + F.col("saved"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None,
                      shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may add ``conv_id`` of some without turns.  Returns ``conv_id`` (the smallest
    that begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children from here on), ``saved_tokens`` (code
    points that repeat an earlier conversation's, from here on) and
    ``ends_sha256`` (digest of the ids that end here, ascending, joined by commas).

    Turns are ordered by ``turn``, null first, equal ones by a digest of their
    content; repeated rows are turns of their own.  Null roles and texts are
    empty, rows without ``conv_id`` are left out, other columns are ignored, and
    an empty table has no nodes.  A task holds a conversation as 20 bytes a turn.
    """
    send_package(turns.sparkSession)
    paths = reliable_checkpoint(conversation_paths(turns, conversations))
    nodes = reliable_checkpoint(distinct_paths(paths).repartitionByRange("path").sortWithinPartitions("path").select(
        "path", "chars", "n_convs", "conv_id", "ends_sha256").mapInArrow(partial(_tries, shard_turns=shard_turns), NODE))
    merged = reliable_checkpoint(_merged(nodes.where("key is not null")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = nodes.where("key is null")
    upper = merged.drop("chains").unionByName(below.where("parent_key is not null").drop("parent_conv_id", "chains"),
                                              allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("of_key"), F.col("conv_id").alias("parent_conv_id"))
    return below.where("parent_key is null").select(columns).unionByName(
        upper.join(parents, F.col("parent_key") == F.col("of_key"), "left").select(columns))
