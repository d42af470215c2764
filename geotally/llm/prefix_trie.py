"""The prefix tree of conversations: which openings they share, and what sharing them saves.

A node at depth d stands for one sequence of d turns with which at least one conversation
starts. Training or serving a shared opening once instead of once per conversation saves
its text; the tree tells how much, and where conversations part.

1. Turns become 128-bit digests, and each conversation is one row of digests.
2. The rows are sorted across the cluster. A shard is a stretch of them of at most
   about ``SHARD`` turns, so it holds neighbouring prefixes, and a popular opening or
   conversation spreads over as many shards as it needs.
3. Each shard packs its prefixes into a double array: the child of a node s by turn t
   lies at BASE[s] + t, where CHECK names s as its parent.
4. Only the nodes on the first and the last path of a shard can lie in other shards too.
   They are merged by the digest of their path. One task adds up these merged nodes:
   two paths per shard, however many conversations there are.

Null roles and texts count as empty, turns are taken in order of ``turn`` (null first,
equal numbers in order of their digests), and rows without a conv_id are left out. Repeated rows are
turns of their own. An empty table gives no nodes. The digests of one conversation
must fit into a task: 24 bytes a turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.corpus import stored

SHARD = 1 << 20  # turns packed into one double array
TRIES = 64       # gaps tried for the children of one node before they go to the end

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PART = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, size long, "
        + ", ".join(f"{c} long" for c in COUNTS) + ", ended array<long>")


class DoubleArray:
    """A trie in two arrays. Slot 0 is the root; turns are numbers from 0."""

    def __init__(self, room: int):
        self.base, self.check = np.zeros(room, np.int64), np.full(room, -1)
        self.free = np.ones(room, bool)
        self.free[0] = False
        self.end, self.gap = 1, 1

    def _reserve(self, room: int) -> None:
        more = room - len(self.free)
        if more > 0:
            more = max(more, len(self.free))
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))
            self.free = np.append(self.free, np.ones(more, bool))

    def _fit(self, apart: np.ndarray) -> int:
        """The place of the first child, for children ``apart`` slots from it."""
        self._reserve(self.end + int(apart[-1]) + 1)
        at = self.gap
        for _ in range(TRIES):
            at += int(self.free[at:].argmax())
            if at >= self.end or self.free[at + apart].all():
                return min(at, self.end)
            at += 1
        self.gap = at
        return self.end

    def put(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Adds children by turn; the children of one parent stand together."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        many = np.diff(np.append(starts, len(parents)))
        only = starts[many == 1]
        self._reserve(self.end + len(only))
        self._take(self.end + np.arange(len(only)), parents[only], turns[only])
        for start, n in zip(starts[many > 1], many[many > 1], strict=True):
            here = turns[start: start + n]
            apart = np.sort(here) - here.min()
            self._take(self._fit(apart) + here - here.min(), parents[start: start + n], here)

    def _take(self, slots: np.ndarray, parents: np.ndarray, turns: np.ndarray) -> None:
        self.base[parents] = slots - turns
        self.check[slots], self.free[slots] = parents, False
        self.end = max(self.end, int(slots.max(initial=0)) + 1)

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of nodes by turn; -1 where there is none."""
        slots = self.base[nodes] + turns
        inside = (slots >= 0) & (slots < self.end)
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


def numbered(digests: pa.Array, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A number for each different turn, so that siblings mostly have neighbouring ones."""
    depth = np.arange(len(digests)) - np.repeat(first, length)
    by_depth = np.argsort(depth, kind="stable")
    numbers = np.empty(len(digests), np.int64)
    numbers[by_depth] = digests.take(pa.array(by_depth)).dictionary_encode().indices.to_numpy()
    return numbers


def shard_nodes(rows: pa.Table) -> pa.RecordBatch:
    """All nodes of some sorted conversations. Those on the first and last path carry a key and count only what lies below others."""
    rows = rows.combine_chunks()
    conv = rows["conv_id"].to_numpy()
    path, sizes = rows["path"].chunk(0), rows["sizes"].chunk(0).flatten().to_numpy()
    digests, length = path.flatten(), path.value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(length) - length
    turns = numbered(digests, first, length)

    trie = DoubleArray(len(turns) + 2)
    node = np.zeros(len(conv), np.int64)
    levels = [(np.zeros(1, np.int64), conv.min(keepdims=True), np.array([len(conv)]), np.zeros(1, np.int64))]
    active = np.flatnonzero(length > 0)
    while len(active):
        at = first[active] + len(levels) - 1
        new = np.flatnonzero(np.append(True, (node[active][1:] != node[active][:-1]) | (turns[at][1:] != turns[at][:-1])))
        trie.put(node[active[new]], turns[at[new]])
        node[active] = trie.child(node[active], turns[at])
        levels.append((node[active[new]], np.minimum.reduceat(conv[active], new), np.diff(np.append(new, len(active))), sizes[at[new]]))
        active = active[length[active] >= len(levels)]

    slots, smallest, members, size = (np.concatenate(x) for x in zip(*levels, strict=True))
    depth = np.repeat(np.arange(len(levels)), [len(x[0]) for x in levels])
    row = np.full(trie.end, -1)
    row[slots] = np.arange(len(slots))
    parent = np.append(-1, row[trie.check[slots[1:]]])

    keys = np.full(len(slots), None, object)
    for i in {0, len(conv) - 1}:
        digest, at = md5(usedforsecurity=False), 0
        keys[0] = digest.digest()
        for turn in range(first[i], first[i] + length[i]):
            digest.update(digests[turn].as_py())
            at = int(trie.child(np.array([at]), turns[[turn]])[0])
            keys[row[at]] = digest.copy().digest()
    shared = np.array([k is not None for k in keys])

    children = np.bincount(parent[1:][~shared[1:]], minlength=len(slots))
    leaves = (~shared & (children == 0)).astype(np.int64)
    saved = np.where(shared, 0, (members - 1) * size)
    end = len(slots)
    for level in reversed(levels[1:]):
        below = np.arange(end - len(level[0]), end)
        below = below[~shared[below]]
        np.add.at(leaves, parent[below], leaves[below])
        np.add.at(saved, parent[below], saved[below])
        end -= len(level[0])

    last = row[node]
    by_node = np.argsort(last, kind="stable")
    ended = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(np.bincount(last, minlength=len(slots)))), pa.int32()), pa.array(conv[by_node]))
    above = np.append(True, shared[parent[1:]])
    parent_keys = np.where(above, keys[parent], None)
    parent_keys[0] = None
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(parent_keys, pa.binary()), pa.array(smallest), pa.array(depth),
         pa.array(smallest[parent], mask=above), pa.array(size.astype(np.int64)), pa.array(members), pa.array(children),
         pa.array(leaves), pa.array(saved), ended],
        names=["key", "parent_key", "conv_id", "depth", "parent_conv_id", "size", *COUNTS, "ended"])


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cuts sorted conversations into shards and yields their nodes."""
    waiting, turns, step = [], 0, min(size, 1000)
    for batch in batches:
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            waiting.append(part)
            turns += len(part) + len(part["path"].flatten())
            if turns >= size:
                yield shard_nodes(pa.Table.from_batches(waiting))
                waiting, turns = [], 0
    if turns:
        yield shard_nodes(pa.Table.from_batches(waiting))


def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Completes the merged nodes from the deepest to the root with what lies below them."""
    rows = [b for b in batches if len(b)]
    if rows:
        nodes = pd.concat(rows).sort_values("depth", ascending=False, ignore_index=True)
        row = {k: i for i, k in enumerate(nodes["key"])}
        parent = [row.get(k, -1) for k in nodes["parent_key"]]
        children, leaves, saved = (nodes[c].tolist() for c in COUNTS[1:])
        for i, (p, n, size) in enumerate(zip(parent, nodes["n_convs"], nodes["size"], strict=True)):
            leaves[i] += children[i] == 0
            saved[i] += (n - 1) * size
            if p >= 0:
                children[p] += 1
                leaves[p] += leaves[i]
                saved[p] += saved[i]
        ids = nodes["conv_id"].tolist()
        nodes["parent_conv_id"] = pd.array([ids[p] if p >= 0 else None for p in parent], "Int64")
        nodes["n_children"], nodes["n_leaves"], nodes["saved_tokens"] = children, leaves, saved
        yield nodes[["key", "conv_id", "depth", "parent_conv_id", *COUNTS]]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and the conversations that end at each.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name further ids in
    conv_id; those without turns belong to the root alone.

    Nodes: ``conv_id`` (smallest id that starts with the node's turns; with the depth it names
    the node), ``depth, parent_conv_id, n_convs, n_children, n_leaves`` (in its subtree) and
    ``saved_tokens``: for each node of its subtree, the bytes of its last text times the
    conversations that share it beyond the first.
    Ends: ``conv_id, depth, ended``, ids in ascending order; a node where very many
    conversations end has several rows, whose lists follow each other in order.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("at"))
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["at"].dataType)
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), none))
    paths = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
             .select("conv_id", F.col("at.digest").alias("path"), F.col("at.size").alias("sizes")))
    parts = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(lambda batches: shards(batches, shard), PART), "prefixes")

    sums = [F.sum(c).alias(c) for c in COUNTS]
    merged = (parts.where("key is not null").groupBy("key")
              .agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.first("size").alias("size"),
                   F.min("conv_id").alias("conv_id"), *sums))
    top = stored(merged.repartition(1).mapInPandas(
        add_up, "key binary, conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)), "shared-prefixes")

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS]
    names = top.select("key", F.col("conv_id").alias("named"))
    own = parts.where("key is null")
    below = (own.where("parent_key is not null").join(names.withColumnRenamed("key", "parent_key"), "parent_key")
             .withColumn("parent_conv_id", F.col("named")))
    nodes = own.where("parent_key is null").select(columns).union(below.select(columns)).union(top.select(columns))

    ended = parts.where(F.size("ended") > 0)
    ends = (ended.where("key is null").select("conv_id", "depth", "ended")
            .union(ended.where("key is not null").join(names, "key").select("named", "depth", "ended")))
    return nodes, ends
