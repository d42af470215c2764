"""Documents that share most of their word shingles, joined through trees over count vectors.

A document is the set of its word shingles. Hashing sends each shingle to one of
``GROUPS`` groups, and the numbers of shingles by group make the document a point. Two
sets cannot share more than the sum of the smaller coordinates of their points; the same
sum over the largest coordinates of two tree nodes bounds all their pairs at once.

1. One pass over the texts gives each set's size, digest and point, and counts how busy
   the shingles are in shared counters. Equal sets are one from here on.
2. A single tree over all points would rule out nearly nothing: unrelated texts of one
   length lie close together. So there is a tree for each shingle, of the documents that have
   it among their least busy fifth. Two sets of the wanted similarity always share one of
   these, so every link lies within a tree, and what very many texts repeat makes no tree.
   The shingles of a shared passage often have the same documents; one such tree stands for all.
3. Each document is compared with the centre of each of its trees: the one with the largest
   share of shingles that others have, as an original has among its edited copies. That
   joins groups of near copies without all their pairs.
4. Trees that still hold documents of different components get leaves of ``LEAF``
   documents. Pairs of leaves, then pairs of documents, survive where the bound allows.
5. Surviving pairs meet the same bound over 65,536 groups, and what is left is confirmed
   on the full sets of 64-bit shingle hashes. Groups and counters do not change the result.

A point says little about a long text: with thousands of shingles, any two of one length pass.
So steps 3 and 4 also compare the parities of counts over more groups than the set has shingles.
Every group whose parity differs holds a shingle that only one of the two sets has.

Null and empty texts and null ids are linked with nothing. Rows that repeat an id go by
their own texts. A text with fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.corpus import documents, may_be_among, milestone, text_of, unbounded
from geotally.llm.near_duplicates import attached, full_sets, shingles
from geotally.operators.graph import connected_components

GROUPS = 128        # coordinates of a point
FINER = 1 << 16     # groups for the last comparison before the full sets
COUNTERS = 1 << 18  # shared counters of busy shingles; they settle an order, not the result
LEAF = 64           # documents in a leaf of a tree


def parities(runs: np.ndarray) -> bytes:
    """One bit for each group: whether it holds an odd number of shingles. Groups are a power of two, more than the shingles."""
    groups = max(256, 1 << len(runs).bit_length())
    return np.packbits(np.bincount((runs >> np.uint64(24)) % np.uint64(groups), minlength=groups) & 1).tobytes()


def least_apart(a: bytes, b: bytes) -> int:
    """How many shingles at least belong to just one of two sets, by their parities. The longer is folded onto the shorter."""
    size = min(len(a), len(b))
    differing = 0
    for bits in (a, b):
        for at in range(0, len(bits), size):
            differing ^= int.from_bytes(bits[at: at + size], "little")
    return differing.bit_count()


def close_enough(percent: int, n_a: int, n_b: int, a: bytes, b: bytes) -> bool:
    return (100 + percent) * least_apart(a, b) <= (100 - percent) * (n_a + n_b)


def by_parities(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sizes and parities allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [close_enough(percent, *row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return pairs.select("a", "b", "n_a", "n_b", "odd_a", "odd_b").mapInArrow(run, "a long, b long")


def points(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest, key, point, odd`` for each row; for each task one more row with its ``busy`` counters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        busy = np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "n_shingles", "digest", "key", "point", "odd", "busy"]
        for batch in batches:
            n, digests, keys, groups, odd = [], [], [], [], []
            for text in batch[1]:
                runs = shingles(text.as_py(), size)
                busy[runs & np.uint64(COUNTERS - 1)] += 1
                digest = xxhash.xxh128_digest(runs.tobytes()) if len(runs) else None
                n.append(len(runs))
                digests.append(digest)
                keys.append(int.from_bytes(digest[:8], signed=True) if digest else None)
                groups.append(np.bincount((runs >> np.uint64(32)) % np.uint64(GROUPS), minlength=GROUPS) if digest else None)
                odd.append(parities(runs) if digest else None)
            none = pa.nulls(len(batch), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.int64()),
                 pa.array(groups, pa.list_(pa.int32())), pa.array(odd, pa.binary()), none], names=names)
        one = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.binary())]
        yield pa.RecordBatch.from_arrays([*one, pa.array([busy], pa.list_(pa.int64()))], names=names)
    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, key long, point array<int>, odd binary, busy array<long>")


def least_busy(docs: DataFrame, size: int, percent: int, busy: np.ndarray) -> DataFrame:
    """``shingle, key``: the least busy shingles of each set, as many as it can lack in a similar one, and one more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            first, keys, many = [], [], []
            for text in batch[0]:
                runs = shingles(text.as_py(), size)
                key = int.from_bytes(xxhash.xxh128_digest(runs.tobytes())[:8], signed=True)
                if len(runs) and key not in seen:
                    seen.add(key)
                    n = len(runs) - -(-percent * len(runs) // 100) + 1
                    first.append(runs[np.lexsort((runs, busy[runs & np.uint64(COUNTERS - 1)]))[:n]])
                    keys.append(key)
                    many.append(n)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(first).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), many))], names=["shingle", "key"])
    return docs.select(text_of().alias("text")).mapInArrow(run, "shingle long, key long")


def shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle and key, those of shingles with several keys.

    The last row of a batch waits for the next one, which may go on with its shingle.
    """
    shingle, key, done = np.empty(0, np.int64), np.empty(0, np.int64), False
    for batch in batches:
        shingle, key = np.append(shingle, batch[0].to_numpy()), np.append(key, batch[1].to_numpy())
        different = np.append(True, (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1]))
        shingle, key = shingle[different], key[different]
        same = shingle[1:] == shingle[:-1]
        several = np.append(False, same) | np.append(same, False)
        out = several.copy()
        out[0] &= not done
        done = bool(several[-1]) or (done and len(key) == 1)
        yield pa.RecordBatch.from_arrays([pa.array(shingle[out]), pa.array(key[out])], names=["shingle", "key"])
        shingle, key = shingle[-1:], key[-1:]


def most_shared(a: str, b: str) -> Column:
    """The sum of the smaller coordinates of two points."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)


def pairs_of_leaves(percent: int):
    """Compares all documents of two leaves by their points, then by their parities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for left, right in zip(batch[0], batch[1], strict=True):
                (a, comp_a, n_a, p_a), (b, comp_b, n_b, p_b) = (
                    (*(x.values.field(c).to_numpy() for c in ("id", "component", "n")),
                     x.values.field("point").flatten().to_numpy().reshape(-1, GROUPS)) for x in (left, right))
                most = np.stack([np.minimum(p, p_b).sum(axis=1) for p in p_a])
                near = ((100 + percent) * most >= percent * (n_a[:, None] + n_b)) & (comp_a[:, None] != comp_b)
                odd_a, odd_b = (x.values.field("odd").to_pylist() for x in (left, right))
                for i, j in np.argwhere(near).tolist():
                    near[i, j] = close_enough(percent, int(n_a[i]), int(n_b[j]), odd_a[i], odd_b[j])
                i, j = np.nonzero(near)
                found.append(np.stack([np.minimum(a[i], b[j]), np.maximum(a[i], b[j])], axis=1))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return run


def different_trees(trees: DataFrame) -> DataFrame:
    """One tree for each set of documents, from rows ``shingle, key``."""
    marks = [F.bit_xor(F.xxhash64("key", F.lit(i))).alias(f"mark_{i}") for i in range(2)]
    chosen = (trees.groupBy("shingle").agg(F.count("*").alias("k"), *marks)
              .groupBy("k", "mark_0", "mark_1").agg(F.min("shingle").alias("shingle")).select("shingle"))
    return trees.join(unbounded(chosen), "shingle", "left_semi")


def across_components(trees: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that the bound allows, from rows ``shingle, id, component`` and ``id, n, point, odd``."""
    order = Window.partitionBy("shingle").orderBy("n", "component", "id")
    member = F.struct("id", "component", "n", "point", "odd")
    mixed = trees.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    leaves = (trees.join(unbounded(mixed.select("shingle")), "shingle", "left_semi").join(points, "id").withColumn("leaf", F.floor((F.row_number().over(order) - 1) / LEAF))
              .groupBy("shingle", "leaf").agg(
                  F.collect_list(member).alias("members"), F.min("n").alias("least"), F.max("n").alias("most"),
                  F.min("component").alias("low"), F.max("component").alias("high"),
                  F.array(*[F.max(F.get("point", F.lit(i))) for i in range(GROUPS)]).alias("box")))
    leaves = milestone(leaves, "leaves")
    side = lambda rows, x: unbounded(rows.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in leaves.columns if c != "shingle"]))
    # A leaf meets itself where it is read. Only full leaves have others after them, so small trees are not shuffled.
    within = leaves.where("low <> high").select("members", "members").toDF("members_a", "members_b")
    return (side(leaves.where(F.size("members") == LEAF), "a").join(side(leaves.where("leaf > 0"), "b"), "shingle")
            .where("leaf_a < leaf_b and (low_a <> high_b or high_a <> low_b)")
            .where(100 * F.col("most_a") >= percent * F.col("least_b"))
            .where((100 + percent) * most_shared("box_a", "box_b") >= percent * (F.col("least_a") + F.col("least_b")))
            .select("members_a", "members_b").union(within).mapInArrow(pairs_of_leaves(percent), "a long, b long").distinct())


def similar_documents(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: the smallest id that links lead to from it.

    Documents are linked when their sets of shingles have a Jaccard similarity of at
    least ``similarity``.
    """
    percent = round(100 * similarity)
    both = milestone(points(docs, shingle), "points")
    rows = both.where("busy is null").drop("busy")
    counted = (both.where("busy is not null").select(F.posexplode("busy").alias("at", "n")).groupBy("at")
               .agg(F.sum("n").alias("n")).toArrow())
    busy = np.zeros(COUNTERS, np.int64)
    busy[counted["at"].to_numpy()] = counted["n"].to_numpy()

    usable = rows.where("doc_id is not null and key is not null")
    sets = milestone(usable.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("key").alias("key"), F.first("n_shingles").alias("n"), F.first("point").alias("point"),
        F.first("odd").alias("odd")), "sets")
    trees = milestone(least_busy(docs, shingle, percent, busy).repartition("shingle").sortWithinPartitions("shingle", "key")
                   .mapInArrow(shared_only, "shingle long, key long"), "trees")
    central = trees.groupBy("key").agg(F.count("*").alias("shared")).join(unbounded(sets.select("key", "id", "n")), "key")
    central = central.select("key", "id", (F.col("shared") / F.col("n")).alias("share"))
    trees = milestone(different_trees(trees).join(unbounded(central), "key"), "different-trees")

    # Each document with the centre of its trees, where sizes and points allow a link.
    centres = trees.groupBy("shingle").agg(F.max_by("id", F.struct("share", "key")).alias("a"))
    spokes = milestone(trees.join(unbounded(centres), "shingle").where("a <> id").select("a", F.col("id").alias("b")).distinct(), "spokes")
    spokes = milestone(by_parities(attached(spokes, sets.select("id", "n", "odd")), percent), "near-spokes")
    pairs = milestone(attached(spokes, sets.select("id", "n", "point"))
                   .where((100 + percent) * most_shared("point_a", "point_b") >= percent * (F.col("n_a") + F.col("n_b")))
                   .select("a", "b"), "pairs")

    def confirmed(some: DataFrame) -> DataFrame:
        groups = F.array_distinct(F.transform("runs", lambda run: (run.bitwiseAND(FINER - 1) - FINER // 2).cast("short")))
        full = milestone(full_sets(docs, some.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle)
                      .withColumns({"n": F.size("runs"), "groups": groups}), "full-sets")
        sets_of = lambda column: full.select("id", "n", F.col(column).alias("set"))

        # Shingles of one document that fall into one group may hide each other: they all count as shared.
        shared, hidden = F.size(F.array_intersect("set_a", "set_b")), F.col("n_a") - F.size("set_a")
        possible = attached(some, sets_of("groups")).where((100 + percent) * (shared + hidden) >= percent * (F.col("n_a") + F.col("n_b")))
        return (attached(milestone(possible.select("a", "b"), "possible"), sets_of("runs"))
                .where((F.col("n_a") > 0) & ((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b")))).select("a", "b"))

    found = connected_components(confirmed(pairs))
    members = trees.join(unbounded(found), "id", "left").select("shingle", "id", F.coalesce("component", "id").alias("component"))
    points_in_trees = may_be_among(sets.select("id", "n", "point", "odd"), trees, "id").where("maybe").drop("maybe")
    apart = milestone(across_components(members, unbounded(points_in_trees), percent), "apart")
    found = connected_components(confirmed(apart).union(found))

    home = sets.join(unbounded(found), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return (rows.join(unbounded(home), "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word shingles."""
    return similar_documents(documents(spark, tables_dir))
