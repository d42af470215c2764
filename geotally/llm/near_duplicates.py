"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles. Two documents are linked when their
sets have a Jaccard similarity of at least ``similarity``; linked documents form a
component, and its smallest id is kept.

1. Documents with equal sets are one from here on, so copies cost nothing.
2. Several independent trees branch the sets: a node's children are the values of
   one more minwise token, and a document goes where its own token leads. Similar
   sets share long paths. Nodes with few documents end there and all their pairs
   become candidates; large ones branch further.
3. A node that is still large after six tokens holds a large group of similar sets.
   Its documents are compared with one of them, and so they are in each node of the
   longer paths below. A document thus meets its closest relatives in every tree,
   and the pairs grow with the number of documents, not with its square.
4. Candidates are confirmed on the full sets. Pairs inside a component that is
   already joined need no check.
5. Texts on one template crowd the same nodes without being similar enough, and a
   real partner may not be the one that a document was compared with. So documents of
   large nodes are also joined exactly, wherever they are not in one component yet:
   with the runs of words in order of frequency, two similar sets share one of their
   first runs. What a template repeats comes late in that order and makes no pairs.

Documents without words, null texts and null ids are linked with nothing and kept.
Rows that repeat an id are one document, which is linked wherever one of its texts is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.corpus import documents, may_be_among, milestone, text_of, unbounded
from geotally.operators.graph import connected_components

TOKENS = 96          # minwise tokens of a document, 16 bits of each
TREES = 20           # a pair at 0.8 shares a path of four in 41 % of the trees: one in 40,000 shares none
DEPTHS = (4, 6)      # tokens in a path before its node is looked at
DEEPER = (10, 16)    # the same, below nodes that are still large
SMALL = 16           # documents in a node whose pairs are all compared
COUNTERS = 1 << 18   # shared counters for the frequency of runs; sharing changes the order of runs, not the result
LISTED = 512         # documents of one run's list in a task
ESTIMATE = 0.2       # a pair is checked if its estimated similarity is at most this much too low (five deviations)

FACTORS = np.random.default_rng(7).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PATHS = [np.random.default_rng(t).permutation(TOKENS)[: max(DEEPER)].tolist() for t in range(TREES)]


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; a shorter text is one run."""
    words = [xxhash.xxh64_intdigest(w) for w in text.encode("utf-8", "replace").lower().split()]
    h = np.array(words, np.uint64)
    size = min(size, len(h))
    if not size:
        return h
    runs = h[: len(h) - size + 1].copy()
    for i in range(1, size):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[i: len(h) - size + 1 + i]
    return np.unique(runs)


def minwise(runs: np.ndarray) -> np.ndarray:
    least = np.full(TOKENS, 2**32 - 1, np.uint64)
    for at in range(0, len(runs), 4096):
        mixed = runs[at: at + 4096, None] * FACTORS
        least = np.minimum(least, (mixed >> np.uint64(32)).min(axis=0))
    return least.astype(np.uint16).view(np.int16)


def release_memory() -> None:
    """Python workers outlive their tasks; this hands back what earlier ones have freed."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, tokens``: a 128-bit digest of the set, and its minwise tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            n, ids, tokens = [], [], []
            for text in batch[1]:
                runs = shingles(text.as_py(), size)
                n.append(len(runs))
                ids.append(xxhash.xxh128_digest(runs.tobytes()) if len(runs) else None)
                tokens.append(minwise(runs) if len(runs) else None)
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(tokens, pa.list_(pa.int16()))],
                names=["doc_id", "n_shingles", "set_id", "tokens"])
        release_memory()
    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, tokens array<short>")


def full_sets(docs: DataFrame, asked: DataFrame, size: int) -> DataFrame:
    """``id, runs`` for the documents whose ``doc_id`` is asked for, and for a few others. No text is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [shingles(t.as_py(), size).view(np.int64) for t in part[1]]
                yield pa.RecordBatch.from_arrays([part[0], pa.array(sets, pa.list_(pa.int64()))], names=["id", "runs"])
        release_memory()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return may_be_among(texts, asked, "doc_id").where("maybe").drop("maybe").mapInArrow(run, "id long, runs array<long>")


def attached(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Pairs ``a, b`` with the columns of a table by ``id`` for both ends. Only rows that a pair may need are shuffled."""
    def side(x: str) -> DataFrame:
        named = table.select(F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in table.columns if c != "id"])
        return unbounded(may_be_among(named, pairs, x).where("maybe").drop("maybe"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def candidate_pairs(reps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a, b`` that meet in a tree, and the ids in nodes too large to compare all their pairs."""
    def branch(some: DataFrame, depth: int, above: int = 0) -> DataFrame:
        def node(d: int) -> Column:
            return F.xxhash64("tree", *[F.get("tokens", F.get("path", i)) for i in range(d)])
        paths = F.from_json(F.lit(str(PATHS)), "array<array<int>>")
        return (some.select("id", "tokens", F.posexplode(paths).alias("tree", "path"))
                .select("id", node(depth).alias("node"), node(above or depth).alias("parent")))

    def smallest_ids(rows: DataFrame) -> DataFrame:
        """The nodes with several documents, each with one more of its ids than a small node has at most."""
        place = F.row_number().over(Window.partitionBy("node").orderBy("id"))
        first = rows.select("node", "id", place.alias("place")).where(F.col("place") <= SMALL + 1)
        return milestone(first.groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids")).where("size(ids) > 1"), "nodes")

    def in_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
        pivots = nodes.select("node", F.col("ids")[0].alias("pivot"))
        return may_be_among(rows.select("node", "id"), pivots, "node").where("maybe").join(unbounded(pivots), "node")

    pairs, crowded, large, unsettled = [], reps, None, None
    for above, depth in zip((0, *DEPTHS), DEPTHS):
        rows = branch(crowded, depth, above)
        if large is not None:
            rows = rows.join(unbounded(large.select(F.col("node").alias("parent"))), "parent", "left_semi")
        nodes = smallest_ids(rows)
        large = nodes.where(F.size("ids") > SMALL)
        pairs.append(nodes.where(F.size("ids") <= SMALL).select("ids", F.posexplode("ids").alias("at", "a"))
                     .select("a", F.explode(F.slice("ids", F.col("at") + 2, SMALL)).alias("b")))
        members = milestone(in_nodes(rows, large).select("pivot", "id").distinct(), "large-nodes")
        ids = members.select("id").distinct()
        crowded = milestone(may_be_among(crowded, ids, "id").where("maybe").drop("maybe").join(unbounded(ids), "id"), "crowded")
        unsettled = crowded.select("id") if unsettled is None else unsettled
    deeper = reduce(DataFrame.union, [branch(crowded, depth) for depth in DEEPER])
    pivots = deeper.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where("n > 1")
    with_one = members.union(deeper.join(unbounded(pivots), "node").select("pivot", "id")).where("id <> pivot")
    return reduce(DataFrame.union, [*pairs, with_one]).distinct(), unsettled


def pairs_across(sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a, b`` of different components that can be similar enough, by the first run that they share.

    Both sets hold what they share from that run on, which bounds its place in either.
    In each run's list, the documents outside its most frequent component are compared
    with all others.
    """
    counted = (sets.select(F.explode("runs").alias("run")).groupBy(F.col("run").bitwiseAND(COUNTERS - 1).alias("counter"))
               .agg(F.count("*").alias("n")).toArrow())
    often = np.zeros(COUNTERS, np.int64)
    often[counted["counter"].to_numpy()] = counted["n"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, runs in zip(batch["id"].to_pylist(), batch["runs"], strict=True):
                runs = runs.values.to_numpy()
                n, times = len(runs), often[runs & (COUNTERS - 1)]
                first = np.lexsort((runs, times))[: n - -(-percent * n // 100) + 1]
                at = np.flatnonzero(times[first] > 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), i)), pa.array(np.full(len(at), n, np.int32)), pa.array(at.astype(np.int32)),
                     pa.array(runs[first[at]])], names=["id", "n", "at", "run"])

    firsts = sets.mapInArrow(run, "id long, n int, at int, run long").join(unbounded(found), "id", "left")
    firsts = milestone(firsts.withColumn("component", F.coalesce("component", "id")), "first-runs")
    main = (firsts.groupBy("run", "component").agg(F.count("*").alias("k")).groupBy("run")
            .agg(F.max(F.struct("k", "component"))["component"].alias("main"), F.count("*").alias("components"),
                 F.ceil(F.sum("k") / LISTED).alias("salts")).where("components > 1"))
    side = lambda rows, x: unbounded(rows.select("run", "salt", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "at", "component")]))
    # A busy run is dealt over several tasks, and each of them gets the documents outside its main component.
    listed = firsts.join(unbounded(main), "run")
    outside = listed.where("component <> main").withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    dealt = listed.withColumn("salt", F.pmod(F.xxhash64("id"), F.col("salts")))
    least = F.ceil(percent * (F.col("n_x") + F.col("n_y")) / (100 + percent) - 1e-6)
    return (side(outside, "x").join(side(dealt, "y"), ["run", "salt"]).where(F.col("component_x") != F.col("component_y"))
            .where((F.col("n_x") - F.col("at_x") >= least) & (F.col("n_y") - F.col("at_y") >= least))
            .select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document."""
    percent = round(100 * similarity)
    signed = milestone(signatures(docs, shingle), "signatures")
    sets_by_digest = signed.where("doc_id is not null and set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
    reps = milestone(sets_by_digest, "sets")

    def likely(pairs: DataFrame) -> DataFrame:
        """Leaves out pairs whose sizes or tokens rule the similarity out."""
        equal = F.size(F.filter(F.zip_with("tokens_a", "tokens_b", lambda x, y: x == y), lambda same: same))
        return (attached(milestone(pairs, "candidates"), reps.drop("set_id"))
                .where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
                .where(equal >= (similarity - ESTIMATE) * TOKENS).select("a", "b"))

    met, unsettled = candidate_pairs(reps.select("id", "tokens"))
    pairs = milestone(likely(met), "pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(unsettled)
    sets = milestone(full_sets(docs, asked, shingle), "full-sets")

    def confirmed(some: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("runs_a", "runs_b"))
        return milestone(attached(milestone(some, "to-confirm"), sets)
                      .where((F.size("runs_a") > 0) & ((100 + percent) * both >= percent * (F.size("runs_a") + F.size("runs_b")))).select("a", "b"), "links")

    def across(some: DataFrame, found: DataFrame) -> DataFrame:
        """The pairs whose ends are not in one component yet."""
        side = lambda x: unbounded(found.select(F.col("id").alias(x), F.col("component").alias(f"c_{x}")))
        return (some.join(side("a"), "a", "left").join(side("b"), "b", "left")
                .where(F.coalesce("c_a", "a") != F.coalesce("c_b", "b")).select("a", "b"))

    # First one pair for each document, then what is still apart, then what never met in a node.
    found = connected_components(confirmed(pairs.groupBy("b").agg(F.min("a").alias("a"))))
    found = connected_components(confirmed(across(pairs, found)).union(found))
    crowded = may_be_among(sets, unsettled, "id").where("maybe").drop("maybe")
    found = connected_components(confirmed(likely(pairs_across(crowded, found, percent))).union(found))

    home = reps.join(unbounded(found), "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    return (signed.drop("tokens").join(unbounded(home), "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller id."""
    gone = milestone(near_duplicates(docs, shingle, similarity).where("not kept").select("doc_id"), "gone")
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their two-word shingles."""
    return near_duplicates(documents(spark, tables_dir), shingle=2)
