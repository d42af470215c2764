"""Substring deduplication with content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends at the smallest hash of
every ``WINDOW`` bytes. Chunks therefore begin and end at the same bytes of a passage
wherever it stands, none is longer than the window unless its text repeats itself
within one, and an insertion changes only the chunks around it. Chunks are compared by a
64-bit digest. The document with the smallest id keeps a repeated chunk; it is
removed everywhere else, and from later places in the same document.

A single short chunk may repeat by chance, so repeated chunks count only in runs of
at least ``LEAST`` bytes. Null texts are empty. Rows that repeat an id are the same
document and keep their text; rows without an id come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.byte_ranges import RangeHasher, cut, grouped
from geotally.llm.corpus import documents, text_of

WINDOW = 64          # most bytes in a chunk, a power of two; the average is half of it
ROLL = 32            # bytes that the gear hash depends on
LEAST = 80           # bytes in a run of repeated chunks
GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks end, over several texts laid end to end; every text ends one."""
    h, have = GEAR[data], 1
    while have < ROLL:
        h = np.concatenate([h[:have], h[have:] + (h[:-have] << np.uint32(have))])
        have *= 2
    # The smallest hash of each window and its place, over windows inside one text whose hashes are its own.
    least, have = (h.astype(np.uint64) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64), 1
    while have < WINDOW:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    inside = np.zeros(len(least) + 1, np.int32)
    first, last = bounds[:-1] + ROLL - 1, bounds[1:] - WINDOW + 1
    np.add.at(inside, first[first < last], 1)
    np.add.at(inside, last[first < last], -1)
    places = np.unique(least[np.cumsum(inside[:-1]) > 0] & np.uint64(2**32 - 1)).astype(np.int64)
    again = (h[places[1:]] == h[places[:-1]]) & (np.diff(places) < WINDOW)
    return np.union1d(places[np.concatenate([[True], ~again])[: len(places)]] + 1, bounds[1:][np.diff(bounds) > 0])


def chunks(texts: DataFrame) -> DataFrame:
    """``row, doc, digest, first, n, again`` for texts ``row, doc, bytes``; ``again``: seen before in the same text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for row, data, bounds in grouped(batch["bytes"]):
                if not len(data):
                    continue
                hasher.load(data)
                ends = chunk_ends(data, bounds)
                starts = np.concatenate([[0], ends[:-1]])
                digest = hasher(starts, ends).view(np.int64)
                text = np.searchsorted(bounds, ends, "left") - 1
                order = np.lexsort((starts, digest, text))
                again = np.zeros(len(ends), bool)
                again[order[1:]] = (digest[order[1:]] == digest[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
                rows = pa.array(text + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(rows), batch["doc"].take(rows), pa.array(digest), pa.array(starts - bounds[text], pa.int32()),
                     pa.array(ends - starts, pa.int32()), pa.array(again)], names=["row", "doc", "digest", "first", "n", "again"])
    return texts.select("row", "doc", "bytes").mapInArrow(run, "row long, doc long, digest long, first int, n int, again boolean")


def deduplicate(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_repeated, n_removed, n_spans, kept_in, kept`` for every document.

    ``n_repeated`` counts bytes that stand elsewhere too, ``n_removed`` those taken
    out here; ``kept_in`` lists the documents that keep them, ``kept`` is what is left.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
                        F.xxhash64("doc_id", text_of()).alias("row"), text_of().cast("binary").alias("bytes"))
    every = chunks(texts)
    owners = (every.groupBy("digest").agg(F.count("*").alias("k"), F.min("doc").alias("owner")).where("k > 1").drop("k"))
    places = (every.join(owners, "digest").groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("first", "n", ((F.col("doc") == F.col("owner")) & ~F.col("again")).alias("own"), "owner"))).alias("places")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch["bytes"], batch["places"], strict=True):
                text, runs = text.as_py(), []
                for p in found.as_py() or []:
                    if not runs or p["first"] > runs[-1][-1]["first"] + runs[-1][-1]["n"]:
                        runs.append([])
                    if not runs[-1] or p["first"] != runs[-1][-1]["first"]:
                        runs[-1].append(p)
                runs = [r for r in runs if sum(p["n"] for p in r) >= LEAST]
                gone = [p for r in runs for p in r if not p["own"]]
                kept, removed, spans = cut(text, [p["first"] for p in gone], [p["first"] + p["n"] for p in gone])
                out.append((len(text), sum(p["n"] for r in runs for p in r), removed, spans, sorted({p["owner"] for p in gone}), kept))
            if out:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True))],
                    names=["doc_id", "n_bytes", "n_repeated", "n_removed", "n_spans", "kept_in", "kept"])
    return (texts.join(places, "row", "left").select(F.col("doc_id").cast("long").alias("doc_id"), "bytes", "places").mapInArrow(
        run, "doc_id long, n_bytes long, n_repeated long, n_removed long, n_spans long, kept_in array<long>, kept binary"))


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What chunk deduplication removes from every document, and a digest of what is left."""
    return (deduplicate(documents(spark, tables_dir)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
