"""Removes every passage of at least ``LENGTH`` bytes that stands somewhere else too.

This is suffix sorting with the suffixes cut at ``LENGTH`` bytes, since more is
never compared. As in difference-cover sorting, a sample of the suffixes is named
and compared first and settles most of the others:

1. The sample is chosen by content: of all places in a stretch of ``REACH`` bytes,
   the one with the smallest hash. Equal passages are therefore sampled at equal
   places, a fiftieth to a seventieth of all.
2. Suffixes between two samples belong to the next sample. Its name is a hash of
   the bytes that all of them have in common. A name that occurs once rules out
   repeats for all its suffixes.
3. Where the whole stretch around a sample occurs twice, all its suffixes do.
4. The rest, at the edges of repeated passages, are named one by one. Those with a
   name of their own are taken out again; all others are repeats.

A passage of short words can be long and still have fewer than ``LENGTH`` bytes. It is
never removed, but the same search over words instead of bytes finds and counts all
repeated passages of over 50 words.

Names are 64-bit hashes. Null texts are empty, and matches never cross documents.
Rows that repeat an id with the same text are separate documents that match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.byte_ranges import RangeHasher, cut, grouped, mix
from geotally.llm.corpus import documents, may_be_among, milestone, text_of, unbounded

LENGTH = 400
REACH = 128          # suffixes that choose a sample together
SEED = 24            # bytes whose hash chooses it


def load_bytes(hasher: RangeHasher, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    hasher.load(data)
    return bounds


def load_words(hasher: RangeHasher, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Loads one value for each word, whatever white space parts them."""
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    joined = np.concatenate([[False], inside[:-1] & inside[1:], [False]])
    joined[bounds] = False
    starts, ends = np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1
    hasher.load(data)
    hasher.load_values(hasher(starts, ends))
    return np.searchsorted(starts, bounds)


class Unit(NamedTuple):
    """What passages are measured in. ``load`` fills a hasher with texts and returns their bounds in this unit."""

    load: Callable[[RangeHasher, np.ndarray, np.ndarray], np.ndarray]
    length: int
    reach: int
    seed: int


BYTES = Unit(load_bytes, LENGTH, REACH, SEED)
WORDS = Unit(load_words, length=51, reach=32, seed=4)


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    least, have = values, 1
    while have < size:
        step = min(have, size - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    return least


def stretches(hasher: RangeHasher, data: np.ndarray, bounds: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """For each sample: its text's number, its first suffix, how many suffixes it has, its name, and the stretch's name."""
    none = np.empty(0, np.int64)
    if len(data) < unit.length:
        return none, none, none, none, none
    bounds = unit.load(hasher, data, bounds)
    size = int(bounds[-1])
    if size < unit.length:
        return none, none, none, none, none
    bits = np.uint64(size.bit_length())
    chosen = hasher.every(unit.seed) >> bits << bits | np.arange(size - unit.seed + 1, dtype=np.uint64)
    sample = (sliding_least(chosen, unit.reach) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[: size - unit.length + 1]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(sample)]
    inside = np.arange(len(sample)) + unit.length <= bounds[text + 1]
    places = np.flatnonzero(inside)
    if not len(places):
        return none, none, none, none, none
    new = np.concatenate([[True], (np.diff(sample[places]) != 0) | (np.diff(text[places]) != 0)])
    first = places[new]
    count = np.diff(np.concatenate([np.flatnonzero(new), [len(places)]]))
    at = sample[first]
    whole = hasher(first, first + count - 1 + unit.length)
    return (text[first], first - bounds[text[first]], count, hasher(at, at + unit.length - unit.reach + 1).view(np.int64),
            mix(whole + (at - first).astype(np.uint64)).view(np.int64))


def samples(docs: DataFrame, unit: Unit) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for row, data, bounds in grouped(batch["bytes"]):
                text, first, count, name, whole = stretches(hasher, data, bounds, unit)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(pa.array(text + row)), pa.array(first, pa.int32()), pa.array(count, pa.int32()),
                     pa.array(name), pa.array(whole)], names=["row", "first", "n", "name", "whole"])
    return docs.select("row", "bytes").mapInArrow(run, "row long, first int, n int, name long, whole long")


def single_suffixes(docs: DataFrame, unit: Unit) -> DataFrame:
    """``row, first, suffix`` for the stretches in ``asked`` of each text; ``first`` is -1 in a stretch known to repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for row, data, bounds in grouped(batch["bytes"]):
                bounds = unit.load(hasher, data, bounds)
                asked = batch["asked"].slice(row, len(bounds) - 1)
                first, n, twice = (asked.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("first", "n", "twice"))
                text = np.repeat(np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy()), n)
                places = places_of(first, n)
                starts = bounds[text] + places
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(pa.array(text + row)), pa.array(np.where(np.repeat(twice, n), -1, places), pa.int32()),
                     pa.array(hasher(starts, starts + unit.length).view(np.int64))], names=["row", "first", "suffix"])
    return docs.select("row", "bytes", "asked").mapInArrow(run, "row long, first int, suffix long")


def places_of(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """All places of stretches that start at ``first`` and hold ``n`` suffixes."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def repeated_places(docs: DataFrame, unit: Unit = BYTES) -> DataFrame:
    """``row, first, n, alone`` for texts ``row, bytes``: stretches whose suffixes occur elsewhere, but for the places in ``alone``."""
    every = samples(docs, unit)
    names = every.groupBy("name").agg(F.count("*").alias("k"), (F.min("whole") != F.max("whole")).alias("mixed")).where("k > 1")
    # Only stretches under a name with several kinds are looked at again.
    known = [F.when(F.col("mixed"), F.col(c)).alias(c) for c in ("name", "whole")]
    shared = milestone(every.join(unbounded(names), "name").select("row", "first", "n", "mixed", *known), "samples")

    # One stretch of each kind, where a name has several kinds, stands for the rest.
    some = shared.where("mixed").groupBy("name", "whole").agg(F.min(F.struct("row", "first", "n")).alias("one"), (F.count("*") > 1).alias("twice"))
    asked = milestone(some.select("one.*", "twice").groupBy("row").agg(F.collect_list(F.struct("first", "n", "twice")).alias("asked")), "asked")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = may_be_among(docs, asked, "row").where("maybe").repartition(tasks, "row").join(unbounded(asked), "row")
    alone = (single_suffixes(texts, unit).groupBy("suffix").agg(F.count("*").alias("k"), F.min("row").alias("row"), F.min("first").alias("first"))
             .where("k = 1 and first >= 0").select("row", "first", F.lit(None).cast("int").alias("n")))
    stretch = F.col("n").isNotNull()
    return shared.select("row", "first", "n").union(alone).groupBy("row").agg(
        F.collect_list(F.when(stretch, F.col("first"))).alias("first"), F.collect_list("n").alias("n"),
        F.collect_list(F.when(~stretch, F.col("first"))).alias("alone"))


def repeated_words(docs: DataFrame) -> DataFrame:
    """``row, n_repeated_words`` for texts ``row, bytes``: the words in passages of over 50 words that occur elsewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for places in zip(batch["first"], batch["n"], batch["alone"], strict=True):
                first, n, alone = (p.values.to_numpy() for p in places)
                starts = np.setdiff1d(places_of(first, n), alone)
                counts.append(int(np.minimum(np.diff(starts), WORDS.length).sum()) + WORDS.length if len(starts) else 0)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(counts, pa.int64())], names=["row", "n_repeated_words"])
    return repeated_places(docs, WORDS).mapInArrow(run, "row long, n_repeated_words long").where("n_repeated_words > 0")


def without_places(text: bytes, first: pa.Array, n: pa.Array, alone: pa.Array) -> tuple[bytes, int, int]:
    """A text without the bytes that its repeated suffixes cover; the bytes and the separate runs removed."""
    repeats = np.zeros(len(text) + 2, bool)
    repeats[1 + places_of(first.to_numpy(), n.to_numpy())] = True
    repeats[1 + alone.to_numpy()] = False
    edges = np.flatnonzero(repeats[1:] != repeats[:-1])
    return cut(text, edges[::2].tolist(), (edges[1::2] - 1 + LENGTH).tolist())


def remove_repeats(docs: DataFrame, count_words: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes left) for every document.

    ``count_words`` adds ``n_repeated_words``, at the cost of a second search: the words of the input that lie
    in a passage of over 50 words which stands elsewhere too, removed or not.
    Texts without a repeated sample stay where they are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", text_of()).alias("row"),
                        text_of().cast("binary").alias("bytes"))
    words = milestone(repeated_words(texts), "words") if count_words else None
    spans = repeated_places(texts)
    spans = spans.join(unbounded(words), "row", "full") if count_words else spans
    spans = milestone(spans, "spans")
    counts = ["n_repeated_words"] if count_words else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, *places in zip(batch["bytes"], batch["first"], batch["n"], batch["alone"], strict=True):
                text = text.as_py()
                kept, removed, runs = without_places(text, *(p.values for p in places)) if places[0].is_valid else (text, 0, 0)
                out.append((len(text), removed, runs, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, *(batch[c].fill_null(0) for c in counts)],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *counts])

    marked = may_be_among(texts, spans, "row")
    untouched = marked.where("not maybe").select(
        "doc_id", F.length("bytes").cast("long"), F.lit(0), F.lit(0), "bytes", *(F.lit(0) for _ in counts))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary" + "".join(f", {c} long" for c in counts)
    return (marked.where("maybe").join(unbounded(spans), "row", "left").select("doc_id", "bytes", "first", "n", "alone", *counts)
            .mapInArrow(run, schema).union(untouched))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of what is left."""
    return remove_repeats(documents(spark, tables_dir), count_words=True).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated_words")
