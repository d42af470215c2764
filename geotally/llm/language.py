"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of signs. Three letters in a row are bound
into one vector by rotating the first twice and the second once and multiplying
all three; the vectors of a text's letter triples are bundled (added) into its
profile. A language's prototype is the sum of the profiles of labelled texts, and
a text gets the language whose prototype has the largest cosine with its profile.

Texts without a letter, null texts, and all texts when no labelled one exists, get
``und`` with score 0. Equal cosines go to the language that comes first by name.
Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.corpus import documents

SIZE = 1024                # signs in a vector
LABELLED = 2_000           # labelled texts of each language used to learn its prototype, about
REMEMBER = 12_000          # letter triples whose vectors a worker keeps
UNKNOWN = "und"
SPACE = 32


class Profiler:
    """Profiles of texts; keeps the vectors of letters and of frequent triples."""

    def __init__(self, size: int = SIZE):
        self.size = size
        self.letters: dict[int, np.ndarray] = {}
        self.row: dict[int, int] = {}
        self.table = np.empty((REMEMBER, size), np.float32)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.float32), self.size)
        return self.letters[code]

    def bind(self, triple: int) -> np.ndarray:
        a, b, c = triple >> 42, triple >> 21 & 0x1FFFFF, triple & 0x1FFFFF
        return np.roll(self.letter(a), 2) * np.roll(self.letter(b), 1) * self.letter(c)

    def triples(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct letter triples of a text and how often each occurs; other signs separate words."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        kinds, back = np.unique(codes, return_inverse=True)
        codes = np.array([k if chr(k).isalpha() else SPACE for k in kinds.tolist()], np.int64)[back]
        codes = np.concatenate([[SPACE], codes, [SPACE]])
        codes = codes[np.concatenate([[True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)])]
        if len(codes) < 3:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)

    def profile(self, text: str | None) -> np.ndarray | None:
        """The bundled vector of unit length; None without letters. Frequent triples count by their square root."""
        keys, counts = self.triples(text or "")
        if not len(keys):
            return None
        weights, total = np.sqrt(counts).astype(np.float32), np.zeros(self.size, np.float32)
        for at in range(0, len(keys), REMEMBER // 2):
            part = keys[at: at + REMEMBER // 2].tolist()
            if len(self.row) + len(part) > REMEMBER:
                self.row.clear()
            for k in part:
                if k not in self.row:
                    self.table[len(self.row)] = self.bind(k)
                    self.row[k] = len(self.row)
            total += weights[at: at + len(part)] @ self.table[[self.row[k] for k in part]]
        length = np.linalg.norm(total)
        return total / length if length else None


def learn(labelled: DataFrame, per_language: int = LABELLED, size: int = SIZE) -> tuple[list[str], np.ndarray]:
    """Language names and prototypes from rows ``doc_id, text, lang``.

    About ``per_language`` texts of each language are used, picked by a hash of their
    id. Tasks add up profiles; only one vector for each language reaches the driver.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], np.empty((0, size), np.float32)
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, sums = Profiler(size), {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"], strict=True):
                if (p := profiler.profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + p.astype(np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "at": np.arange(size), "value": total})

    rows = (picked.select("text", "lang").mapInPandas(add, "lang string, at int, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas())
    if rows.empty:
        return [], np.empty((0, size), np.float32)
    table = rows.pivot(index="lang", columns="at", values="value").sort_index()
    vectors = table.to_numpy()
    return list(table.index), (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score`` for rows ``doc_id, text``; the score is the cosine, 0 when negative."""
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(prototypes.shape[1])
        for batch in batches:
            names, scores = [], []
            for text in batch[1]:
                p = profiler.profile(text.as_py()) if languages else None
                if p is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    cosines = prototypes @ p
                    best = int(np.argmax(cosines))
                    names.append(languages[best])
                    scores.append(float(min(1.0, max(0.0, cosines[best]))))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(names, pa.string()), pa.array(scores, pa.float64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by id, that no prototype has seen."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; prototypes come from the documents that are not held out."""
    docs = documents(spark, tables_dir)
    languages, prototypes = learn(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify(docs, languages, prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
