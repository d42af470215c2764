"""License texts and notices in documents.

Whole licenses and their standard headers, and short notices that cite a license, are
cut into runs of words, of which winnowing keeps the one with the smallest hash in each
window. The kept ones form inverted indexes. A document is winnowed the same way; what
it shares with an index names candidates and where they would start.

A short notice is aligned word by word within a narrow band and must be there almost
whole. A license text is followed from a shared run in both directions, past changes of
a few words, so any longer passage of it is found, and ``coverage`` says how much of the
license it is. Words that tell licenses apart, such as versions, must agree in both.
A passage that several licenses share counts for the shortest of them.

Only documents with a license have rows. Null and empty texts have none. Repeated
rows are scanned one by one. The index is small and fixed, so each worker builds it.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.corpus import documents, text_of

CC_KINDS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}

# Notices as documents usually cite licenses.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "MIT": ("Released under the MIT License",),
    "ISC": ("Released under the ISC License",),
    "BSD": ("Released under the BSD License",),
    "MPL-2.0": ("Licensed under the Mozilla Public License, version 2.0",),
    **{name: (f"This work is licensed under the GNU {kind}General Public License, version {v}",) for name, (kind, v) in GNU.items()},
    **{f"CC-{short}-{v}": (f"Licensed under CC {short} {v}", f"This work is licensed under a Creative Commons {kind} {v} {where} License")
       for short, kind in CC_KINDS.items() for v, where in (("4.0", "International"), ("3.0", "Unported"))},
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as "
    "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
    "FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details.")
TELLING = {"noncommercial", "commercial", "sharealike", "noderivatives", "noderivs", "nc", "sa", "nd", "lesser", "affero",
           "mit", "isc", "bsd", "apache", "mozilla", "gnu"}
WORDS = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
GRAM, WINDOW, BAND = 3, 3, 6
COVERAGE = 0.8
PASSAGE = 16         # words of a license text that count as a passage of it
CHANGE = 12          # most words that a change inside a passage spans


def license_texts() -> list[tuple[str, str]]:
    """Names and texts of whole licenses, without their advice on use, and of standard headers."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    whole = [(f.stem, f.read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0]) for f in files]
    return whole + [(name, GNU_HEADER.format(*of)) for name, of in GNU.items()]


def telling(words: list[str]) -> set[str]:
    """Versions and other words that tell licenses apart."""
    return {w.removesuffix(".0") for before, w in zip(["", *words], words)
            if w in TELLING or (w[0].isdigit() and ("." in w or before in ("version", "v")))}


def winnow(words: np.ndarray, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of words that winnowing keeps."""
    n = len(words) - gram + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for i in range(gram):
        h = (h ^ words[i: n + i]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    if n < WINDOW:
        kept = np.array([int(np.argmin(h))])
    else:
        views = np.lib.stride_tricks.sliding_window_view(h, WINDOW)
        kept = np.unique(np.argmin(views, axis=1) + np.arange(len(views)))
    return kept, h[kept]


def known(hashes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Which hashes are in a sorted index."""
    return np.searchsorted(index, hashes, "right") > np.searchsorted(index, hashes, "left")


def align(notice: list[str], words: list[str], start: int) -> tuple[int, int, int]:
    """Best alignment near a place: matched words, and the first and last matched place in ``words``.

    Row by row over the notice; a cell holds the matches so far and where they began.
    """
    low, width = start - BAND, 2 * BAND + 1
    before = [(0, -1, -1)] * (width + 1)
    for i, word in enumerate(notice):
        row, left = [], (0, -1, -1)
        for k in range(width):
            at = low + i + k
            best = max(before[k + 1], left, key=lambda c: (c[0], c[1], -c[2]))
            if 0 <= at < len(words) and words[at] == word:
                n, first, _ = before[k]
                if n + 1 > best[0]:
                    best = (n + 1, at if n == 0 else first, at)
            row.append(best)
            left = best
        before = [*row, (0, -1, -1)]
    return max(before, key=lambda c: (c[0], c[1], -c[2]))


def follow(license_words: list[str], words: list[str], i: int, j: int, step: int) -> tuple[int, int, int]:
    """Words that agree from places ``i`` and ``j`` on, and the last places that do; a change ends where three words agree again."""
    n, last = 0, (i - step, j - step)

    def agree(i: int, j: int) -> bool:
        return 0 <= i < len(license_words) and 0 <= j < len(words) and license_words[i] == words[j]

    while True:
        while agree(i, j):
            n, last, i, j = n + 1, (i, j), i + step, j + step
        again = next(((i + a * step, j + (both - a) * step) for both in range(1, 2 * CHANGE + 1)
                      for a in range(max(0, both - CHANGE), min(both, CHANGE) + 1)
                      if all(agree(i + (a + k) * step, j + (both - a + k) * step) for k in range(3))), None)
        if again is None:
            return n, *last
        i, j = again


class Scanner:
    """The inverted indexes of notices and license texts, and the search of one text."""

    def __init__(self, notices: dict[str, tuple[str, ...]], texts: list[tuple[str, str]]):
        self.notices = [(name, WORDS.findall(text.lower())) for name, cited in notices.items() for text in cited]
        self.texts = [(name, WORDS.findall(text.lower())) for name, text in texts]
        self.words = {w: zlib.crc32(w.encode()) for _, words in self.notices + self.texts for w in words}
        self.index, self.hashes = self.indexed(self.notices, GRAM)
        self.text_index, self.text_hashes = self.indexed(self.texts, GRAM + 1)

    def indexed(self, some: list[tuple[str, list[str]]], gram: int) -> tuple[dict[int, list[tuple[int, int]]], np.ndarray]:
        index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(some):
            for at, h in zip(*winnow(self.codes(words), gram), strict=True):
                index[int(h)].append((k, int(at)))
        return index, np.array(sorted(index), np.uint64)

    def codes(self, words: list[str]) -> np.ndarray:
        return np.array([self.words.get(w, 0) for w in words], np.uint64)

    def cited(self, words: list[str], codes: np.ndarray) -> Iterator[tuple[int, float, int, int, str]]:
        """Short notices: matched words, their share, first and last place, and license."""
        places, hashes = winnow(codes)
        hit, tried = known(hashes, self.hashes), set()
        for at, h in zip(places[hit].tolist(), hashes[hit].tolist(), strict=True):
            for k, offset in self.index[h]:
                if any((k, at - offset + d) in tried for d in range(-2, 3)):
                    continue
                tried.add((k, at - offset))
                name, notice = self.notices[k]
                n, first, last = align(notice, words, at - offset)
                added, missing = last - first + 1 - n, len(notice) - n
                if n - added < COVERAGE * len(notice):
                    continue
                start = first if words[first] == notice[0] else max(0, first - missing)
                end = last if words[last] == notice[-1] else last + missing
                if telling(words[start: end + 1]) == telling(notice):
                    yield n, n / len(notice), first, last, name

    def passages(self, words: list[str], codes: np.ndarray) -> Iterator[tuple[int, float, int, int, str]]:
        """The same for passages of license texts."""
        places, hashes = winnow(codes, GRAM + 1)
        hit, done = known(hashes, self.text_hashes), defaultdict(list)
        for at, h in zip(places[hit].tolist(), hashes[hit].tolist(), strict=True):
            for k, offset in self.text_index[h]:
                name, text = self.texts[k]
                if any(a <= at <= b and c <= offset <= d for a, b, c, d in done[k]):
                    continue
                after, to, last = follow(text, words, offset, at, 1)
                before, since, first = follow(text, words, offset - 1, at - 1, -1)
                done[k].append((first, last, since, to))
                n = before + after
                if (n >= PASSAGE and n >= COVERAGE * max(last - first + 1, to - since + 1)
                        and telling(words[first: last + 1]) == telling(text[since: to + 1])):
                    yield n, n / len(text), first, last, name

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """License, share of its words that match, and start and end in the text."""
        text = text.replace("\u0130", "i").lower()     # the one letter that becomes two in lower case and would shift places
        words = WORDS.findall(text)
        codes = self.codes(words)
        found = [*self.cited(words, codes), *self.passages(words, codes)]
        if not found:
            return []
        marks = [m.span() for m in WORDS.finditer(text)]
        out, taken = [], []
        for _, share, first, last, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                out.append((name, share, marks[first][0], marks[last][1]))
        return sorted(out, key=lambda f: f[2])


def scan_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row for each license text or notice found: ``doc_id, license, coverage, start, end``."""
    texts = [] if notices else license_texts()
    notices = notices or NOTICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, texts)
        for batch in batches:
            rows = [(i, *f) for i, text in enumerate(batch["text"]) for f in scanner.scan(text.as_py())]
            if rows:
                at, *rest = zip(*rows, strict=True)
                types = (pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at)), *(pa.array(c, t) for c, t in zip(rest, types, strict=True))],
                    names=["doc_id", "license", "coverage", "start", "end"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).mapInArrow(
        run, "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return scan_licenses(documents(spark, tables_dir))
