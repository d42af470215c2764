"""Packing documents into training sequences of a fixed length.

Each task packs its own rows: it encodes texts, gathers windows' worth of tokens
and balances them by Karmarkar-Karp differencing. Nothing is shuffled, and a task
holds one group of windows at a time, whatever the size of its input.

Null texts count as empty, so such a document is its end token alone. Rows with
repeated or null ids are packed one by one. An empty table packs into no rows.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.corpus import documents, text_of

LENGTH = 2048
WINDOWS = 32        # balanced together
END = 1             # id that ends each document
TOKENIZER = "word_bpe_49k.json"

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

# What the tokenizer's own pattern finds in lower-case Latin-1 text: endings after an
# apostrophe, runs of letters, single digits, and runs of other signs; white space is dropped.
LETTERS, DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
PIECES = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[{DIGITS}]|[^\t-\r \x85\xa0{LETTERS}{DIGITS}]+")


class Numbers(dict):
    """Numbers the keys asked for, and lists those that were new."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class WordEncoder:
    """Encodes texts and remembers the ids of their words.

    Ids never span two pieces of the pattern, so the ids of a text are those of its
    pieces in order, and a piece seen before costs a lookup. New ones are encoded
    together; an id that ends a word ends a piece. Texts with characters beyond Latin-1,
    or with something like a special token, go through the tokenizer as a whole. Ids are
    little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str, remember: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole, self.pieces = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.pieces.normalizer = None
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.remember = remember
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.starts = Numbers(), np.empty(0, "<u4"), np.zeros(1, np.int64)

    def learn(self) -> None:
        """Adds the ids of all new pieces."""
        new, self.known.new = self.known.new, []
        lines = [" ".join(new[i: i + 1000]) for i in range(0, len(new), 1000)]
        found = [np.array(e.ids, "<u4") for e in self.pieces.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([self.ids[:0], *found])
        self.starts = np.concatenate([self.starts, len(self.ids) + 1 + np.flatnonzero(self.ends[ids])])
        self.ids = np.concatenate([self.ids, ids])

    @staticmethod
    def split(text: str) -> list[str] | None:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return None
        return None if "<|" in text else PIECES.findall(text.lower())

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > self.remember:
            self.forget()
        numbered = [None if pieces is None else np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
                    for pieces in map(self.split, texts)]
        self.learn()
        for text, numbers in zip(texts, numbered, strict=True):
            if numbers is None:
                yield np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                first = self.starts[numbers]
                size = self.starts[numbers + 1] - first
                to = np.cumsum(size)
                yield self.ids[np.repeat(first - to + size, size) + np.arange(size.sum())].tobytes()


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Deals items to ``k`` windows of near-equal sums: the item numbers of each window.

    Karmarkar-Karp: start with one partial partition per item, and keep merging the
    two with the largest spread, the fullest windows of one with the emptiest of the
    other, until one is left.
    """
    tie = count()
    heap = [(-s, next(tie), [(0, ())] * (k - 1) + [(s, (i,))]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = sorted([(x + y, (p, q) if p and q else p or q) for (x, p), (y, q) in zip(a, reversed(b), strict=True)], key=lambda w: w[0])
        heapq.heappush(heap, (both[0][0] - both[-1][0], next(tie), both))

    def items(tree) -> list[int]:
        found, left = [], [tree]
        while left:
            node = left.pop()
            left.extend(x for x in node if isinstance(x, tuple))
            found.extend(x for x in node if isinstance(x, int))
        return found
    return [items(tree) for _, tree in heap[0][2]] if heap else []


def balance(sizes: list[int], capacity: int, k: int | None = None) -> list[list[int]]:
    """Whole items in as few near-equal windows as hold them: one window more whenever one is over capacity."""
    k = k or max(1, -(-sum(sizes) // capacity))
    found = difference(sizes, k)
    while any(sum(sizes[i] for i in window) > capacity for window in found):
        k += 1
        found = difference(sizes, k)
    return found


class Packer:
    """Gathers pieces ``(document, start, length)`` and gives out full sequences."""

    def __init__(self, length: int, windows: int, first_id: int):
        self.length, self.windows, self.ids = length, windows, count(first_id)
        self.waiting: list[tuple] = []
        self.size = 0

    def place(self, pieces: list[tuple]) -> Iterator[tuple]:
        sequence, offset = next(self.ids), 0
        for doc, start, length in pieces:
            ids = doc[1][4 * start: 4 * (start + length)]
            yield doc[0], start, length, zlib.crc32(ids), len(doc[1]) // 4, sequence, offset
            offset += length

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        doc, n, start = (doc_id, ids), len(ids) // 4, 0
        while n - start >= self.length:
            yield from self.place([(doc, start, self.length)])
            start += self.length
        if start < n:
            self.waiting.append((doc, start, n - start))
            self.size += n - start
        if self.size >= self.windows * self.length:
            yield from self.pack(self.windows)

    def pack(self, k: int) -> Iterator[tuple]:
        """Fills ``k`` sequences to the last place; what is over in the waiting pieces stays."""
        rest, over = [], self.size - k * self.length
        while over:
            doc, start, length = self.waiting.pop()
            if length > over:
                self.waiting.append((doc, start, length - over))
                start, length = start + length - over, over
            rest.append((doc, start, length))
            over -= length
        windows = [[self.waiting[i] for i in w] for w in difference([p[2] for p in self.waiting], k)]
        spare: list[tuple] = []
        room = []
        for w in windows:
            fill = sum(p[2] for p in w)
            while fill > self.length:
                doc, start, length = w.pop()
                cut = min(length, fill - self.length)
                if cut < length:
                    w.append((doc, start, length - cut))
                spare.append((doc, start + length - cut, cut))
                fill -= cut
            room.append(self.length - fill)
        for w, free in zip(windows, room, strict=True):
            while free:
                doc, start, length = spare.pop()
                take = min(length, free)
                w.append((doc, start, take))
                if take < length:
                    spare.append((doc, start + take, length - take))
                free -= take
            yield from self.place(w)
        self.waiting, self.size = rest, sum(p[2] for p in rest)

    def finish(self) -> Iterator[tuple]:
        """The last windows, and sequences of smaller powers of two for what is left: none needs padding."""
        if k := self.size // self.length:
            yield from self.pack(k)
        while self.size:
            want = 1 << (self.size.bit_length() - 1)
            pieces, self.size = [], self.size - want
            while want:
                doc, start, length = self.waiting.pop()
                if length > want:
                    self.waiting.append((doc, start + want, length - want))
                    length = want
                pieces.append((doc, start, length))
                want -= length
            yield from self.place(pieces)


def pack(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, windows: int = WINDOWS) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and place in it."""
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.int64()) for n in names])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        packer = Packer(length, windows, TaskContext.get().partitionId() << 36)
        end, found = END.to_bytes(4, "little"), []
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for doc_id, ids in zip(part[0].to_pylist(), encoder.encode(part[1].to_pylist()), strict=True):
                    found.extend(packer.add(doc_id, ids + end))
                if len(found) > 5000:
                    yield rows(found)
                    found = []
        found.extend(packer.finish())
        if found:
            yield rows(found)

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, SCHEMA)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack(documents(spark, tables_dir), default_tokenizer())
