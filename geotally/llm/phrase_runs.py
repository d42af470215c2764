"""Phrases that a text repeats many times in a row, found by internal pattern matching.

A run is a stretch of words in which words ``period`` apart are equal, as far as it goes
in both directions, and at least ``times`` periods long. Menus, broken scrapers and
models that got stuck leave such runs; one copy of the phrase is worth keeping.

1. The suffixes of a text are sorted by doubling: each pass names all stretches of twice
   as many words as the pass before, and equal stretches are neighbours in the order.
2. The text is cut into blocks of 2, 4, 8, ... words. A run of period p holds a whole
   block of the largest such size up to 2p, and the block occurs again exactly p words
   before or after. A wavelet tree over the suffix array finds these neighbouring
   occurrences among all places of the block.
3. Each distance found is a candidate period. The names of step 1 tell how far it holds.

Texts are processed in groups of about a million characters; a longer text is a group of
its own and needs about 100 bytes of memory a word. Null and empty texts have no words
and no runs, repeated rows are judged one by one, and null ids are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.corpus import text_of

GROUP = 1 << 20  # characters of text whose words are sorted together

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Order statistics of any stretch of an integer array, for many stretches at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit) & 1 == 1
            zeros = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many values in places ``low`` to ``high`` (excluded) are below ``than``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = (than >> bit) & 1 == 1
            z_low, z_high = zeros[low], zeros[high]
            count += np.where(one, z_high - z_low, 0)
            low = np.where(one, zeros[-1] + low - z_low, z_low)
            high = np.where(one, zeros[-1] + high - z_high, z_high)
        return count

    def at_rank(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value in places ``low`` to ``high`` with ``rank`` smaller ones beside it."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            z_low, z_high = zeros[low], zeros[high]
            one = rank >= z_high - z_low
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (z_high - z_low), rank)
            low = np.where(one, zeros[-1] + low - z_low, z_low)
            high = np.where(one, zeros[-1] + high - z_high, z_high)
        return value


def equal_stretches(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[tuple]]:
    """The suffix array, the names of all stretches of 1, 2, 4, ... words, and the blocks that occur twice.

    A stretch is named by the first place of its equals in the suffix array. Blocks come
    as ``(size, places, first, end)`` with the stretch of the suffix array that holds their equals.
    """
    order = np.argsort(words, kind="stable")
    names, blocks = [], []
    name = np.empty(len(words), np.int64)
    slots, key, size = np.arange(len(words)), words[order], 1
    while True:
        new = np.append(True, key[1:] != key[:-1])
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        ends = np.append(starts[1:], len(slots))
        name[order[slots]] = slots[starts][group]
        names.append(name.astype(np.int32))
        again = (ends - starts > 1)[group]
        if size > 1:
            block = np.flatnonzero(again & (order[slots] % size == 0))
            first = slots[starts[group[block]]]
            blocks.append((size, order[slots[block]], first, first + (ends - starts)[group[block]]))
        slots = slots[again]
        if not len(slots):
            return order, names, blocks
        places = order[slots]
        key = name[places] * len(words) + name[places + size]
        by_key = np.argsort(key, kind="stable")
        order[slots], key, size = places[by_key], key[by_key], 2 * size


def find_runs(words: np.ndarray, times: int, least: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start and period.

    ``words`` holds equal numbers for equal words and a number of its own at its end and
    between texts, so that no stretch reaches from one text into the next.
    """
    order, names, blocks = equal_stretches(words)
    found = [np.empty((0, 2), np.int64)]
    if sum(len(b[1]) for b in blocks):
        # Equal pairs of words lie together in the suffix array; only they need a tree.
        pairs = names[1][order]
        used = np.append(pairs[1:] == pairs[:-1], False)
        used[1:] |= used[:-1].copy()
        moved = np.append(0, np.cumsum(used))
        tree = WaveletTree(order[used])
        for size, places, first, end in blocks:
            low, high = moved[first], moved[end]
            rank = tree.smaller(low, high, places)
            for step in (-1, 1):
                there = (rank + step >= 0) & (rank + step < high - low)
                other = tree.at_rank(low[there], high[there], rank[there] + step)
                apart = np.abs(other - places[there])
                near = (apart >= size // 2) & (apart < size)
                found.append(np.stack([np.minimum(other, places[there])[near], apart[near]], axis=1))
    left, period = np.concatenate(found).T
    right = left + period
    before, after = np.zeros_like(left), np.zeros_like(left)
    for level in reversed(range(len(names))):
        name, step = names[level], 1 << level
        after += step * (name[left + after] == name[right + after])
        back = left - before - step
        before += step * ((back >= 0) & (name[np.maximum(back, 0)] == name[np.maximum(back + period, 0)]))
    runs = np.stack([left - before, period + before + after, period], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(least, times * period)], axis=0)


def runs_of_texts(texts: pa.Array, times: int, least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs, and the words without repeats, for each text."""
    split = pc.ascii_split_whitespace(texts)
    words, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    words, text = words.filter(pa.array(real)), text[real]
    n = np.bincount(text, minlength=len(texts))
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # One place between texts; words of different texts get different numbers.
    place = np.arange(len(ids)) + text
    numbers = np.empty(len(ids) + len(texts), np.int64)
    ends = np.cumsum(n + 1) - 1
    distinct = int(ids.max(initial=-1)) + 2
    numbers[place] = text * distinct + ids
    numbers[ends] = np.arange(len(texts)) * distinct + distinct - 1

    runs = find_runs(numbers, times, least)
    of = np.searchsorted(ends, runs[:, 0])
    repeats = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = (np.cumsum(repeats) == 0)[place]

    def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)

    columns = [pa.array(runs[:, 0] - (ends - n)[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    found = lists(pa.StructArray.from_arrays(columns, fields=list(RUN)), np.bincount(of, minlength=len(texts)))
    left = lists(words.filter(pa.array(kept)), np.bincount(text[kept], minlength=len(texts)))
    return pa.array(n, pa.int64()), found, pc.binary_join(left, " ")


def phrase_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every document.

    ``runs`` lists start, length and period in words of each run of at least ``times``
    periods and ``least`` words, by start and period. ``collapsed`` is the text with one
    space between words and only the first period of each run. Runs of less than four
    periods need not hold a whole block, so ``times`` is four at least.
    """
    if times < 4:
        raise ValueError("runs of less than four periods cannot be asked for")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch[1]).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(size // GROUP)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part[0], *runs_of_texts(part[1], times, least)], names=["doc_id", "n_words", "runs", "collapsed"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
