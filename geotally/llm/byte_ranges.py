"""Hashes of byte ranges, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
CHUNK = 1 << 21      # bytes worked on together; a longer text is worked on alone


class RangeHasher:
    """64-bit hashes that depend on the bytes of a range alone, not on where it stands."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        self.load_values(VALUES[data])

    def load_values(self, values: np.ndarray) -> None:
        """Loads 64-bit values, such as hashes of words, in the place of bytes."""
        if len(self.up) <= len(values):
            n = max(CHUNK, len(values)) + 1
            inverse = np.uint64(pow(int(BASE), -1, 2**64))
            self.up, self.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]), dtype=np.uint64)
                                  for b in (BASE, inverse))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values * self.up[: len(values)], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` bytes, by its start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n])


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def grouped(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Binary values in groups of about ``CHUNK`` bytes: the first row, all bytes, and where each text starts and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
        yield row, data[offsets[row]: offsets[last]], offsets[row: last + 1] - offsets[row]
        row = last


def cut(text: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int, int]:
    """A text without the given ranges; the bytes and the separate runs removed."""
    kept, at, removed, runs = [], 0, 0, 0
    for start, end in sorted(zip(starts, ends, strict=True)):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
            at = start
        if end > at:
            removed += end - at
            at = end
    kept.append(text[at:])
    return b"".join(kept), removed, runs
