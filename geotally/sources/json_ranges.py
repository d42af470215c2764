"""Reads the features of GeoJSON documents of any size and layout, one task for each range of bytes.

A range cannot tell by itself whether it starts inside a string, or how deeply nested. So a first
pass counts each range's quotes, and its brackets for both cases; running sums over a document's ranges
then give the state at every start. In the second pass a range yields the values two levels down
that start in it, and its part of the *frame*: the text around them, which shows whether the document is a
FeatureCollection and which values are its features. A task holds one range and one feature at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import saved
from geotally.sources.files import filesystem

RANGE_BYTES = 4 << 20
FEATURE_DEPTH = 3   # document, list of features, feature
# A run of values is one mark in the frame, with the places of its first and last value.
MARK = b'{"\\u0000":[%d,%d]}'
COMMA = re.compile(rb"[ \t\r\n]*,[ \t\r\n]*")
STEP = np.zeros(256, np.int8)
STEP[list(b"{[")], STEP[list(b"}]")] = 1, -1


class Scan(NamedTuple):
    """A range's bytes, its number of quotes, and for each bracket its place, its step and whether an odd number of quotes precedes it."""

    data: bytes
    quotes: int
    places: np.ndarray
    steps: np.ndarray
    odd: np.ndarray


def _scan(file: pa.NativeFile, start: int, length: int) -> Scan:
    data = file.read_at(length, start)
    slashes = 0
    while start > slashes and file.read_at(1, start - slashes - 1) == b"\\":
        slashes += 1
    plain = np.frombuffer(re.sub(rb"(?s)\\.", b"  ", b"\\" * (slashes % 2) + data), np.uint8)[slashes % 2:]
    quotes, places = np.flatnonzero(plain == ord('"')), np.flatnonzero(STEP[plain])
    return Scan(data, len(quotes), places, STEP[plain[places]].astype(np.int64), np.searchsorted(quotes, places) % 2)


def _open(path: str) -> pa.NativeFile:
    fs, name = filesystem(path)
    return fs.open_input_file(name)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = []
        for r in batch.itertuples():
            with _open(r.document) as file:
                scan = _scan(file, r.start, r.length)
            counts.append((scan.quotes, scan.steps[scan.odd == 0].sum(), scan.steps[scan.odd == 1].sum()))
        yield batch.join(pd.DataFrame(counts, index=batch.index, columns=["quotes", "from_outside", "from_inside"]))


def _edges(scan: Scan, in_string: int, depth: int) -> tuple[list[int], list[int], int]:
    """Where values at the depth of features start and end in a range, and the depth after it."""
    places, steps = scan.places[scan.odd == in_string], scan.steps[scan.odd == in_string]
    after = depth + np.cumsum(steps)
    return (places[(steps > 0) & (after == FEATURE_DEPTH)].tolist(),
            (places[(steps < 0) & (after == FEATURE_DEPTH - 1)] + 1).tolist(), depth + int(steps.sum()))


def _rest_of_value(file: pa.NativeFile, start: int, length: int, in_string: int, depth: int) -> bytes:
    parts = []
    while start < file.size():
        scan = _scan(file, start, length)
        _, ends, depth = _edges(scan, in_string, depth)
        parts.append(scan.data[: ends[0]] if ends else scan.data)
        if ends:
            break
        start, in_string = start + length, (in_string + scan.quotes) % 2
    return b"".join(parts)


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for r in batch.itertuples():
            with _open(r.document) as file:
                scan = _scan(file, r.start, r.length)
                starts, ends, depth = _edges(scan, r.in_string, r.depth)
                done = 0
                if r.depth >= FEATURE_DEPTH:
                    done = ends.pop(0) if ends else len(scan.data)
                rest = _rest_of_value(file, r.start + r.length, r.length, (r.in_string + scan.quotes) % 2, depth) if len(starts) > len(ends) else b""
            rows, frame, first = [], [], None
            for start, end in zip(starts, [*ends, None]):
                between = scan.data[done:start]
                if first is None or not COMMA.fullmatch(between):
                    first = r.start + start
                    frame += [between, b""]
                frame[-1] = MARK % (first, r.start + start)
                rows.append((r.start + start, scan.data[start:end] + (b"" if end else rest), False))
                done = end or len(scan.data)
            rows.append((r.start, b"".join([*frame, scan.data[done:]]), True))
            yield pd.DataFrame(rows, columns=["at", "bytes", "frame"]).assign(document=r.document)


def _judge(parts: pd.DataFrame) -> pd.DataFrame:
    """From the parts of a document's frame: the places of its first and last feature, or why it has none to give."""
    first, last, reason = 0, -1, None
    try:
        frame = json.loads(b"".join(parts.sort_values("at")["bytes"]).decode("utf-8-sig"))
    except ValueError:
        reason = "not valid JSON"
    else:
        if not isinstance(frame, dict) or frame.get("type") != "FeatureCollection" or not isinstance(frame.get("features"), list):
            reason = "not a FeatureCollection"
        elif not all(isinstance(mark, dict) for mark in frame["features"]):
            reason = "not a Feature"
        elif frame["features"]:
            first, last = frame["features"][0]["\0"][0], frame["features"][-1]["\0"][1]
    return pd.DataFrame({"document": parts["document"].iloc[:1], "first": first, "last": last, "reason": reason})


def split_documents(files: DataFrame, range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """For files ``document, size``: their values as ``document, json, is_feature``, and ``document, reason`` for broken frames.

    ``json`` is NULL where a value is not UTF-8. Values that are no features belong to other members of the document.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes))
    ranges = files.select("document", F.explode(starts).alias("start"), F.lit(range_bytes).alias("length"))
    tasks = files.sparkSession.sparkContext.defaultParallelism
    counted = ranges.repartition(tasks).mapInPandas(_count, "document string, start long, length long, quotes long, from_outside long, from_inside long")
    before = Window.partitionBy("document").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    states = counted.withColumn("in_string", total("quotes") % 2).withColumn(
        "depth", total(F.when(F.col("in_string") == 1, F.col("from_inside")).otherwise(F.col("from_outside"))))
    parts = saved(states.repartition(tasks).mapInPandas(_split, "document string, at long, bytes binary, frame boolean"), "json-values")
    frames = saved(parts.where("frame").groupBy("document").applyInPandas(_judge, "document string, first long, last long, reason string"), "json-frames")
    values = parts.where("not frame").join(frames.where("reason is null"), "document").select(
        "document", F.try_validate_utf8(F.col("bytes").cast("string")).alias("json"), F.col("at").between(F.col("first"), F.col("last")).alias("is_feature"))
    return values, frames.where("reason is not null").select("document", "reason")
