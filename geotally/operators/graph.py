"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.session import saved

AT_ONCE = 1 << 20  # links that a task contracts together


def _stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links that join the same ids, each leading straight to the smallest id of its component."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    top = np.arange(len(ids))
    x, y = ends[: len(a)], ends[len(a):]
    while len(x):
        np.minimum.at(top, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(top, top[top]):
            top = top[top]
        apart = top[x] != top[y]
        x, y = top[x[apart]], top[y[apart]]
    below = top != np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[below]), pa.array(ids[top[below]])], names=["a", "b"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in batches:
        held.append(np.stack([batch[0].to_numpy(), batch[1].to_numpy()]))
        n += len(batch)
        if n >= AT_ONCE:
            yield _stars(*np.concatenate(held, axis=1))
            held, n = [], 0
    if n:
        yield _stars(*np.concatenate(held, axis=1))


def _hang_on_least(edges: DataFrame, large: bool) -> DataFrame:
    """Every node hangs its larger neighbours, or itself and its smaller ones, on the smallest of them all."""
    if large:
        edges = edges.union(edges.select("b", "a"))
    joined = edges.join(edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), "least") if large else joined.select(
        F.explode(F.array("a", "b")).alias("a"), "least")
    return moved.withColumnRenamed("least", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for the ids that the links ``a, b`` join to another one: the smallest id that each reaches.

    Tasks contract the links that they hold, a bounded number at a time. Large-star and
    small-star steps (Kiveris et al. 2014) join what lies in different tasks, so paths halve
    in each round and no node's neighbours are gathered in one place. Links with a NULL end are ignored.
    """
    def contracted(edges: DataFrame) -> DataFrame:
        ordered = edges.where("a <> b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
        return saved(ordered.distinct().mapInArrow(_contract, "a long, b long"), "links")

    def settled(edges: DataFrame) -> bool:
        ends = edges.selectExpr("inline(array(struct(a as id, 1 as up), struct(b as id, 0 as up)))")
        return ends.groupBy("id").agg(F.count("*").alias("n"), F.max("up").alias("up")).where("up = 1 and n > 1").isEmpty()

    edges = contracted(links)
    while not settled(edges):
        edges = contracted(_hang_on_least(_hang_on_least(edges, True), False))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
