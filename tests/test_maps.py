"""Merged and cut shapes: hand-made areas with holes, then whole tables against plain Python."""

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from geotally.functions import geometry as G
from geotally.operators.shapes import cut_into_tiles, dissolve
from geotally.plans import evictions

GEOM = "array<array<array<array<double>>>>"


def ring(x, y, w, h):
    return [[x, y], [x, y + h], [x + w, y + h], [x + w, y], [x, y]]


def ring_area(r):
    x0, y0 = r[0]
    return abs(sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(r, r[1:]))) / 2


def area(geom):
    return sum(ring_area(p[0]) - sum(map(ring_area, p[1:])) for p in geom or [])


def outline(geoms):
    """Length of the borders that only one of the shapes has; shared ones run in both directions."""
    edges = Counter()
    for g in geoms:
        for r in (r for p in g or [] for r in p):
            edges.update(frozenset(map(tuple, e)) for e in zip(r, r[1:]) if e[0] != e[1])
    return sum(math.dist(*edge) for edge, n in edges.items() if n == 1)


def test_merged_areas_lose_inner_borders_and_keep_unfilled_holes(spark):
    lake = [[ring(0.0, 0.0, 4.0, 4.0), ring(1.0, 1.0, 2.0, 2.0)]]
    rows = [("a", lake), ("a", [[ring(4.0, 0.0, 2.0, 4.0)]]),                     # a hole stays
            ("b", lake), ("b", [[ring(1.0, 1.0, 2.0, 2.0)]]), ("b", []), ("b", None),   # a hole is filled
            ("c", [[ring(0.0, 0.0, 1.0, 1.0)]]), ("c", [[ring(500.0, 0.0, 1.0, 1.0)]]),  # far apart
            ("d", None)]
    found = dissolve(spark.createDataFrame(rows, f"name string, geom {GEOM}"), ["name"])
    got = {r.name: (r.n_areas, r.area, r.perimeter, r.n) for r in found.select(
        "name", "n_areas", G.area("geom").alias("area"), G.perimeter("geom").alias("perimeter"), G.ring_count("geom").alias("n")).collect()}
    assert got == {"a": (2, 20.0, 28.0, 2), "b": (4, 16.0, 16.0, 1), "c": (2, 2.0, 8.0, 2), "d": (1, 0.0, 0.0, 0)}


def test_tiles_cut_areas_with_holes(spark):
    layer = spark.createDataFrame([(1, [[ring(-1.0, 0.5, 2.0, 1.0), ring(-0.5, 0.75, 1.0, 0.5)]]), (2, [[ring(1.0, 1.0, 1.0, 1.0)]]), (3, []), (4, None)],
                                  f"gid long, geom {GEOM}")
    got = {(r.gid, r.tile_x, r.tile_y): r.area for r in cut_into_tiles(layer, 1.0).withColumn("area", G.area("geom")).collect()}
    assert got == {(1, -1, 0): 0.375, (1, 0, 0): 0.375, (1, -1, 1): 0.375, (1, 0, 1): 0.375, (2, 1, 1): 1.0}
