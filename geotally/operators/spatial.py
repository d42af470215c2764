"""Spatial joins as equi-joins on grid cells.

A bare spatial predicate in a join condition plans as a nested-loop join. Here
every area's bounding box is exploded to the grid cells it covers and every point
(or the other area) is keyed by cell, so Spark plans an ordinary hash or
sort-merge equi-join on the cell key and partitions it (partition-based spatial
merge join, Patel and DeWitt 1996). Points are never sorted: they stream past a hash
table of areas, so a task's memory does not depend on how many lie at one place.

Only a shape's key and box go through the cells. The shapes themselves join the
pairs that pass the box test, by key, just before the exact JTS predicate.

The grid has levels, each with cells 16 times as wide as the one before. An area
lives on the finest level where it spans few cells, so even an area as wide as the
map covers a bounded number of them. Points are looked up on every level, which for
most layers is one.

Polygon pairs meet in every cell that both boxes cover; a pair is kept only in
the cell that holds the lower-left corner of the two boxes' overlap (Dittrich
and Seeger 2000), which removes duplicates without another shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions.jvm import ensure_functions
from geotally.operators.joins import unbounded

INTERIOR = 2
BOUNDARY = 1
WIDER = 16      # cell width of a level over that of the level before
SPAN = 8        # cell widths that an area may extend before it moves to the next level
FEW_SHAPES = 4_000        # a layer within both bounds is broadcast to the points
FEW_VERTICES = 1_000_000  # 16 MB of coordinates


class Grid(NamedTuple):
    """Cell width of the finest level, the number of levels, and whether the layer is small
    enough to broadcast. Any grid gives right results."""

    cell: float
    levels: int = 1
    small: bool = False

    @property
    def widths(self) -> list[float]:
        return [self.cell * float(WIDER) ** k for k in range(self.levels)]


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


_EXTENTS: dict[tuple[int, str], tuple[float | None, float | None, bool]] = {}


def _boxes(areas: DataFrame, geom: str, *kept: str) -> DataFrame:
    """The ``kept`` columns, the box and ``n_vertices`` of every row; a shape's vertices are listed once for all four sides."""
    listed = areas.select(*kept, G.vertices(geom).alias("_vertices"))
    axes = listed.select(*kept, *[F.transform("_vertices", lambda v: v[i]).alias(name) for i, name in enumerate(("_xs", "_ys"))])
    return axes.select(*kept, F.array_min("_xs").alias("xmin"), F.array_min("_ys").alias("ymin"),
                       F.array_max("_xs").alias("xmax"), F.array_max("_ys").alias("ymax"), F.size("_xs").alias("n_vertices"))


def _extents(areas: DataFrame, geom: str) -> tuple[float | None, float | None, bool]:
    """Median and largest bounding-box extent of a layer, and whether it is small enough to broadcast.

    One small Spark aggregate; only four numbers reach the driver. They are kept
    per layer plan, so a job that joins the same layer twice asks once.
    """
    key = (areas._jdf.queryExecution().analyzed().semanticHash(), geom)
    if key not in _EXTENTS:
        extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
        sized = _boxes(areas, geom).select(F.when(finite(extent), extent).alias("extent"), "n_vertices")
        row = sized.agg(F.percentile_approx("extent", 0.5, 1000), F.max("extent"), F.count("*"), F.sum("n_vertices")).first()
        _EXTENTS[key] = (row[0], row[1], row[2] <= FEW_SHAPES and (row[3] or 0) <= FEW_VERTICES)
    return _EXTENTS[key]


def choose_grid(areas: DataFrame, geom: str = "geom", other: tuple[DataFrame, str] | None = None) -> Grid:
    """A grid whose finest cells are as wide as the layer's median area, with levels up to
    the widest area of the layer and of an ``other`` one (with its geometry column)."""
    median, widest, small = _extents(areas, geom)
    cell = median if median else 1.0
    if other is not None:
        widest = max(widest or 0.0, _extents(*other)[1] or 0.0)
    above = (widest or 0.0) / (cell * SPAN)
    return Grid(cell, 1 + max(0, math.ceil(math.log(above, WIDER))) if above > 0 else 1, small)


def _cell(c: Column, width: Column) -> Column:
    return F.floor(c / width).cast("long")


def shape_boxes(areas: DataFrame, geom: str, key: str, grid: Grid) -> DataFrame:
    """One row per distinct shape: its ``key``, its box and its ``level``.

    Shapes with a NULL, empty or non-finite box are left out.
    """
    boxes = _boxes(areas, geom, key).groupBy(key).agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                                                      F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    level = F.lit(0)
    for k, width in enumerate(grid.widths[:-1]):
        level = F.when(extent > width * SPAN, k + 1).otherwise(level)
    return boxes.where(finite(F.col("xmin")) & finite(F.col("ymin")) & finite(F.col("xmax")) & finite(F.col("ymax"))
                       ).withColumn("level", level)


def _covered(boxes: DataFrame, grid: Grid, levels: Column) -> DataFrame:
    """One row per (shape, level of the array ``levels``, cell under its box): adds ``_gl, _gx, _gy, _width``."""
    width = F.get(F.array(*[F.lit(w) for w in grid.widths]), F.col("_gl"))
    return (
        boxes.withColumn("_gl", F.explode(levels))
        .withColumn("_width", width)
        .withColumn("_gx", F.explode(F.sequence(_cell(F.col("xmin"), F.col("_width")), _cell(F.col("xmax"), F.col("_width")))))
        .withColumn("_gy", F.explode(F.sequence(_cell(F.col("ymin"), F.col("_width")), _cell(F.col("ymax"), F.col("_width")))))
    )


def locate_points(
    points: DataFrame,
    areas: DataFrame,
    *,
    x: str = "x",
    y: str = "y",
    geom: str = "geom",
    on: Sequence[str] = (),
    grid: Grid | None = None,
    where: str = "interior",
) -> DataFrame:
    """Pairs every point with each area that holds it.

    ``where='interior'`` keeps pairs where the point lies strictly inside the
    area (not on an edge or vertex, not in a hole); ``'boundary'`` keeps pairs
    where it lies on the area's boundary, ``'covered'`` keeps both. ``on`` names extra equality keys that
    both sides carry (for example a year); areas that repeat a shape, such as once
    a year, are one shape in the grid. Output: all point columns, all area
    columns except the geometry, and no helper columns. Points with a NULL or
    non-finite coordinate match nothing.
    """
    ensure_functions(points.sparkSession)
    grid = grid or choose_grid(areas, geom)
    px, py = F.col(x), F.col(y)
    area_cols = [c for c in areas.columns if c != geom and c not in points.columns]
    shapes = areas.select(F.xxhash64(geom).alias("_a_key"), *on, *area_cols, G.pack(F.col(geom)).alias("_a_packed"))

    boxes = shape_boxes(areas.select(F.xxhash64(geom).alias("_a_key"), geom), geom, "_a_key", grid)
    cells = _covered(boxes, grid, F.array("level")).select(
        "_gl", "_gx", "_gy", "_a_key", *[F.col(c).alias(f"_a_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    found = points.where(finite(px) & finite(py)).select("*", F.inline(F.array(*[
        F.struct(F.lit(k).alias("_gl"), _cell(px, F.lit(w)).alias("_gx"), _cell(py, F.lit(w)).alias("_gy"))
        for k, w in enumerate(grid.widths)])))
    in_box = px.between(F.col("_a_xmin"), F.col("_a_xmax")) & py.between(F.col("_a_ymin"), F.col("_a_ymax"))
    strategy = "broadcast" if grid.small else "shuffle_hash"
    pairs = found.join(cells.hint(strategy), ["_gl", "_gx", "_gy"]).where(in_box).select(*points.columns, "_a_key")

    loc = G.locate_packed(F.col("_a_packed"), F.col("_a_key"), px, py)
    wanted = {"interior": [INTERIOR], "boundary": [BOUNDARY], "covered": [INTERIOR, BOUNDARY]}[where]
    return pairs.join(shapes.hint(strategy), ["_a_key", *on]).where(loc.isin(wanted)).select(*points.columns, *area_cols)


def polygon_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    left_geom: str,
    right_geom: str,
    grid: Grid | None = None,
) -> DataFrame:
    """Candidate pairs of areas whose closed bounding boxes overlap, each pair once.

    Column names of the two sides must not clash. The result carries every
    column of both sides; apply an exact predicate afterwards.

    Two areas meet on the level of the wider one, where the other is looked up too.
    Nothing is broadcast: Spark would judge cells by the number of shapes, and shapes by their compressed files.
    """
    ensure_functions(left.sparkSession)
    grid = grid or choose_grid(left, left_geom, (right, right_geom))
    left_keyed = left.withColumn("_l_key", F.xxhash64(left_geom))
    right_keyed = right.withColumn("_r_key", F.xxhash64(right_geom))
    sides = {"_l_": shape_boxes(left_keyed, left_geom, "_l_key", grid), "_r_": shape_boxes(right_keyed, right_geom, "_r_key", grid)}

    def cells(side: str, levels: Column) -> DataFrame:
        rows = _covered(sides[side], grid, levels)
        return rows.select("_gl", "_gx", "_gy", f"{side}key", F.col("_width").alias(f"{side}width"),
                           *[F.col(c).alias(side + c) for c in ("xmin", "ymin", "xmax", "ymax")])

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        overlap = (
            (F.col("_l_xmin") <= F.col("_r_xmax")) & (F.col("_r_xmin") <= F.col("_l_xmax"))
            & (F.col("_l_ymin") <= F.col("_r_ymax")) & (F.col("_r_ymin") <= F.col("_l_ymax"))
        )
        corner_x, corner_y = F.greatest("_l_xmin", "_r_xmin"), F.greatest("_l_ymin", "_r_ymin")
        owner = (_cell(corner_x, F.col("_l_width")) == F.col("_gx")) & (_cell(corner_y, F.col("_l_width")) == F.col("_gy"))
        return a.join(unbounded(b), ["_gl", "_gx", "_gy"]).where(overlap & owner).select("_l_key", "_r_key")

    top = F.lit(grid.levels - 1)
    pairs = meet(cells("_l_", F.array("level")), cells("_r_", F.sequence(F.col("level"), top)))
    if grid.levels > 1:
        coarser = F.when(F.col("level") < top, F.sequence(F.col("level") + 1, top))
        pairs = pairs.union(meet(cells("_l_", coarser), cells("_r_", F.array("level"))))
    return pairs.join(unbounded(left_keyed), "_l_key").join(unbounded(right_keyed), "_r_key").select(*left.columns, *right.columns)


def intersecting_pairs(left: DataFrame, right: DataFrame, *, left_geom: str, right_geom: str,
                       grid: Grid | None = None) -> DataFrame:
    """Pairs whose geometries share at least one point (touching at an edge or corner counts)."""
    pairs = polygon_pairs(left, right, left_geom=left_geom, right_geom=right_geom, grid=grid)
    return pairs.where(G.intersects(F.col(left_geom), F.col(right_geom)))


def shared_areas(left: DataFrame, right: DataFrame, *, left_geom: str, right_geom: str,
                 grid: Grid | None = None) -> DataFrame:
    """Pairs with positive intersection area (planar, holes subtracted); ``shared_area`` is the area of
    ``intersection(right, left)``, the operand order of the published overlap rule."""
    pairs = polygon_pairs(left, right, left_geom=left_geom, right_geom=right_geom, grid=grid)
    area = G.intersection_area(F.col(right_geom), F.col(left_geom))
    return pairs.withColumn("shared_area", area).where(F.col("shared_area") > 0)


def pairs_within(layer: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """Areas of one layer whose boxes meet, each pair once. Columns of the one with the larger ``key`` start with ``other_``."""
    other = layer.select(*[F.col(c).alias(f"other_{c}") for c in layer.columns])
    pairs = polygon_pairs(layer, other, left_geom=geom, right_geom=f"other_{geom}", grid=choose_grid(layer, geom))
    return pairs.where(F.col(key) < F.col(f"other_{key}"))


def neighbours(layer: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """``<key>, neighbour`` for areas that share at least one point; every area is its own neighbour.

    Each pair of areas is tested once and returned in both directions.
    """
    left = layer.select(F.col(key).alias("_left"), F.col(geom).alias("_left_geom"))
    right = layer.select(F.col(key).alias("_right"), F.col(geom).alias("_right_geom"))
    grid = choose_grid(layer, geom)
    pairs = polygon_pairs(left, right, left_geom="_left_geom", right_geom="_right_geom", grid=grid).where("_left < _right")
    touching = pairs.where(G.intersects("_left_geom", "_right_geom")).select("_left", "_right")
    both = touching.select(F.inline(F.array(F.struct(F.col("_left").alias(key), F.col("_right").alias("neighbour")),
                                            F.struct(F.col("_right").alias(key), F.col("_left").alias("neighbour")))))
    return both.union(layer.select(key, key))
