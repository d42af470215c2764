"""Layers with new shapes: areas merged by an attribute, and areas cut along a grid of tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions import geometry as G
from geotally.functions.jvm import ensure_functions
from geotally.operators.spatial import choose_grid

NEIGHBOURHOOD = 8  # widths of a usual area that are merged in the first step


def dissolve(layer: DataFrame, by: Sequence[str], geom: str = "geom") -> DataFrame:
    """``by``, ``n_areas`` and the union of each group's areas under ``geom``.

    Borders inside a group vanish; a hole that none of its areas fills stays. Areas of one
    neighbourhood are merged first, so the second step sees only their outlines and no
    task has to hold a large group's areas at once. Groups without any shape get an empty one.
    """
    ensure_functions(layer.sparkSession)
    width = choose_grid(layer, geom).cell * NEIGHBOURHOOD
    xmin, ymin, _, _ = G.bbox(geom)
    near = [F.floor(c / width).alias(n) for c, n in ((xmin, "_i"), (ymin, "_j"))]
    first = (layer.select(*by, F.col(geom), *near).groupBy(*by, "_i", "_j")
             .agg(F.count(F.lit(1)).alias("n_areas"), F.collect_list(geom).alias("_areas"))
             .select(*by, "n_areas", G.union("_areas").alias(geom)))
    return (first.groupBy(*by).agg(F.sum("n_areas").alias("n_areas"), F.collect_list(geom).alias("_areas"))
            .select(*by, "n_areas", G.union("_areas").alias(geom)))


def cut_into_tiles(layer: DataFrame, size: float, geom: str = "geom") -> DataFrame:
    """One row per area and square tile that share a region: the area cut to the tile, with ``tile_x, tile_y``.

    A tile starts at its numbers times ``size`` on both axes. Every row is cut where it is read.
    """
    ensure_functions(layer.sparkSession)
    xmin, ymin, xmax, ymax = G.bbox(geom)

    def tiles(low: F.Column, high: F.Column) -> F.Column:
        return F.explode(F.sequence(F.floor(low / size).cast("int"), F.floor(high / size).cast("int")))

    cells = layer.withColumn("tile_x", tiles(xmin, xmax)).withColumn("tile_y", tiles(ymin, ymax))
    x0, y0, x1, y1 = (F.lit(float(size)) * c for c in (F.col("tile_x"), F.col("tile_y"), F.col("tile_x") + 1, F.col("tile_y") + 1))
    return cells.withColumn(geom, G.intersection(geom, G.rectangle(x0, y0, x1, y1))).where(F.size(geom) > 0)
